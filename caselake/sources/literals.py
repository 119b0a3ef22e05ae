"""Small DataFrames and lookups built from driver-side data, such as a batch's files or a list of checks."""

import json
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caselake.functions.expressions import to_ddl, literal, quoted

# Up to this many entries, a constant map lookup is cheaper than the job needed to broadcast a lookup table.
CONSTANT_MAP_ENTRIES = 32


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame embedded in the query plan, so that Spark knows its size and needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_mapped_column(
    df: DataFrame,
    key_column: str,
    mapping: Mapping[str, object],
    output_column: str,
    data_type: str,
) -> DataFrame:
    """Add a column by looking up each row's key in ``mapping``, which must be of bounded size, e.g. a batch's files."""
    if len(mapping) <= CONSTANT_MAP_ENTRIES:
        map_expr = f"from_json({literal(json.dumps(dict(mapping)))}, 'map<string, {data_type}>')"
        return df.selectExpr(
            "*", f"{map_expr}[{quoted(key_column)}] AS {quoted(output_column)}"
        )
    lookup_df = create_literal_df(
        df.sparkSession,
        mapping.items(),
        to_ddl({key_column: "string", output_column: data_type}),
    )
    return df.join(broadcast(lookup_df), key_column, "left")
