"""Parse source timestamps with format detection, for inputs that the fixed formats would reject."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caselake.functions.expressions import quoted
from caselake.operators.conform import TIME_TYPES
from caselake.operators.stack import union_by_name
from caselake.operators.time_formats import detect_and_parse
from caselake.session import parallel_map
from caselake.sources.feed_sources import FeedSource
from caselake.sources.listing import INPUT_COLUMN, iter_batches
from caselake.sources.literals import create_literal_df
from caselake.sources.tables import read_table
from caselake.storage.scratch import materialize

_COLUMNS = ("feed", "input_name", "record_id", "column_name", "raw_text")


def _read_time_values(source: FeedSource) -> list[DataFrame]:
    """Read and unpivot the source's time columns, returning one DataFrame per batch of inputs."""
    columns = source.feed.landed_columns
    stack_args = [
        f"'{name}', {name}" for name, dtype in columns.items() if dtype in TIME_TYPES
    ]
    if not stack_args:
        return []
    select_exprs = (
        f"'{source.feed.name}'",
        quoted(INPUT_COLUMN),
        next(iter(columns)),
        f"stack({len(stack_args)}, {', '.join(stack_args)})",
    )
    return [
        source.read_text(batch).selectExpr(*select_exprs).toDF(*_COLUMNS)
        for batch in iter_batches(source.inputs())
    ]


def source_times(spark: SparkSession, sources: Sequence[FeedSource]) -> DataFrame:
    """Return each non-empty time value in the sources with its record id, ``date_format`` and ``parsed`` timestamp.

    The last two are null if the value matches no supported format.
    """
    empty_df = create_literal_df(
        spark, [], ", ".join(f"{name} string" for name in _COLUMNS)
    )
    raw_values_df = union_by_name(
        [
            empty_df,
            *(
                df
                for batch_dfs in parallel_map(spark, _read_time_values, sources)
                for df in batch_dfs
            ),
        ]
    )
    non_empty_df = materialize(raw_values_df.filter("raw_text != ''"), "time-texts")
    return detect_and_parse(
        non_empty_df, "raw_text", ["feed", "column_name"], ["input_name"]
    )


def parse_partner_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse time values in partner exports to UTC, detecting each file's format. Unparseable values become null."""
    return detect_and_parse(
        read_table(spark, tables_dir, "source_times"),
        "raw_text",
        ["column_name"],
        ["input_name"],
    )
