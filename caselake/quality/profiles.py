"""Profile the raw tables for missing values, cardinality and key skew."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from caselake.control.ledger import get_loaded_files
from caselake.feeds import Feed
from caselake.functions.expressions import literal, named_columns, quoted
from caselake.functions.paths import file_stem
from caselake.models.fact import read_complaints
from caselake.operators.conform import LOAD_TIME_COLUMN
from caselake.operators.stack import union_by_name
from caselake.plans.bulk_load import LINEAGE_COLUMNS
from caselake.sources.literals import create_literal_df
from caselake.sources.tables import read_raw_tables
from caselake.storage.warehouse import Warehouse

# Values of these types are equal exactly when their string forms are, so they can be counted without a cast to string.
_NATIVE_COUNT_TYPES = ("int", "bigint", "date", "timestamp_ntz")


def unpivot_columns_sql(columns: Sequence[str]) -> str:
    """Return SQL that unpivots the given columns into (``column_name``, ``value``) rows."""
    stack_args = ", ".join(
        f"{literal(name)}, string({quoted(name)})" for name in columns
    )
    return f"stack({len(columns)}, {stack_args}) AS (column_name, value)"


def profile_cells(
    columns_df: DataFrame, cells_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add exact ``n_rows``, ``n_null`` and ``n_distinct`` cell counts per ``group_keys`` and ``column_name``."""
    keys = [*group_keys, "column_name"]
    return _with_counts(columns_df, [cells_df], keys)


def profile_columns(columns_df: DataFrame, tables: Sequence[DataFrame]) -> DataFrame:
    """Add the same counts as ``profile_cells``, computed over whole tables.

    ``position`` in ``columns_df`` is a zero-based index across the columns of all tables. Each data type is
    aggregated separately, so an unpivoted row holds only that index and the value as it is stored.
    """
    cells_by_type, offset = defaultdict(list), 0
    for df in tables:
        exprs_by_type = defaultdict(list)
        for position, (name, dtype) in enumerate(df.dtypes, offset):
            dtype = dtype if dtype in _NATIVE_COUNT_TYPES else "string"
            exprs_by_type[dtype].append(
                f"CAST({quoted(name)} AS {dtype}) AS `{position}`"
            )
        offset += len(df.columns)
        for dtype, exprs in exprs_by_type.items():
            unpivoted_df = df.selectExpr(*exprs).unpivot([], None, "position", "value")
            cells_by_type[dtype].append(
                unpivoted_df.selectExpr("int(position) AS position", "value")
            )
    return _with_counts(
        columns_df, [union_by_name(dfs) for dfs in cells_by_type.values()], ["position"]
    )


def _with_counts(
    columns_df: DataFrame, cell_dfs: Sequence[DataFrame], keys: list[str]
) -> DataFrame:
    count_exprs = {
        "n_rows": "sum(count)",
        "n_null": "sum(count) FILTER (WHERE value IS NULL)",
        "n_distinct": "count(value)",
    }
    counts_df = union_by_name(
        df.groupBy(*keys, "value")
        .count()
        .groupBy(*keys)
        .agg(*named_columns(**count_exprs))
        for df in cell_dfs
    )
    metric_exprs = [f"coalesce({name}, 0) AS {name}" for name in count_exprs]
    return columns_df.join(counts_df, keys, "left").selectExpr(
        *columns_df.columns, *metric_exprs
    )


def profile_loaded_files(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Profile a raw table's columns per loaded file, flagging columns outside the declared schema as ``added``."""
    raw_df = warehouse.raw(feed).read()
    data_columns = [
        name
        for name in raw_df.columns
        if name not in (LOAD_TIME_COLUMN, *LINEAGE_COLUMNS)
    ]
    stack_args = ", ".join(
        f"{literal(name)}, {name not in feed.raw_columns}" for name in data_columns
    )
    stems_df = get_loaded_files(warehouse.ledger.read(), feed).selectExpr(
        f"{file_stem('file_path')} AS source_stem"
    )
    columns_df = stems_df.distinct().selectExpr(
        "*", f"stack({len(data_columns)}, {stack_args}) AS (column_name, added)"
    )
    return profile_cells(
        columns_df,
        raw_df.selectExpr("source_stem", unpivot_columns_sql(data_columns)),
        ["source_stem"],
    )


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every string column, using one scan per table and one shared value count."""
    columns = [
        (table, name)
        for table, df in tables.items()
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    cell_dfs = []
    for table, df in tables.items():
        stack_args = [
            f"{column_no}, {quoted(name)}"
            for column_no, (source_table, name) in enumerate(columns)
            if source_table == table
        ]
        if stack_args:
            cell_dfs.append(
                df.selectExpr(
                    f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, value)"
                )
            )
    count_exprs = {
        "n_rows": "sum(count)",
        "n_null": "sum(count) FILTER (WHERE value IS NULL)",
        "n_empty": "sum(count) FILTER (WHERE value = '')",
        "n_distinct": "count(value)",
    }
    top_value_expr = (
        "min(struct(-count AS negated, value)) FILTER (WHERE value IS NOT NULL)"
    )
    value_counts_df = union_by_name(cell_dfs).groupBy("column_no", "value").count()
    profiles_df = value_counts_df.groupBy("column_no").agg(
        *named_columns(
            **count_exprs, max_length="max(length(value))", top=top_value_expr
        )
    )
    columns_df = create_literal_df(
        value_counts_df.sparkSession,
        [(column_no, *column) for column_no, column in enumerate(columns)],
        "column_no int, table_name string, column_name string",
    )
    return columns_df.join(profiles_df, "column_no", "left").selectExpr(
        "table_name",
        "column_name",
        *[f"coalesce({name}, 0) AS {name}" for name in count_exprs],
        "max_length",
        "top.value AS top_value",
        "coalesce(-top.negated, 0) AS top_count",
    )


def find_frequent_customers(
    complaints_df: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return every customer with at least ``min_share`` of a channel's rows, and none with less than half of that.

    Each task builds a fixed-size frequent-items sketch, so only sketches are shuffled. They are sized to keep the
    estimation error below a quarter of ``min_share``, which is the margin on either side of the filter threshold.
    """
    top_k_expr = (
        f"approx_top_k(customer_id, {int(2 / min_share)}, {int(12 / min_share)})"
    )
    return (
        complaints_df.filter("customer_id IS NOT NULL")
        .groupBy("channel")
        .agg(*named_columns(top=top_k_expr, channel_rows="count(*)"))
        .selectExpr(
            "channel", "inline(top) AS (customer_id, estimated_rows)", "channel_rows"
        )
        .filter(f"estimated_rows >= {0.75 * min_share}D * channel_rows")
    )


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every string column of the raw tables for nulls, empty strings, cardinality, length and skew."""
    raw_tables = read_raw_tables(spark, tables_dir)
    return profile_text_columns(
        {f"raw_{feed.name}": df for feed, df in raw_tables.items()}
    )


def heavy_hitter_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the customer ids that dominate a feed, such as shared accounts that skew joins and reports."""
    return find_frequent_customers(read_complaints(spark, tables_dir))
