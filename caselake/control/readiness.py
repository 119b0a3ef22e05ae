"""Pre-load source readiness checks and post-load table freshness checks."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from caselake.control.runs import Outcome, record_run
from caselake.defaults import REPORT_TIME
from caselake.feeds import FEEDS, Feed
from caselake.functions.expressions import literal
from caselake.operators.stack import union_by_name
from caselake.sources.literals import create_literal_df
from caselake.sources.tables import read_raw_tables, read_table
from caselake.storage.warehouse import Warehouse


def check_readiness(objects_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> Outcome:
    """Count the objects in each feed's landing folder; the check fails if any folder is empty."""
    counts_df = objects_df.selectExpr(
        *[f"count_if(startswith(object_key, {literal(feed.prefix)}))" for feed in feeds]
    )
    file_counts = {
        feed.prefix: count for feed, count in zip(feeds, counts_df.collect()[0])
    }
    report_df = create_literal_df(
        objects_df.sparkSession,
        [
            (prefix, count, count > 0, all(file_counts.values()))
            for prefix, count in file_counts.items()
        ],
        "prefix string, files bigint, ready boolean, all_ready boolean",
    )
    return Outcome(
        report_df,
        [
            f"{prefix} holds no files"
            for prefix, count in file_counts.items()
            if not count
        ],
    )


def compute_freshness(
    raw_dfs: Mapping[Feed, DataFrame],
    clock: datetime,
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return each raw table's count of rows loaded at or after ``clock - lookback`` and its latest load timestamp."""
    count_expr = f"count_if(load_timestamp >= {literal(clock - lookback)})"
    agg_exprs = (
        f"{count_expr} AS recent_rows",
        f"{count_expr} > 0 AS fresh",
        "max(load_timestamp) AS newest_load",
    )
    return union_by_name(
        df.selectExpr(f"'{feed.name}' AS table_name", *agg_exprs)
        for feed, df in raw_dfs.items()
    )


def source_readiness(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report whether all five landing folders contain files, and record the run as failed if not."""
    outcome = check_readiness(read_table(spark, tables_dir, "lake_objects"))
    return record_run(
        Warehouse(spark, warehouse_dir), "source_readiness", outcome
    ).report


def freshness_check(
    spark: SparkSession, tables_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """Report whether each raw table had rows loaded within the last day."""
    return compute_freshness(read_raw_tables(spark, tables_dir), clock)
