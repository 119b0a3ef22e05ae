"""The complaint fact table: full refresh, incremental merge and deduplication to each complaint's latest state."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caselake.defaults import PERIOD_START
from caselake.feeds import CHANNELS, COMPLAINT_FEEDS, OPEN_STATUSES, Feed
from caselake.functions.expressions import literal, named_columns, is_in
from caselake.functions.times import seconds_between
from caselake.models.staging import CHANNEL_BY_FEED, stage_complaints
from caselake.operators.latest import latest_per_key
from caselake.operators.merge import (
    MergeCounts,
    filter_above_high_water_mark,
    merge_into,
)
from caselake.sources.tables import read_raw_tables
from caselake.storage.table import TableMetadata, Table
from caselake.storage.warehouse import Warehouse

# Channels assign ids independently, so only the composite key identifies a complaint.
COMPLAINT_KEY = ("complaint_id", "channel")

IS_OPEN = is_in("resolution_status", OPEN_STATUSES)
IS_RESOLVED = "resolution_status = 'Resolved'"
HAS_RESOLUTION_TIME = f"{IS_RESOLVED} AND resolution_date >= complaint_date"
DURATION_SECONDS = seconds_between("complaint_date", "resolution_date")

# One bit per channel, so ``bit_or`` can collect a set of channels without a distinct aggregate.
CHANNEL_BIT = f"shiftleft(1, find_in_set(channel, {literal(','.join(CHANNELS))}))"


def read_complaints(
    spark: SparkSession, tables_dir: str, feeds: Sequence[Feed] = COMPLAINT_FEEDS
) -> DataFrame:
    """Build the full fact table without writing it."""
    return stage_complaints(read_raw_tables(spark, tables_dir, feeds))


def get_latest_complaints(complaints: DataFrame) -> DataFrame:
    """Return the latest row for each complaint."""
    return latest_per_key(complaints, COMPLAINT_KEY, "load_timestamp")


def read_current_complaints(
    spark: SparkSession, tables_dir: str, feeds: Sequence[Feed] = COMPLAINT_FEEDS
) -> DataFrame:
    """Read the latest row for each complaint.

    Reuses the warehouse's ``fact_complaints_current`` table as long as its raw tables are unchanged, so that
    reports do not repeat the deduplication.
    """
    warehouse = Warehouse(spark, tables_dir)
    if warehouse.current_fact.exists() and warehouse.current_fact.has(
        warehouse.raw_versions(feeds)
    ):
        return warehouse.current_fact.read().filter(
            is_in("channel", [CHANNEL_BY_FEED[feed].name for feed in feeds])
        )
    return get_latest_complaints(read_complaints(spark, tables_dir, feeds))


def merge_complaints(
    fact: Table,
    delta: DataFrame,
    metadata_fn: Callable[[MergeCounts], TableMetadata] | None = None,
) -> int:
    """Merge ``delta`` into the fact table and return the number of rows updated.

    The merge key is ``complaint_id`` alone, so one channel can overwrite another's rows.
    """
    return merge_into(
        fact, delta, ["complaint_id"], latest_by="load_timestamp", notes=metadata_fn
    )


def update_fact(
    fact: Table, complaints: DataFrame, full_refresh: bool = False
) -> Table:
    """Build the fact table on the first run or a full refresh; otherwise merge the rows above its high-water mark."""
    if full_refresh or not fact.exists():
        return fact.replace(complaints)
    merge_complaints(
        fact, filter_above_high_water_mark(complaints, fact.read(), "load_timestamp")
    )
    return fact


def preview_merge(target: DataFrame, delta: DataFrame) -> DataFrame:
    """Preview the merge action for each id in ``delta``. A single aggregation avoids join fan-out on duplicate ids."""
    combined = target.selectExpr("complaint_id", "channel", "false AS is_new").union(
        delta.selectExpr("complaint_id", "channel", "true AS is_new")
    )
    aggregates = named_columns(
        delta_rows="count_if(is_new)",
        stored_rows="count_if(NOT is_new)",
        channels=f"bit_or({CHANNEL_BIT})",
    )
    return (
        combined.groupBy("complaint_id")
        .agg(*aggregates)
        .filter("delta_rows > 0")
        .selectExpr(
            "complaint_id",
            "if(stored_rows = 0, 'insert', 'update') AS action",
            "delta_rows",
            "stored_rows",
            "stored_rows > 0 AND delta_rows > 1 AS ambiguous",
            "stored_rows > 0 AND bit_count(channels) > 1 AS cross_channel",
        )
    )


def fact_complaints(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table from all calls, web forms and social posts, including duplicates."""
    fact = Warehouse(spark, warehouse_dir).fact
    return update_fact(
        fact, read_complaints(spark, tables_dir), full_refresh=True
    ).read()


def fact_complaints_incremental(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = PERIOD_START,
) -> DataFrame:
    """Merge the complaints above the high-water mark into the fact table.

    If the table does not exist, it is first initialized from the rows loaded before ``since``.
    """
    complaints = read_complaints(spark, tables_dir)
    fact = Warehouse(spark, warehouse_dir).fact
    if not fact.exists():
        update_fact(fact, complaints.filter(f"load_timestamp < {literal(since)}"))
    return update_fact(fact, complaints).read()


def fact_complaints_current(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of each complaint's latest state, which reports are built on."""
    versions = Warehouse(spark, tables_dir).raw_versions(COMPLAINT_FEEDS)
    current = get_latest_complaints(read_complaints(spark, tables_dir))
    return (
        Warehouse(spark, warehouse_dir).current_fact.replace(current, versions).read()
    )


def merge_change_feed(
    spark: SparkSession, tables_dir: str, since: datetime = PERIOD_START
) -> DataFrame:
    """Preview the merge into a fact table containing the rows loaded before ``since``; nothing is written."""
    complaints = read_complaints(spark, tables_dir)
    target = complaints.filter(f"load_timestamp < {literal(since)}")
    return preview_merge(
        target, filter_above_high_water_mark(complaints, target, "load_timestamp")
    )
