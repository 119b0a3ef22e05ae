"""Consistency audits between the marts and raw tables: merge drift, conflicting records and malformed keys."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caselake.defaults import PERIOD_START
from caselake.feeds import AGENTS, CUSTOMERS, FEEDS, Feed
from caselake.functions.expressions import column_list, named_columns
from caselake.functions.text import normalize_text
from caselake.models.dimensions import get_dimension_keys
from caselake.models.fact import (
    COMPLAINT_KEY,
    fact_complaints_incremental,
    get_latest_complaints,
    read_complaints,
)
from caselake.models.staging import stage_feed, view_name
from caselake.operators.skew import lookup_join
from caselake.operators.stack import union_by_name
from caselake.session import parallel_map
from caselake.sources.tables import read_raw
from caselake.storage.scratch import materialize


def find_merge_drift(fact_df: DataFrame, complaints_df: DataFrame) -> DataFrame:
    """Return complaints whose latest raw row differs from their latest fact row, with the type of ``drift``.

    The drift is ``stale`` if the fact table has an older row, ``overwritten`` if it has the id under another channel,
    and ``missing`` if it does not contain the id.
    """
    attributes_expr = f"struct({column_list(name for name in fact_df.columns if name not in COMPLAINT_KEY)})"
    channel_map_expr = (
        f"map_from_entries(collect_list(struct(channel, {attributes_expr})))"
    )
    stored_df = (
        get_latest_complaints(fact_df)
        .groupBy("complaint_id")
        .agg(*named_columns(stored=channel_map_expr))
    )
    drift_expr = "CASE WHEN stored IS NULL THEN 'missing' WHEN stored[channel] IS NULL THEN 'overwritten' ELSE 'stale' END"
    return (
        get_latest_complaints(complaints_df)
        .join(stored_df, "complaint_id", "left")
        .filter(f"NOT stored[channel] <=> {attributes_expr}")
        .selectExpr(
            "channel",
            "complaint_id",
            f"{drift_expr} AS drift",
            "resolution_status",
            "stored[channel].resolution_status AS status_in_fact",
            "load_timestamp",
        )
    )


def find_conflicting_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with conflicting rows, along with their ``n_records`` and ``differing_columns``.

    Only rows with duplicate keys are compared. The first key column must not be null.
    """
    diff_exprs = [
        f"if(min({name}) != max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1, '{name}', NULL)"
        for name in df.columns
        if name not in keys
    ]
    agg_exprs = named_columns(
        n_records="count(*)",
        differing_columns=f"concat_ws(',', {', '.join(diff_exprs)})",
    )
    duplicate_keys_df = materialize(
        df.groupBy(*keys).count().filter("count > 1").select(keys[0]), "repeated"
    )
    candidates_df = lookup_join(df, duplicate_keys_df, keys[:1], "left_semi")
    return (
        candidates_df.groupBy(*keys).agg(*agg_exprs).filter("differing_columns != ''")
    )


def suggest_key_repairs(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Suggest a repair for each orphaned key that matches exactly one parent key after normalization.

    Matching ignores case, surrounding spaces, leading zeros and a trailing ``.0``. Tools that cast ids to numbers
    cause such mismatches: ``007`` becomes ``7``, and ``1001`` becomes ``1001.0``.
    """
    normalized_key_expr = (
        rf"regexp_replace({normalize_text(key)}, r'^0*(\d+)(\.0+)?\z', '$1')"
    )
    parent_keys_df = get_dimension_keys(parent_df, key)
    unambiguous_df = (
        parent_keys_df.groupBy(*named_columns(bare=normalized_key_expr))
        .agg(*named_columns(repaired_key=f"min({key})", n="count(*)"))
        .filter("n = 1")
    )
    return (
        child_df.groupBy(key)
        .agg(*named_columns(n_records="count(*)", bare=normalized_key_expr))
        .join(unambiguous_df, "bare")
        .filter(f"{key} != repaired_key")
        .selectExpr(
            f"'{key}' AS column_name",
            f"{key} AS missing_key",
            "repaired_key",
            "n_records",
        )
    )


def fact_merge_drift(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = PERIOD_START,
) -> DataFrame:
    """Update the fact table, then list complaints lost or left stale by merging on id above a high-water mark."""
    fact_df = fact_complaints_incremental(spark, tables_dir, warehouse_dir, since)
    return find_merge_drift(fact_df, read_complaints(spark, tables_dir))


def conflicting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ids with conflicting values within a single load, where only a tie-breaker decides which row is kept."""

    def find_feed_conflicts(feed: Feed) -> DataFrame:
        staged_df = stage_feed(feed, read_raw(spark, tables_dir, feed))
        conflicts_df = find_conflicting_records(
            staged_df.withColumnRenamed(staged_df.columns[0], "id"),
            ["id", "load_timestamp"],
        )
        return conflicts_df.selectExpr(f"'{view_name(feed)}' AS model", "*")

    return union_by_name(parallel_map(spark, find_feed_conflicts, FEEDS))


def damaged_key_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest the matching customer or agent id for each malformed foreign key in the fact table."""
    complaints_df = read_complaints(spark, tables_dir)
    parent_feeds = {"customer_id": CUSTOMERS, "agent_id": AGENTS}
    return union_by_name(
        suggest_key_repairs(complaints_df, read_raw(spark, tables_dir, feed), key)
        for key, feed in parent_feeds.items()
    )
