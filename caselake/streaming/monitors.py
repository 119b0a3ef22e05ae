"""Streaming metrics for the complaint feeds: volume, data quality and open cases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caselake.feeds import Feed
from caselake.functions.expressions import named_columns, is_in
from caselake.functions.times import day_of, truncate_to_hour
from caselake.models.fact import COMPLAINT_KEY, IS_OPEN
from caselake.models.staging import union_channels, stage_complaints
from caselake.operators.merge import upsert_latest
from caselake.quality.violations import (
    HAS_BAD_STATUS,
    HAS_UNKNOWN_CUSTOMER,
    mark_known_customers,
)
from caselake.storage.table import DATA_FILE_PATH_SQL, TableMetadata, Table
from caselake.streaming.runner import Runner

ROW_CHECKS = {
    "n_records": "true",
    "null_ids": "complaint_id IS NULL",
    "null_customers": "complaint_id IS NOT NULL AND customer_id IS NULL",
    "unknown_customers": f"complaint_id IS NOT NULL AND {HAS_UNKNOWN_CUSTOMER}",
    "null_agents": "complaint_id IS NOT NULL AND agent_id IS NULL",
    "bad_statuses": f"complaint_id IS NOT NULL AND {HAS_BAD_STATUS}",
}
_OPEN_CASES_BY_FILE_COLUMNS = {
    "file": "string",
    "agent_id": "string",
    "open_complaints": "bigint",
    "blocked": "bigint",
    "oldest_complaint": "timestamp_ntz",
}


def count_hourly_volume(
    feeds: Mapping[Feed, DataFrame], counts: Table, runner: Runner
) -> StreamingQuery:
    """Maintain distinct complaint counts by event-time hour, channel and category.

    The deduplication state key includes the complaint ID, which spreads a busy hour across tasks and avoids skew.
    """
    group_cols = ["hour_start", "channel", "complaint_category"]
    updated_counts = (
        stage_complaints(feeds)
        .filter("complaint_date IS NOT NULL")
        .selectExpr(
            f"{truncate_to_hour('complaint_date')} AS hour_start",
            "channel",
            "complaint_category",
            "complaint_id",
        )
        .dropDuplicates()
        .groupBy(*group_cols)
        .agg(*named_columns(complaints="count(*)"))
    )
    counts.create(dict(updated_counts.dtypes))

    def process_batch(batch_df: DataFrame, _: TableMetadata) -> None:
        # Counts never decrease, so the max of the stored and new values is correct even if a batch is replayed.
        counts.replace(
            counts.read()
            .union(batch_df)
            .groupBy(*group_cols)
            .agg(*named_columns(complaints="max(complaints)"))
        )

    return runner.for_each_batch(updated_counts, process_batch, "update")


def monitor_quality(
    feeds: Mapping[Feed, DataFrame], customers: DataFrame, counts: Table, runner: Runner
) -> StreamingQuery:
    """Maintain counts of raw rows failing each check, by channel and load date. ``customers`` is a static table."""
    group_cols = {"channel": "string", "load_day": "date"}
    counts.create({**group_cols, **dict.fromkeys(ROW_CHECKS, "bigint")})
    check_exprs = [
        f"if({condition}, 1L, 0L) AS {name}" for name, condition in ROW_CHECKS.items()
    ]

    def process_batch(batch_df: DataFrame, commit_marker: TableMetadata) -> None:
        if counts.has(commit_marker):
            return
        flags_df = mark_known_customers(batch_df, customers).selectExpr(
            "channel", day_of("load_timestamp"), *check_exprs
        )
        totals_df = (
            counts.read()
            .union(flags_df)
            .groupBy(*group_cols)
            .agg(*named_columns(**{name: f"sum({name})" for name in ROW_CHECKS}))
        )
        counts.replace(totals_df, commit_marker)

    return runner.for_each_batch(union_channels(feeds), process_batch)


def track_open_cases(
    feeds: Mapping[Feed, DataFrame], states: Table, counts: Table, runner: Runner
) -> StreamingQuery:
    """Keep each agent's open complaints in ``counts``, from each complaint's newest row in ``states``.

    The oldest open date cannot be taken back when a complaint closes or moves. So subtotals are kept for each file
    of ``states``, and a batch summarizes only the files that its merge wrote. That also mends a stop at any point.
    """
    subtotals = Table(counts.location / "by_file")
    partial_aggs = named_columns(
        open_complaints=f"count_if({IS_OPEN})",
        blocked="count_if(resolution_status = 'Blocked')",
        oldest_complaint=f"min(complaint_date) FILTER (WHERE {IS_OPEN})",
    )
    final_aggs = named_columns(
        open_complaints="sum(open_complaints)",
        blocked="sum(blocked)",
        oldest_complaint="min(oldest_complaint)",
    )

    def process_batch(batch_df: DataFrame, _: TableMetadata) -> None:
        upsert_latest(states, batch_df, COMPLAINT_KEY, "load_timestamp")
        previous_df = subtotals.create(_OPEN_CASES_BY_FILE_COLUMNS).read()
        active_files = states.files()
        aggregated_files = {
            file for (file,) in previous_df.select("file").distinct().collect()
        }
        current_df = previous_df.filter(
            f"NOT {is_in('file', aggregated_files - active_files)}"
        )
        if new_files := active_files - aggregated_files:
            new_states_df = states.read(new_files).selectExpr(
                "*", f"{DATA_FILE_PATH_SQL} AS file"
            )
            current_df = current_df.union(
                new_states_df.groupBy("file", "agent_id").agg(*partial_aggs)
            )
        subtotals.replace(current_df)
        counts.replace(
            subtotals.read()
            .filter("open_complaints > 0")
            .groupBy("agent_id")
            .agg(*final_aggs)
        )

    return runner.for_each_batch(stage_complaints(feeds), process_batch)
