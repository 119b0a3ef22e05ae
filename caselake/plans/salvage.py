"""Salvage inputs that the extract rejected entirely because of a few unparseable timestamps.

Valid records are written to the input's usual output location, where the load picks them up. Invalid records are
written unchanged to a quarantine with the same layout as the lake. An input's quarantine is written before its output
and overwritten if the job restarts in between, so no record is lost or duplicated.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row

from caselake.feeds import Feed
from caselake.functions.expressions import named_columns, quoted
from caselake.operators.conform import (
    ERROR_COLUMN,
    parse_time_columns,
    invalid_time_columns_sql,
    with_load_timestamp,
)
from caselake.operators.stack import union_by_name
from caselake.plans.extract import extract_feed
from caselake.session import parallel_map
from caselake.sources.feed_sources import FeedSource
from caselake.sources.listing import INPUT_COLUMN, iter_batches
from caselake.storage.lake import Lake
from caselake.storage.scratch import materialize, spool_rows, temporary_results

# Metadata columns on a quarantined record: its source input and the time columns that failed to parse.
ORIGIN, REFUSED = "from input", "refused columns"

REPORT_SCHEMA = "feed string, input_name string, status string, rows_landed bigint, rows_quarantined bigint, bad_columns string"


def get_quarantine_lake(lake: Lake) -> Lake:
    return Lake(lake.spark, lake.root / "quarantine")


def run_salvage(
    sources: Sequence[FeedSource], lake: Lake, load_time: datetime
) -> DataFrame:
    """Extract the sources, salvage rejected inputs, and report on every input that was ever rejected.

    An input is either ``salvaged``, with its stored record counts and ``bad_columns``, or ``unreadable`` if it cannot
    be split into records. Outputs of accepted inputs are never modified, and a rerun returns the same report.
    """

    def salvage_feed(source: FeedSource) -> DataFrame:
        rejected_df = (
            extract_feed(source, lake, load_time)
            .filter("status = 'rejected'")
            .select("input_name")
        )
        batches = iter_batches(
            source.inputs().join(rejected_df, "input_name", "left_semi")
        )
        unreadable_names = (
            name
            for batch in batches
            for name in _salvage_batch(source, lake, load_time, batch)
        )
        report_rows = (
            (source.feed.name, name, "unreadable", 0, 0, None)
            for name in unreadable_names
        )
        unreadable_df = spool_rows(lake.spark, report_rows, REPORT_SCHEMA)
        return unreadable_df.unionByName(_build_salvage_report(source.feed, lake))

    return union_by_name(parallel_map(lake.spark, salvage_feed, sources))


def _salvage_batch(
    source: FeedSource, lake: Lake, load_time: datetime, batch: Sequence[Row]
) -> list[str]:
    """Quarantine the batch's invalid records, land the valid ones, and return the names of unreadable inputs."""
    feed = source.feed
    stems = {item.input_name: item.stem for item in batch}
    with temporary_results(lake.spark):
        text_df = with_load_timestamp(source.read_text(batch), load_time)
        checked_df = materialize(
            text_df.selectExpr(
                "*",
                f"{invalid_time_columns_sql(feed.landed_columns)} AS {quoted(REFUSED)}",
            )
        )
        is_valid = (
            f"size({quoted(REFUSED)}) = 0"
            + f" AND {quoted(ERROR_COLUMN)} IS NULL" * (ERROR_COLUMN in text_df.columns)
        )
        invalid_df = checked_df.filter(f"NOT ({is_valid})").selectExpr(
            "*", f"{quoted(INPUT_COLUMN)} AS {quoted(ORIGIN)}"
        )
        quarantine_results = get_quarantine_lake(lake).land(
            feed, invalid_df, stems, refresh=True
        )
        readable_stems = {
            name: stem
            for name, stem in stems.items()
            if not quarantine_results[name].fault
        }
        valid_df = (
            checked_df.filter(is_valid)
            .filter(checked_df[INPUT_COLUMN].isin(list(readable_stems)))
            .drop(REFUSED)
        )
        lake.land(
            feed,
            parse_time_columns(valid_df, feed.landed_columns),
            readable_stems,
            headers=source.headers(batch),
        )
    return [name for name in stems if name not in readable_stems]


def _build_salvage_report(feed: Feed, lake: Lake) -> DataFrame:
    """Build the report for a feed's salvaged inputs from the stored data."""
    quarantined_df = get_quarantine_lake(lake).read(
        feed, {ORIGIN: "string", REFUSED: "array<string>"}
    )
    bad_columns_expr = f"array_join(sort_array(array_distinct(flatten(collect_set({quoted(REFUSED)})))), ',')"
    input_stats_df = quarantined_df.groupBy("source_stem", ORIGIN).agg(
        *named_columns(rows_quarantined="count(*)", bad_columns=bad_columns_expr)
    )
    return input_stats_df.join(
        lake.read(feed).groupBy("source_stem").count(), "source_stem", "left"
    ).selectExpr(
        f"'{feed.name}' AS feed",
        f"{quoted(ORIGIN)} AS input_name",
        "'salvaged' AS status",
        "coalesce(count, 0) AS rows_landed",
        "rows_quarantined",
        "bad_columns",
    )
