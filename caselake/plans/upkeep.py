"""Table maintenance: backfill the fact table from its load history and compact raw tables."""

import json
import logging
from collections.abc import Iterator
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from caselake.feeds import CALL_LOGS
from caselake.functions.expressions import named_columns
from caselake.functions.times import truncate_to_week
from caselake.models.fact import merge_complaints, read_complaints
from caselake.operators.latest import collapse_by_max
from caselake.operators.merge import MergeCounts, filter_above_high_water_mark
from caselake.operators.skew import lookup_join
from caselake.sources.literals import create_literal_df
from caselake.sources.tables import read_raw
from caselake.storage.scratch import materialize, materialized
from caselake.storage.table import TableMetadata, Table
from caselake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_WEEK_METADATA_PREFIX = "replayed week "
_WEEKS_SCHEMA = (
    "week_start date, delta_rows bigint, rows_updated bigint, rows_inserted bigint, fact_rows bigint,"
    " mark timestamp_ntz"
)


class MergedWeek(NamedTuple):
    week_start: date
    delta_rows: int
    rows_updated: int
    rows_inserted: int
    fact_rows: int
    mark: datetime


def replay_weeks(fact_table: Table, complaints_df: DataFrame) -> Iterator[MergedWeek]:
    """Merge complaints into the fact table in weekly batches by load time, yielding each week's metrics.

    The replay starts from the table's high-water mark, so an interrupted replay can simply be rerun.
    Each week's metrics are committed together with its rows; see ``get_replayed_weeks``.

    The complaints are read once and materialized, partitioned by week, because a merge reads its delta several
    times and Spark cannot skip Parquet row groups on a ``timestamp_ntz`` filter.
    """
    pending_df = complaints_df.filter("load_timestamp IS NOT NULL")
    row_count = 0
    if fact_table.exists():
        pending_df = filter_above_high_water_mark(
            pending_df, fact_table.read(), "load_timestamp"
        )
        row_count = fact_table.read().count()
    agg_exprs = named_columns(
        week_start="date_from_unix_date(week)",
        last_load="max(load_timestamp)",
        delta_rows="count(*)",
    )
    with materialized(
        pending_df.selectExpr(
            "*", f"unix_date({truncate_to_week('load_timestamp')}) AS week"
        ),
        "week",
    ) as partitioned_df:
        for week, week_start, last_load, delta_rows in sorted(
            partitioned_df.groupBy("week").agg(*agg_exprs).collect()
        ):
            delta_df = partitioned_df.filter(f"week = {week}").drop("week")
            merge_complaints(
                fact_table,
                delta_df,
                partial(
                    _build_week_metadata, week_start, delta_rows, row_count, last_load
                ),
            )
            merged_week = get_replayed_weeks(fact_table)[-1]
            row_count = merged_week.fact_rows
            yield merged_week


def _build_week_metadata(
    week_start: date,
    delta_rows: int,
    earlier_size: int,
    mark: datetime,
    merged: MergeCounts,
) -> TableMetadata:
    metrics = [delta_rows, *merged, earlier_size + merged.inserted, mark.isoformat()]
    return {f"{_WEEK_METADATA_PREFIX}{week_start}": json.dumps(metrics)}


def get_replayed_weeks(fact_table: Table) -> list[MergedWeek]:
    """Return all weeks replayed into the fact table by any run, in chronological order."""
    entries = (
        (key, json.loads(value))
        for key, value in fact_table.notes.items()
        if key.startswith(_WEEK_METADATA_PREFIX)
    )
    return sorted(
        MergedWeek(
            date.fromisoformat(key.removeprefix(_WEEK_METADATA_PREFIX)),
            *counts,
            datetime.fromisoformat(high_water_mark),
        )
        for key, (*counts, high_water_mark) in entries
    )


def get_latest_file_versions(raw_df: DataFrame) -> DataFrame:
    """Return the rows of each file's latest version. A version with no load time was added manually and ranks as latest."""
    latest_load_expr = (
        "if(count_if(load_timestamp IS NULL) > 0, NULL, max(load_timestamp))"
    )
    versions_df = materialize(
        raw_df.groupBy("source_stem").agg(*named_columns(_newest=latest_load_expr)),
        "versions",
    )
    return (
        lookup_join(raw_df, versions_df, ["source_stem"])
        .filter("load_timestamp <=> _newest")
        .select(*raw_df.columns)
    )


def compact(table: Table) -> Table:
    """Overwrite a raw table with the deduplicated rows of each file's latest version.

    A row loaded by several manifests is kept once, with the highest ``manifest`` value.
    """
    latest_df = get_latest_file_versions(table.read())
    if "manifest" not in latest_df.columns:
        return table.replace(latest_df.distinct())
    return table.replace(
        collapse_by_max(
            latest_df, [name for name in latest_df.columns if name != "manifest"]
        )
    )


def fact_backfill_by_week(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the fact table by replaying its load history as weekly merges. Reports all weeks, even when resumed."""
    fact_table = Warehouse(spark, warehouse_dir).fact
    for week in replay_weeks(fact_table, read_complaints(spark, tables_dir)):
        log.info("merged the week of %s", week.week_start)
    return create_literal_df(spark, get_replayed_weeks(fact_table), _WEEKS_SCHEMA)


def raw_compaction(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact the stored call logs by dropping superseded file versions and duplicates from retried loads.

    If the table does not exist in the warehouse, it is initialized from the exported table.
    """
    table = Warehouse(spark, warehouse_dir).raw(CALL_LOGS)
    if not table.exists():
        table.replace(read_raw(spark, tables_dir, CALL_LOGS))
    return compact(table).read()
