"""Test that jobs that modify stored tables are idempotent and resumable."""

import pytest

from caselake.control.ledger import get_landed_files, ledger_upsert, find_pending_files
from caselake.feeds import CALL_LOGS, COMPLAINT_FEEDS
from caselake.models.dimensions import dim_customers, dim_customers_incremental
from caselake.models.fact import (
    fact_complaints,
    fact_complaints_current,
    fact_complaints_incremental,
    read_complaints,
    read_current_complaints,
)
from caselake.plans.bulk_load import conform_to_raw_schema
from caselake.plans.transform import transform_warehouse
from caselake.plans.upkeep import fact_backfill_by_week, raw_compaction, replay_weeks
from caselake.sources.tables import read_table
from tests.builders import make_raw_df, recording_writes
from tests.compare import assert_rows


@pytest.mark.parametrize(
    "job",
    [fact_complaints, fact_complaints_incremental, raw_compaction, transform_warehouse],
)
def test_job_is_idempotent(spark, odd_tables, warehouse, job):
    first_run_rows = job(spark, odd_tables, warehouse.root.url).collect()
    assert_rows(job(spark, odd_tables, warehouse.root.url), first_run_rows)


def test_incremental_customer_load_is_idempotent(spark, odd_tables, warehouse):
    dim_customers_incremental(spark, odd_tables, warehouse.root.url)
    rerun_df = dim_customers_incremental(spark, odd_tables, warehouse.root.url)
    assert_rows(
        rerun_df,
        [(*row, "unchanged") for row in dim_customers(spark, odd_tables).collect()],
    )


def test_no_files_are_pending_after_ledger_upsert(spark, odd_tables, warehouse):
    ledger_df = ledger_upsert(spark, odd_tables, warehouse.root.url)
    assert (
        find_pending_files(
            get_landed_files(read_table(spark, odd_tables, "lake_objects")), ledger_df
        ).count()
        == 0
    )
    assert_rows(
        ledger_upsert(spark, odd_tables, warehouse.root.url), ledger_df.collect()
    )


def test_interrupted_backfill_resumes_from_fact_high_water_mark(
    spark, odd_tables, warehouse
):
    next(replay_weeks(warehouse.fact, read_complaints(spark, odd_tables)))
    weeks = fact_backfill_by_week(spark, odd_tables, warehouse.root.url).collect()
    assert_rows(fact_backfill_by_week(spark, odd_tables), weeks)
    fact_stats_df = warehouse.fact.read().selectExpr("count(*)", "max(load_timestamp)")
    assert_rows(fact_stats_df, [(weeks[-1].fact_rows, weeks[-1].mark)])


def test_backfill_scans_feeds_once_for_all_weeks(spark, odd_tables, warehouse):
    with recording_writes() as recorder:
        recorder.set(plans := [])
        weeks = list(replay_weeks(warehouse.fact, read_complaints(spark, odd_tables)))
    assert len(weeks) > 1 and sum("call_id" in plan for plan in plans) == 1


def test_materialized_current_complaints_are_used_only_when_fresh(spark, warehouse):
    root = warehouse.root.url
    for feed in COMPLAINT_FEEDS:
        warehouse.raw(feed).replace(
            conform_to_raw_schema(
                feed, make_raw_df(spark, feed, {"call_id": "1", "request_id": "2"})
            )
        )
    materialized_files = fact_complaints_current(spark, root, root).inputFiles()
    calls_df = read_current_complaints(spark, root, [CALL_LOGS])
    assert calls_df.inputFiles() == materialized_files
    assert_rows(calls_df.select("complaint_id"), [("1",)])
    warehouse.raw(CALL_LOGS).append(
        conform_to_raw_schema(
            CALL_LOGS, make_raw_df(spark, CALL_LOGS, {"call_id": "3"})
        )
    )
    assert_rows(
        read_current_complaints(spark, root, [CALL_LOGS]).select("complaint_id"),
        [("1",), ("3",)],
    )
