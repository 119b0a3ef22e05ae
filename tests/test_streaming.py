"""Streaming job tests that restart jobs between input batches and replay a batch after a simulated failure."""

from datetime import timedelta
from pathlib import Path

import pytest

from caselake.cli import main
from caselake.feeds import (
    CALL_LOGS,
    COMPLAINT_FEEDS,
    CUSTOMERS,
    FEEDS,
    SOCIAL_MEDIA,
    WEBFORMS,
)
from caselake.plans.bulk_load import ensure_raw_table
from caselake.sources.feed_sources import CallLogFiles
from caselake.storage.table import Table
from caselake.streaming.escalations import match_escalations
from caselake.streaming.ingest import deduplicate_calls, ingest_call_logs
from caselake.streaming.jobs import STREAMS
from caselake.streaming.marts import maintain_customers, maintain_fact
from caselake.streaming.monitors import (
    count_hourly_volume,
    monitor_quality,
    track_open_cases,
)
from caselake.streaming.runner import Runner, read_raw_stream
from tests.builders import day, make_raw_df, write_files
from tests.compare import assert_rows


class FailBeforeCommitRunner(Runner):
    """Runner that fails after processing a batch but before committing it to the checkpoint."""

    def for_each_batch(self, stream, process_batch, output_mode="append"):
        def process_and_fail(batch_df, batch_token):
            process_batch(batch_df, batch_token)
            raise OSError("stopped")

        with pytest.raises(Exception, match="stopped"):
            super().for_each_batch(stream, process_and_fail, output_mode)


class StreamSourceWriter:
    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root
        self.runner = Runner(root / "progress")
        self.with_replay = (FailBeforeCommitRunner(root / "progress"), self.runner)
        self.streams = {
            feed: read_raw_stream(spark, feed, root / feed.name) for feed in FEEDS
        }
        self.complaints = {feed: self.streams[feed] for feed in COMPLAINT_FEEDS}

    def deliver(self, feed, *records) -> None:
        make_raw_df(self.spark, feed, *records).coalesce(1).write.mode(
            "append"
        ).parquet(str(self.root / feed.name))


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamSourceWriter(spark, tmp_path)


@pytest.fixture
def table(folder):
    return Table(folder / "result")


def make_call_record(call_id, loaded_at=None, **fields) -> dict:
    return {"call_id": call_id, "load_timestamp": loaded_at, **fields}


def test_call_log_files_are_ingested_exactly_once(spark, arrivals, tmp_path, table):
    source = CallLogFiles(
        spark,
        write_files(
            tmp_path / "source", {"call logs/a.csv": "Call ID,Agent ID\n1,x\n1,x\n"}
        ),
    )
    for runner in arrivals.with_replay:
        ingest_call_logs(source, table, runner)
    write_files(
        tmp_path / "source",
        {
            "call logs/_again/.a.csv": "agentid,CALL: ID\ny,2\n",
            "call logs/b.CSV": "callid\n3\n",
        },
    )
    for _ in range(2):
        ingest_call_logs(source, table, arrivals.runner, files_per_batch=1)
    ingested_df = (
        table.read()
        .filter("load_timestamp IS NOT NULL")
        .select("callid", "agentid", "file_key")
    )
    assert_rows(
        ingested_df,
        [*[("1", "x", "call logs/a.csv")] * 2, ("2", "y", "call logs/_again/.a.csv")],
    )


def test_running_ingest_discovers_new_files(spark, tmp_path, table):
    source = CallLogFiles(spark, tmp_path / "source")
    query = ingest_call_logs(source, table, Runner(tmp_path / "progress", "1 second"))
    write_files(
        tmp_path / "upload",
        {"call logs/_a.csv": "Call ID\n1\n", "call logs/again/_a.csv": "Call ID\n2\n"},
    )
    (tmp_path / "upload").rename(tmp_path / "source")
    for _ in range(120):
        if table.was_written() or query.awaitTermination(1):
            break
    query.stop()
    assert_rows(table.read().select("callid"), [("1",), ("2",)])


def test_calls_are_deduplicated_across_restarts(spark, arrivals, tmp_path):
    for records in (
        [
            make_call_record("1", day(9)),
            make_call_record("1", day(9)),
            make_call_record(None),
        ],
        [
            make_call_record("1", day(1)),
            make_call_record("1", resolution_status="Resolved"),
        ],
    ):
        arrivals.deliver(CALL_LOGS, *records)
        deduplicate_calls(
            arrivals.streams[CALL_LOGS], tmp_path / "calls", arrivals.runner
        )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/calls").select("call_id", "resolution_status"),
        [("1", None), ("1", "Resolved")],
    )


def test_fact_table_keeps_latest_record_across_channels(arrivals, warehouse):
    arrivals.deliver(
        CALL_LOGS,
        make_call_record("stays", day(5)),
        make_call_record("overwritten", day(5)),
        make_call_record(None),
    )
    maintain_fact(arrivals.complaints, warehouse.fact, arrivals.runner)
    webforms = [("stays", day(1)), ("overwritten", None), ("late", day(1))]
    arrivals.deliver(
        WEBFORMS,
        *(
            {"request_id": request_id, "load_timestamp": loaded_at}
            for request_id, loaded_at in webforms
        ),
    )
    for runner in arrivals.with_replay:
        maintain_fact(arrivals.complaints, warehouse.fact, runner)
    assert_rows(
        warehouse.fact.read().select("complaint_id", "channel"),
        [("stays", "call"), ("overwritten", "webform"), ("late", "webform")],
    )


def test_running_query_ignores_stale_customer_record(arrivals, tmp_path, table):
    query = maintain_customers(
        arrivals.streams[CUSTOMERS],
        table,
        Runner(tmp_path / "progress", "100 milliseconds"),
    )
    for email, loaded_at in ((" New@X.test ", day(2)), ("old@x.test", day(1))):
        arrivals.deliver(
            CUSTOMERS, {"customer_id": "C", "email": email, "load_timestamp": loaded_at}
        )
        query.processAllAvailable()
    query.stop()
    assert_rows(
        table.read().select("customer_id", "email", "last_load_ts"),
        [("C", "new@x.test", day(2))],
    )


def test_hourly_volume_includes_late_data_and_counts_distinct_ids(arrivals, table):
    arrivals.deliver(
        CALL_LOGS,
        make_call_record("1", call_start_time=day(1)),
        make_call_record("2", call_start_time=day(30)),
        make_call_record("3"),
    )
    count_hourly_volume(arrivals.complaints, table, arrivals.runner)
    arrivals.deliver(
        CALL_LOGS,
        *(
            make_call_record(call_id, call_start_time=day(1) + timedelta(minutes=59))
            for call_id in ("1", "4", "4")
        ),
    )
    for runner in arrivals.with_replay:
        count_hourly_volume(arrivals.complaints, table, runner)
    assert_rows(table.read(), [(day(1), "call", None, 2), (day(30), "call", None, 1)])


def test_replayed_batch_is_not_double_counted(spark, arrivals, table):
    customers_df = make_raw_df(
        spark, CUSTOMERS, {"customer_id": "C"}, {"customer_id": "C"}
    )
    arrivals.deliver(
        CALL_LOGS,
        make_call_record(None),
        make_call_record(
            "1", customer_id="C", agent_id="a", resolution_status="Resolved"
        ),
    )
    monitor_quality(arrivals.complaints, customers_df, table, arrivals.runner)
    arrivals.deliver(
        CALL_LOGS,
        make_call_record("2", customer_id="c", resolution_status="resolved"),
        make_call_record("3", day(1, 5), agent_id="a"),
    )
    for runner in arrivals.with_replay:
        monitor_quality(arrivals.complaints, customers_df, table, runner)
    assert_rows(
        table.read(),
        [("call", None, 3, 1, 0, 1, 1, 1), ("call", day(1).date(), 1, 0, 1, 0, 0, 0)],
    )


def test_batches_from_another_job_are_not_treated_as_replays(
    spark, arrivals, tmp_path, table
):
    arrivals.deliver(CALL_LOGS, make_call_record(None))
    for job_name in ("first", "second"):
        monitor_quality(
            arrivals.complaints,
            make_raw_df(spark, CUSTOMERS),
            table,
            Runner(tmp_path / job_name),
        )
    assert_rows(table.read().select("n_records"), [(2,)])


def test_open_case_counts_reflect_closed_and_reassigned_complaints(
    arrivals, warehouse, table
):
    def make_state_record(call_id, load_day, agent_id, status, start_day):
        return make_call_record(
            call_id,
            day(load_day),
            agent_id=agent_id,
            resolution_status=status,
            call_start_time=day(start_day),
        )

    arrivals.deliver(
        CALL_LOGS,
        make_state_record("1", 5, "a", "Blocked", 1),
        make_state_record("2", 5, "a", "Backlog", 2),
        make_state_record("3", 5, "b", "Backlog", 3),
    )
    track_open_cases(
        arrivals.complaints, warehouse.complaint_states, table, arrivals.runner
    )
    assert_rows(table.read(), [("a", 2, 1, day(1)), ("b", 1, 0, day(3))])
    arrivals.deliver(
        CALL_LOGS,
        make_state_record("1", 6, "a", "Resolved", 1),
        make_state_record("2", 4, "a", "Resolved", 2),
        make_state_record("3", 6, None, "Blocked", 3),
    )
    for runner in arrivals.with_replay:
        track_open_cases(arrivals.complaints, warehouse.complaint_states, table, runner)
    assert_rows(table.read(), [("a", 1, 0, day(2)), (None, 1, 1, day(3))])


def test_posts_match_latest_prior_call_regardless_of_arrival_order(
    arrivals, folder, table
):
    def make_post(complaint_id, posted_at):
        return {
            "complaint_id": complaint_id,
            "customer_id": "C",
            "request_date": posted_at,
        }

    def make_customer_call(call_id, started_at):
        return make_call_record(call_id, customer_id="C", call_start_time=started_at)

    def run_job(runner):
        match_escalations(
            arrivals.streams[CALL_LOGS],
            arrivals.streams[SOCIAL_MEDIA],
            Table(folder / "timeline"),
            table,
            runner,
        )

    arrivals.deliver(
        SOCIAL_MEDIA, make_post("improved", day(2, 12)), make_post("kept", day(10, 12))
    )
    arrivals.deliver(
        CALL_LOGS,
        make_customer_call("early", day(2)),
        make_customer_call("best", day(10, 11)),
        make_customer_call("waiting", day(20)),
    )
    run_job(arrivals.runner)
    arrivals.deliver(
        CALL_LOGS,
        make_customer_call("a", day(2, 12)),
        make_customer_call("b", day(2, 12)),
        make_customer_call("worse", day(9, 13)),
    )
    arrivals.deliver(
        SOCIAL_MEDIA,
        *[make_post("just in time", day(21))] * 2,
        make_post("too late", day(21) + timedelta(microseconds=1)),
    )
    for runner in arrivals.with_replay:
        run_job(runner)
    assert_rows(
        table.read().select("complaint_id", "call_id"),
        [("improved", "b"), ("kept", "best"), ("just in time", "waiting")],
    )


@pytest.mark.parametrize("name", STREAMS)
def test_cli_stream_command_populates_named_table(spark, arrivals, warehouse, name):
    arrivals.deliver(CUSTOMERS, {"customer_id": "C"})
    arrivals.deliver(
        CALL_LOGS,
        make_call_record(
            "1", customer_id="C", call_start_time=day(1), resolution_status="Backlog"
        ),
    )
    arrivals.deliver(
        SOCIAL_MEDIA,
        {"complaint_id": "2", "customer_id": "C", "request_date": day(1, 1)},
    )
    ensure_raw_table(warehouse, CUSTOMERS)
    path_args = [
        f"--arrivals={arrivals.root}",
        f"--warehouse={warehouse.root}",
        f"--progress={arrivals.root}/progress",
    ]
    assert main(["stream", name, *path_args]) == 0
    (view,) = (view for view in warehouse.publish_views() if view.endswith(name))
    assert spark.table(view).count() > 0
