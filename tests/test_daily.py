"""End-to-end tests of daily runs through the CLI and ``run_daily_pipeline``."""

from unittest.mock import Mock

import pytest

from caselake.cli import main
from caselake.feeds import CALL_LOGS, FEEDS
from caselake.plans import daily, load
from caselake.plans.bulk_load import conform_to_raw_schema
from caselake.sources.feed_sources import file_sources
from caselake.streaming import intake
from tests.builders import day, make_raw_df, write_files
from tests.compare import assert_rows

CALL_HEADER = "Call ID,Customer ID,Agent ID,Resolution Status\n"

# Synthetic source files for these tests.
FIRST_DAY_FILES = {
    "staff.csv": "No,Name,Years,State\n7,Al,senior,North\n",
    "customers/1.csv": "Customer ID,Email\nC1, A@X.test\n",
    "call logs/1.csv": CALL_HEADER + "K1,C1,7,Backlog\n",
    "social_medias/1.json": '[{"complaint_id": "S1", "Customer ID": "C1"}]',
}


def test_failed_stage_aborts_pipeline(spark, tmp_path, lake, warehouse):
    outcomes = daily.run_daily_pipeline(
        file_sources(spark, tmp_path / "absent"), lake, warehouse, day(1)
    )
    assert {stage: outcome.status for stage, outcome in outcomes.items()} == {
        "extract": "success",
        "load": "failed",
    }
    assert not warehouse.fact.exists()
    with pytest.raises(RuntimeError, match="holds no files"):
        outcomes["load"].or_raise()


def test_previously_loaded_feeds_do_not_require_new_files(
    spark, tmp_path, lake, warehouse
):
    for feed in FEEDS:
        warehouse.raw(feed).replace(
            conform_to_raw_schema(feed, make_raw_df(spark, feed))
        )
    write_files(
        tmp_path / "source", {"call logs/1.csv": FIRST_DAY_FILES["call logs/1.csv"]}
    )
    daily.run_daily_pipeline(
        file_sources(spark, tmp_path / "source"), lake, warehouse, day(1)
    )
    assert_rows(warehouse.fact.read().select("complaint_id"), [("K1",)])


@pytest.mark.parametrize(
    "owner, step", [(load, "record_files"), (intake, "maintain_fact")]
)
def test_intake_loads_fact_table_exactly_once_after_failure(
    spark, tmp_path, lake, warehouse, monkeypatch, owner, step
):
    path_args = [
        f"--source={tmp_path}/source",
        f"--lake={lake.root}",
        f"--warehouse={warehouse.root}",
    ]
    command = [
        "intake",
        *path_args,
        "--prefix=call_logs=calls/",
        "--folder=call_logs=phone",
    ]
    write_files(
        tmp_path / "source",
        {"calls/1.csv": CALL_HEADER + "K1,C1,7,Backlog\nK2,C1,7,Backlog\n"},
    )
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(owner, step, Mock(side_effect=OSError("stopped")))
        main([*command, f"--clock={day(1)}"])
    write_files(
        tmp_path / "source", {"calls/2.csv": CALL_HEADER + "K1,C1,7,Resolved\n"}
    )
    assert main([*command, f"--clock={day(2)}"]) == 0
    status_df = warehouse.fact.read().select("complaint_id", "resolution_status")
    assert_rows(status_df, [("K1", "Resolved"), ("K2", "Backlog")])
    arrivals_df = spark.read.option("recursiveFileLookup", True).parquet(
        warehouse.arrivals.exact
    )
    assert warehouse.raw(CALL_LOGS).read().count() == arrivals_df.count() == 3


def test_jobs_command_lists_job_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "backlog_aging: Show each agent's open complaints" in capsys.readouterr().out
