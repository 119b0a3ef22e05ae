from datetime import date

import pytest

from caselake.feeds import CUSTOMERS
from caselake.plans.salvage import get_quarantine_lake, run_salvage
from caselake.sources.feed_sources import (
    CustomerFiles,
    SocialMediaFiles,
)
from caselake.sources.sheet import grid_to_table, read_sheet_export
from caselake.storage.lake import Lake
from tests.builders import day, snapshot_mtimes, write_files
from tests.compare import assert_rows

# Synthetic source files for these tests; some are deliberately corrupted.
SOURCE_FILES = {
    "customers/good [1].CSV": 'Customer ID,Date Of Birth,Address,Loyalty Tier\n007,01/02/1990,"1 ""Old""\nRoad",gold\n',
    "customers/bad.csv": "customer_id,Signup_Date\n1,2026-01-01\n2,2026-02-30\n",
    "call logs/a.csv": "Notes,Call: ID,Call_Start_Time\nx,1,junk\ny,2,2026-01-03\n",
    "call logs/resent/a.csv": "Call ID\nignored\n",
    "call logs/none.csv": "Call ID\n",
    "call logs/upper.CSV": "Call ID\nignored\n",
    "social_medias/good.json": '[{"complaint_id": "s", "Agent ID": 1001}]',
    "social_medias/cut.json": '[{"complaint_id": "s"}, {"compl',
}


@pytest.fixture
def source(tmp_path):
    return write_files(tmp_path / "source", SOURCE_FILES)


def test_salvage_is_idempotent_after_partial_failure(
    spark, source, lake, tmp_path, monkeypatch
):
    original_land = Lake.land

    def fail_after_quarantine(target_lake, feed, df, stems, *args, **kwargs):
        if target_lake is lake and list(stems) == ["customers/bad.csv"]:
            raise OSError("stopped")
        return original_land(target_lake, feed, df, stems, *args, **kwargs)

    sources = [CustomerFiles(spark, source), SocialMediaFiles(spark, source)]
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(Lake, "land", fail_after_quarantine)
        run_salvage(sources, lake, day(5))
    mtimes_before_retry = snapshot_mtimes(tmp_path / "the lake/raw_datas")
    expected = [
        ("customers", "customers/bad.csv", "salvaged", 1, 1, "signup_date"),
        ("social_media", "social_medias/cut.json", "unreadable", 0, 0, None),
    ]
    for _ in range(2):
        assert_rows(run_salvage(sources, lake, day(5)), expected)
    assert (
        mtimes_before_retry.items()
        < snapshot_mtimes(tmp_path / "the lake/raw_datas").items()
    )
    assert_rows(
        lake.read(CUSTOMERS).select("customer_id", "signup_date"),
        [("007", None), ("1", date(2026, 1, 1))],
    )
    quarantined_df = get_quarantine_lake(lake).read(
        CUSTOMERS, {"customer_id": "string", "signup_date": "string"}
    )
    assert_rows(quarantined_df, [("2", "2026-02-30", day(5), "bad")])


def test_ragged_sheet_preserves_cells_and_blank_rows(spark, tmp_path):
    write_files(
        tmp_path, {"_staff.csv": 'Id,Name,Years\r\n1,Al,3,North\r\n\r\n2,"B\no"\n'}
    )
    sheet_df = grid_to_table(read_sheet_export(spark, tmp_path / "_staff.csv"))
    assert_rows(
        sheet_df, [("1", "Al", "3", "North"), ("", "", "", ""), ("2", "B\no", "", "")]
    )
