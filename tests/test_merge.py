import pytest

from caselake.feeds import CALL_LOGS
from caselake.models.fact import update_fact
from caselake.models.staging import stage_feed
from caselake.operators.latest import collapse_by_max, latest_per_key
from caselake.operators.merge import (
    MergeCounts,
    filter_above_high_water_mark,
    merge_into,
    upsert_latest,
)
from caselake.sources.literals import create_literal_df
from caselake.storage.table import Table
from tests.builders import day, physical_plan, make_raw_df, recording_writes
from tests.compare import assert_rows


@pytest.fixture
def rows(spark):
    return lambda *records: create_literal_df(
        spark, records, "value string, key string, at timestamp_ntz"
    )


def test_latest_per_key_is_independent_of_input_order(rows):
    versions = [
        ("a", "tie", day(2)),
        ("b", "tie", day(2)),
        (None, "tie", day(2)),
        ("z", "tie", day(1)),
    ]
    versions += [(None, "by hand", None), ("z", "by hand", day(9))]
    for records in (versions, versions[::-1]):
        assert_rows(
            latest_per_key(rows(*records), ["key"], "at"),
            [("b", "tie", day(2)), (None, "by hand", None)],
        )


def test_latest_per_key_partially_deduplicates_before_shuffle(rows):
    plan = physical_plan(
        latest_per_key(rows(("a", "k", day(1)), ("b", "k", day(2))), ["key"], "at")
    )
    assert "Partial" in plan.partition("Exchange")[2] and plan.count("Exchange") == 1


def test_collapse_by_max_aggregates_columns_independently(rows):
    assert_rows(
        collapse_by_max(rows(("z", "k", day(1)), ("a", "k", day(2))), ["key"]),
        [("k", "z", day(2))],
    )


def test_high_water_mark_filter_is_exclusive(rows, folder):
    source_df = (
        Table(folder)
        .replace(rows(*[("x", "k", ts) for ts in (day(1), day(2), day(3), None)]))
        .read()
    )
    filtered_df = filter_above_high_water_mark(
        source_df, rows(("x", "k", day(2))), "at"
    )
    assert_rows(filtered_df, [("x", "k", day(3))])
    assert "GreaterThan(at," in physical_plan(filtered_df)
    assert filter_above_high_water_mark(source_df, rows(), "at").count() == 4


def test_merge_updates_all_matches_and_inserts_unmatched_duplicates(
    rows, folder, no_broadcast
):
    table = Table(folder)
    assert (
        merge_into(
            table,
            rows(*[("old", "k", day(1))] * 3, ("old", "kept", day(1))),
            ["key"],
            "at",
        )
        == 0
    )
    delta_df = rows(
        ("z", "k", day(2)),
        (None, "k", day(3)),
        ("new", "n", day(2)),
        ("new", "n", day(2)),
    )
    assert merge_into(table, delta_df, ["key"], "at") == 3
    assert_rows(
        table.read(),
        [
            *[(None, "k", day(3))] * 3,
            ("old", "kept", day(1)),
            *[("new", "n", day(2))] * 2,
        ],
    )


def test_strict_merge_rejects_duplicate_source_keys_only_when_matched(rows, folder):
    table = Table(folder).replace(rows(("old", "k", day(1))))
    with pytest.raises(Exception, match="several delta rows match"):
        merge_into(table, rows(("a", "k", day(2)), ("b", "k", day(2))), ["key"])
    assert_rows(table.read(), [("old", "k", day(1))])
    delta_rows = [("a", "k", day(2)), ("a", "n", day(2)), ("b", "n", day(2))]
    merge_into(table, rows(*delta_rows), ["key"])
    assert_rows(table.read(), delta_rows)


def test_null_keys_never_match(rows, folder):
    table = Table(folder).replace(
        rows(("old", None, day(1)), ("old", "k", day(1))).coalesce(1)
    )
    merge_into(table, rows(("new", None, day(2)), ("new", "k", day(2))), ["key"], "at")
    assert_rows(
        table.read(),
        [("old", None, day(1)), ("new", None, day(2)), ("new", "k", day(2))],
    )


def test_files_without_matched_keys_are_not_rewritten(rows, folder):
    table = Table(folder).replace(rows(("old", "quiet", day(1))))
    unmatched_files = table.files()
    table.append(rows(("old", "busy", day(2))))
    merge_into(table, rows(("new", "busy", day(3))), ["key"])
    upsert_latest(table, rows(("newer", "busy", day(4))), ["key"], "at")
    assert unmatched_files < table.files()
    assert_rows(table.read(), [("old", "quiet", day(1)), ("newer", "busy", day(4))])
    files_before = table.files()
    merge_into(table, rows(), ["key"])
    assert table.files() == files_before


def test_daily_merge_scans_keys_once_and_rewrites_only_matched_partitions(
    spark, warehouse, no_broadcast
):
    def stage_calls(*records):
        raw_df = make_raw_df(
            spark,
            CALL_LOGS,
            *({"call_id": key, "load_timestamp": ts} for key, ts in records),
        )
        return stage_feed(CALL_LOGS, raw_df)

    fact = update_fact(
        warehouse.fact,
        stage_calls(*((f"{n}-{d}", day(d)) for d in range(1, 9) for n in range(20))),
    )
    files_before = fact.files()
    with recording_writes() as recorder:
        recorder.set(plans := [])
        update_fact(fact, stage_calls(("3-7", day(9)), ("4-new", day(9))))
    (replaced_file,) = files_before - fact.files()
    assert len(files_before) == 8 and "2026-01-07" in replaced_file
    assert_rows(
        fact.read().selectExpr("count(*)", "count_if(day(load_timestamp) = 9)"),
        [(161, 2)],
    )
    probe_plan = plans[0]
    assert (
        probe_plan.count("FileScan") == 1
        and "GreaterThanOrEqual(complaint_id,3-7)" in probe_plan
    )
    assert (
        "BroadcastHashJoin"
        in probe_plan.partition("FileScan")[0].rpartition("Exchange hashpartitioning")[
            2
        ]
    )


def test_update_rewrites_one_bounded_file_without_shuffling_unchanged_rows(
    rows, folder
):
    target_rows = [("old", f"{i:02}", day(1)) for i in range(40)]
    table = Table(folder, "date(at)", ["key"], rows_per_file=10).replace(
        rows(*target_rows)
    )
    files_before = table.files()
    with recording_writes() as recorder:
        recorder.set(plans := [])
        merge_into(table, rows(("new", "00", day(2))), ["key"], "at")
    assert len(files_before) == 4 and len(files_before - table.files()) == 1
    assert_rows(table.read(), [("new", "00", day(2)), *target_rows[1:]])
    last_branch = "".join(
        line for line in plans[-1].splitlines() if line.lstrip().startswith("+-")
    )
    assert "LeftAnti" in last_branch and "Exchange hashpartitioning" not in last_branch


def test_key_filter_false_positives_are_neither_dropped_nor_duplicated(
    rows, folder, no_broadcast
):
    target_rows = [("old", str(i), day(1)) for i in range(5000)] * 2
    updates = [("new", str(i), day(2)) for i in range(0, 5000, 25)]
    inserts = [("added", f"{i}+", day(2)) for i in range(5000)] * 2
    table = Table(folder, "date(at)", ["key"]).replace(rows(*target_rows))
    counts = []
    merge_into(table, rows(*updates, *inserts), ["key"], "at", counts.append)
    assert counts == [MergeCounts(updated=400, inserted=10_000)]
    assert_rows(
        table.read(),
        [*(row for row in target_rows if int(row[1]) % 25), *updates * 2, *inserts],
    )


def test_upsert_never_replaces_newer_row_with_older(rows, folder):
    table = Table(folder)
    for batch_df in (
        rows(("new", "k", day(2))),
        rows(("old", "k", day(1)), ("late", "n", day(1))),
    ):
        upsert_latest(table, batch_df, ["key"], "at")
        upsert_latest(table, batch_df, ["key"], "at")
    assert_rows(table.read(), [("new", "k", day(2)), ("late", "n", day(1))])
