import json
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caselake.control.ledger import changed_files, get_loaded_files
from caselake.control.manifests import manifest_build, read_manifest, write_manifests
from caselake.feeds import AGENTS, CALL_LOGS, WEBFORMS
from caselake.plans.bulk_load import load_manifest, load_prefix, replay_manifests
from caselake.plans.load import Loader
from caselake.plans.upkeep import compact
from caselake.session import session_settings
from caselake.sources.literals import create_literal_df
from caselake.sources.tables import MANIFEST_ENTRIES_TYPE
from caselake.storage.location import Location
from caselake.storage.warehouse import Warehouse
from tests.builders import day, snapshot_mtimes, write_files
from tests.compare import assert_rows


@pytest.fixture
def land(tmp_path, lake):
    """Return a helper that writes one Parquet file of call IDs to the lake, simulating an external writer."""

    def write_parquet(name: str, *call_ids: str, modified: int = 1_000, feed=CALL_LOGS):
        path = tmp_path / "the lake" / feed.prefix / name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"callid": pa.array(call_ids, pa.string())}), path)
        os.utime(path, (modified, modified))
        return path

    return write_parquet


@pytest.fixture
def loader(spark, lake, warehouse):
    """Return a factory for fresh loaders that rely only on persisted state."""
    return lambda feeds=(CALL_LOGS,), clock=day(9), **options: Loader(
        lake, Warehouse(spark, warehouse.root), clock, feeds, **options
    )


@pytest.fixture
def loaded_ids(warehouse):
    return lambda: sorted(
        row.call_id for row in warehouse.raw(CALL_LOGS).read().collect()
    )


def test_new_and_changed_files_are_appended_once(land, loader, loaded_ids, warehouse):
    land("same.parquet", "s")
    land("deep/it's [1].PARQUET", "a", "a")
    land("no rows.parquet")
    land("draft.parquet.tmp", "ignored")
    assert_rows(
        loader(batch_size=2).run().report,
        [(name, "success", 3, 3, 3) for name in ("call_logs", "total")],
    )
    land("same.parquet", "s", modified=2_000)
    land("deep/it's [1].PARQUET", "b", "b", modified=2_000)
    assert_rows(
        loader().run().report,
        [(name, "success", 1, 2, 5) for name in ("call_logs", "total")],
    )
    assert_rows(
        loader().run().report,
        [(name, "skipped", 0, 0, 5) for name in ("call_logs", "total")],
    )
    assert loaded_ids() == ["a", "a", "b", "b", "s"]
    ledger_df = warehouse.ledger.read().selectExpr(
        "substring_index(file_path, '/', -1)", "rows_loaded", "processed_at"
    )
    assert_rows(
        ledger_df,
        [
            ("same.parquet", 1, day(9)),
            ("it's [1].PARQUET", 2, day(9)),
            ("no rows.parquet", 0, day(9)),
        ],
    )
    assert get_loaded_files(warehouse.ledger.read(), WEBFORMS).count() == 0


def test_detects_content_change_with_same_size_and_mtime(land, loader, loaded_ids):
    land("f.parquet", "a")
    loader().run()
    land("f.parquet", "b")
    loader().run()
    assert loaded_ids() == ["a", "b"]


def test_trust_times_hashes_touched_file_only_once(land, loader, loaded_ids, warehouse):
    for call_id, mtime in (("a", 1_000), ("a", 2_000), ("b", 2_000)):
        land("f.parquet", call_id, modified=mtime)
        loader(trust_times=True).run()
    assert loaded_ids() == ["a"]
    assert_rows(
        warehouse.ledger.read().select("last_modified"),
        [(datetime(1970, 1, 1, 0, 33, 20),)],
    )


def test_uses_native_object_store_etags(land, loader, warehouse, monkeypatch):
    monkeypatch.setattr(
        Location, "_tag_reader", lambda folder: lambda status: '"made-up tag"'
    )
    land("f.parquet", "a")
    loader().run()
    assert_rows(warehouse.ledger.read().select("file_etag"), [("made-up tag",)])


def test_loads_hidden_and_empty_files_and_rerun_writes_nothing(
    land, loader, loaded_ids, tmp_path
):
    land("_b.parquet", "b")
    land("_late/.c.parquet", "c")
    land("zero bytes.parquet").write_bytes(b"")
    land("_temporary/unfinished.parquet", "ignored")
    assert loader().run().report.first() == ("call_logs", "success", 3, 2, 2)
    mtimes_before = snapshot_mtimes(tmp_path)
    assert loader().run().report.first() == ("call_logs", "skipped", 0, 0, 2)
    assert loaded_ids() == ["b", "c"] and snapshot_mtimes(tmp_path) == mtimes_before


def test_interruption_before_ledger_update_does_not_duplicate_rows(
    land, loader, loaded_ids, warehouse
):
    land("kept.parquet", "k")
    land("changed.parquet", "old")
    interrupted_loader = loader()
    interrupted_loader.append(next(interrupted_loader.pending_batches()))
    assert warehouse.ledger.read().count() == 0
    land("changed.parquet", "new", "new", modified=2_000)
    loader().run()
    assert loaded_ids() == ["k", "new", "new", "old"]
    assert_rows(warehouse.ledger.read().select("rows_loaded"), [(1,), (2,)])


def test_deleted_file_is_neither_loaded_nor_recorded(
    land, loader, loaded_ids, warehouse
):
    land("kept.parquet", "k")
    file_to_delete = land("gone.parquet", "g")
    initialized_loader = loader()
    file_to_delete.unlink()
    initialized_loader.run()
    assert loaded_ids() == ["k"] and warehouse.ledger.read().count() == 1


def test_nothing_is_loaded_when_any_feed_has_no_files(land, loader, loaded_ids):
    land("f.parquet", "a")
    result = loader([CALL_LOGS, AGENTS]).run()
    assert result.problems == ["raw_datas/agents/ holds no files"]
    assert_rows(
        result.report,
        [(name, "failed", 0, 0, 0) for name in ("call_logs", "agents", "total")],
    )
    assert loaded_ids() == []


def test_old_manifests_are_listed_as_expired(land, loader, lake, warehouse):
    land("f.parquet", "a")
    loader(clock=datetime(2200, 1, 1)).run()
    (expired,) = warehouse.audit("expired_manifests").read().collect()
    (entry,) = read_manifest(lake.root / expired.object_key)
    assert entry["url"] == lake.output(CALL_LOGS, "f").url and entry["mandatory"]


def test_repeated_prefix_load_creates_duplicates_that_compaction_removes(
    land, lake, warehouse, loaded_ids
):
    assert load_prefix(lake, warehouse, CALL_LOGS).read().count() == 0
    land("f.parquet", "a")
    land("deep/g.parquet", "b")
    for _ in range(2):
        table = load_prefix(lake, warehouse, CALL_LOGS)
    assert loaded_ids() == ["a", "a", "b", "b"]
    assert compact(table).read().columns == [
        *CALL_LOGS.raw_columns,
        "source_stem",
        "source_file",
        "manifest",
    ]
    assert loaded_ids() == ["a", "b"]


def test_prefix_load_can_map_columns_by_position(land, lake, warehouse):
    land("f.parquet", "a", feed=WEBFORMS)
    load_prefix(lake, warehouse, WEBFORMS)
    assert_rows(
        load_prefix(lake, warehouse, WEBFORMS, by_position=True)
        .read()
        .select("request_id"),
        [(None,), ("a",)],
    )


def test_manifest_load_requires_mandatory_files(land, folder, warehouse, loaded_ids):
    listed_url = str(land("listed.parquet", "a"))
    missing_url = f"{folder}/absent.parquet"
    land("unlisted.parquet", "b")
    for mandatory in (True, False):
        entries = [
            {"url": listed_url},
            {"url": listed_url},
            {"url": missing_url, "mandatory": mandatory},
        ]
        (folder / f"{mandatory}.json").create(json.dumps({"entries": entries}))
    with pytest.raises(FileNotFoundError, match="absent.parquet"):
        load_manifest(folder / "True.json", warehouse, CALL_LOGS)
    assert loaded_ids() == []
    load_manifest(folder / "False.json", warehouse, CALL_LOGS)
    assert loaded_ids() == ["a"]


def test_json_load_maps_columns_by_name_and_detects_date_formats(
    tmp_path, folder, warehouse
):
    write_files(
        tmp_path,
        {
            "_f 1.json": '{"other": 1, "request_date": "20/01/2026", "request_id": ""}\n{"agent_id": 7}\n'
        },
    )
    (folder / "manifest").create(
        json.dumps({"entries": [{"url": f"{folder}/_f 1.json"}]})
    )
    loaded_df = load_manifest(folder / "manifest", warehouse, WEBFORMS, "json").read()
    assert_rows(
        loaded_df.select("request_id", "agent_id", "request_date", "source_stem"),
        [("", None, day(20), "_f 1"), (None, "7", None, "_f 1")],
    )


def test_replayed_manifests_succeed_or_fail_independently(
    spark, land, lake, warehouse, loaded_ids
):
    land("a.parquet", "a", "a")
    land("b.parquet", "b")
    a, b, missing = (
        {"url": f"s3://bucket/{CALL_LOGS.prefix}{stem}.parquet"}
        for stem in ("a", "b", "gone")
    )
    manifests = {
        "twice": [a, a, missing, None],
        "again": [a],
        "blocked": [b, {**missing, "mandatory": True}],
        "foreign": [missing],
    }
    manifests_df = create_literal_df(
        spark,
        manifests.items(),
        f"manifest_key string, entries {MANIFEST_ENTRIES_TYPE}",
    )
    assert_rows(
        replay_manifests(manifests_df, lake, warehouse, CALL_LOGS, "s3://bucket/"),
        [
            ("twice", "success", 2, 1, 2),
            ("again", "success", 0, 1, 2),
            ("blocked", "failed", 1, 0, 0),
        ],
    )
    assert loaded_ids() == ["a"] * 4


def test_written_manifest_json_matches_reported_entries(spark, odd_tables, lake):
    coalesced_df = manifest_build(spark, odd_tables, lake.url)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        entries = (
            write_manifests(changed_files(spark, odd_tables), lake.root, 3)
            .orderBy("entry_no")
            .collect()
        )
    assert_rows(coalesced_df, entries)
    keys = {entry.manifest_key for entry in entries}
    assert len(keys) == len((lake.root / "temp_manifests_folder").names()) == 5
    for key in keys:
        assert read_manifest(lake.root / key) == [
            {
                "url": entry.url,
                "mandatory": True,
                "meta": {"content_length": entry.content_length},
            }
            for entry in entries
            if entry.manifest_key == key
        ]
