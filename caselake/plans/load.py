"""The load workflow: append new and changed landed files to the raw tables, each version exactly once.

Each batch has three steps: write its manifest, append its rows, and record its files in the ledger. The raw
table commits the manifest URL to its metadata along with the rows, and the ledger does the same with its
entries. If the two URLs differ, a run was interrupted between those steps, and the next run recovers the
ledger entries from that manifest before looking for pending files.
"""

import logging
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row

from caselake.control.ledger import (
    LEDGER_COLUMNS,
    get_landed_files,
    find_pending_files,
    record_files,
    update_modified_times,
    find_modified_files,
)
from caselake.control.manifests import (
    MANIFEST_PREFIX,
    find_expired_manifests,
    read_manifest,
    write_batch_manifest,
)
from caselake.control.readiness import check_readiness
from caselake.control.runs import Outcome
from caselake.feeds import FEEDS, Feed
from caselake.operators.stack import union_by_name
from caselake.plans.bulk_load import ensure_raw_table, read_manifest_files
from caselake.session import parallel_map
from caselake.sources.listing import FILES_PER_BATCH, iter_rows, iter_batches
from caselake.sources.literals import create_literal_df
from caselake.storage.lake import Lake, aggregate_objects, aggregate_objects_with_etags
from caselake.storage.location import Location
from caselake.storage.table import TableMetadata
from caselake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "table_name string, status string, files_loaded bigint, rows_loaded bigint, table_rows bigint"
_LOADED_FILES_SCHEMA = (
    "table_name string, file_path string, file_etag string, file_size bigint, last_modified timestamp_ntz,"
    " rows_loaded bigint"
)


class Loader:
    """A single incremental load of feeds from a lake into a warehouse. Missing tables are created.

    Args:
        clock: The timestamp recorded as the load time.
        trust_times: Treat a file as unchanged if its size and modified time match the ledger. By default, every
            file's ETag is compared: the object store's if it provides one, and otherwise a hash of the file.
        new_columns: Evolve the raw table schemas to include undeclared columns instead of dropping them.
        arrivals: A directory where each batch's rows are also published under ``<feed>/``, atomically and
            exactly once. The streaming jobs read from it.
    """

    def __init__(
        self,
        lake: Lake,
        warehouse: Warehouse,
        clock: datetime,
        feeds: Sequence[Feed] = FEEDS,
        trust_times: bool = False,
        new_columns: bool = False,
        arrivals: Location | None = None,
        batch_size: int = FILES_PER_BATCH,
    ):
        self.spark = lake.spark
        self.lake = lake
        self.warehouse = warehouse
        self.clock = clock
        self.feeds = {feed.name: feed for feed in feeds}
        self.trust_times = trust_times
        self.new_columns = new_columns
        self.arrivals = arrivals
        self.batch_size = batch_size
        self.ledger = warehouse.ledger.create(LEDGER_COLUMNS)
        self.tables = {feed.name: ensure_raw_table(warehouse, feed) for feed in feeds}
        self.files = lake.files((feed.prefix for feed in feeds), store_tags=True)

    def run(
        self,
        already_landed: DataFrame | None = None,
        required: Sequence[Feed] | None = None,
    ) -> Outcome:
        """Load pending files and return a per-table summary. A run with nothing to do writes nothing.

        Args:
            already_landed: A listing of files that are no longer in the lake but count toward feed readiness.
            required: Feeds that must have files before anything is loaded. Defaults to all feeds.
        """
        required = list(self.feeds.values()) if required is None else required
        listings = [self.files, *([] if already_landed is None else [already_landed])]
        keys_df = union_by_name(df.select("object_key") for df in listings)
        problems = check_readiness(keys_df, required).problems if required else []
        file_counts, row_counts = Counter(), Counter()
        if not problems:
            if recovered := self.record_appended():
                log.warning(
                    "recorded %d files that a stopped run had appended", len(recovered)
                )
            for batch in self.pending_batches():
                self.append(batch)
                for table_name, count in self.record_appended():
                    file_counts[table_name] += 1
                    row_counts[table_name] += count
            self.expire_manifests()
        return Outcome(self._summary(file_counts, row_counts, bool(problems)), problems)

    def pending_batches(self) -> Iterator[dict[str, list[Row]]]:
        """Yield batches of pending files, grouped by table. Files deleted since the listing are skipped."""
        files_df = self._landed(self.files)
        if self.trust_times:
            modified_df = find_modified_files(
                self._landed(aggregate_objects(self.files)), self.ledger.read()
            )
            files_df = files_df.join(modified_df, "object_key", "left_semi")
        etags_df = self._landed(aggregate_objects_with_etags(files_df))
        if self.trust_times:
            update_modified_times(self.ledger, etags_df)
        for batch in iter_batches(
            find_pending_files(etags_df, self.ledger.read()), self.batch_size
        ):
            files_by_table = defaultdict(list)
            for file in batch:
                files_by_table[file.table_name].append(file)
            yield files_by_table

    def append(self, batch: Mapping[str, Sequence[Row]]) -> None:
        """Write each table's manifest and append exactly the files it lists. Does not update the ledger."""

        def append_to_table(name: str) -> None:
            table = self.tables[name]
            batch_number = table.notes.get("batches", 0) + 1
            manifest = write_batch_manifest(
                self.lake.root, f"{name}_{batch_number}", batch[name]
            )
            df = read_manifest_files(
                manifest, self.feeds[name], new_columns=self.new_columns
            )
            table.append(
                df, {"batches": batch_number, "manifest": manifest.url}, widen=True
            )

        parallel_map(self.spark, append_to_table, batch)

    def record_appended(self) -> list[tuple[str, int]]:
        """Record appended batches missing from the ledger, and return each file's table name and row count."""
        latest_manifests = {
            name: table.notes.get("manifest") for name, table in self.tables.items()
        }
        unrecorded_manifests = {
            name: url
            for name, url in latest_manifests.items()
            if url != self.ledger.notes.get(name)
        }
        if not unrecorded_manifests:
            return []
        source_files_df = union_by_name(
            self.tables[name].last_written().select("source_file")
            for name in unrecorded_manifests
        )
        row_counts = dict(source_files_df.groupBy("source_file").count().collect())
        loaded_files = []
        for name, url in unrecorded_manifests.items():
            for entry in read_manifest(Location(self.spark, url)):
                path, meta = entry["url"], entry["meta"]
                last_modified = datetime.fromisoformat(meta["last_modified"])
                loaded_files.append(
                    (
                        name,
                        path,
                        meta["etag"],
                        meta["content_length"],
                        last_modified,
                        row_counts.get(path, 0),
                    )
                )
        ledger_metadata = dict(unrecorded_manifests)
        for name in unrecorded_manifests:
            self._hand_over(name)
            ledger_metadata |= self._size_notes(
                name,
                added=sum(
                    count
                    for table_name, *_, count in loaded_files
                    if table_name == name
                ),
            )
        record_files(
            self.ledger,
            create_literal_df(self.spark, loaded_files, _LOADED_FILES_SCHEMA).coalesce(
                1
            ),
            self.clock,
            ledger_metadata,
        )
        return [(name, count) for name, *_, count in loaded_files]

    def expire_manifests(self) -> None:
        """List manifests past their retention period in ``audit/expired_manifests`` for the object store to delete."""
        expired_df = find_expired_manifests(
            self.lake.files([MANIFEST_PREFIX]), self.clock
        )
        key_hashes = (
            zlib.crc32(key.encode())
            for (key,) in iter_rows(expired_df.select("object_key"))
        )
        table = self.warehouse.audit("expired_manifests").create(
            dict(expired_df.dtypes)
        )
        checksum = sum(key_hashes)
        if checksum != table.notes.get("checksum of keys", 0):
            table.replace(expired_df, {"checksum of keys": checksum})

    def _landed(self, objects_df: DataFrame) -> DataFrame:
        return get_landed_files(objects_df, self.lake.url, self.feeds.values())

    def _hand_over(self, name: str) -> None:
        """Publish a table's latest batch to ``arrivals``, unless an interrupted run already did."""
        table = self.tables[name]
        target = (
            self.arrivals
            and self.arrivals / f"{name}/batch-{table.notes['batches']:08}"
        )
        if target and not target.exists():
            with self.arrivals.staging() as staging:
                table.last_written().select(
                    *self.feeds[name].raw_columns
                ).write.parquet((staging / name).url)
                (staging / name).move_to(target)

    def _noted_size(self, name: str, version: int) -> int | None:
        """Return the row count cached in the ledger metadata for this raw table version, or None."""
        return (
            self.ledger.notes[f"rows of {name}"]
            if self.ledger.has({f"version of {name}": version})
            else None
        )

    def _size(self, name: str) -> int:
        """Return a raw table's row count, scanning it only if another job has changed it since the last load."""
        table = self.tables[name]
        cached_count = (
            self._noted_size(name, table.version) if table.was_written() else 0
        )
        return table.read().count() if cached_count is None else cached_count

    def _size_notes(self, name: str, added: int) -> TableMetadata:
        version = self.tables[name].version
        previous_count = self._noted_size(name, version - 1)
        row_count = (
            self._size(name) if previous_count is None else previous_count + added
        )
        return {f"version of {name}": version, f"rows of {name}": row_count}

    def _summary(self, files: Counter, rows: Counter, failed: bool) -> DataFrame:
        table_row_counts = {name: self._size(name) for name in self.tables}
        stats = [
            (name, files[name], rows[name], table_row_counts[name])
            for name in self.tables
        ]
        stats.append(
            ("total", files.total(), rows.total(), sum(table_row_counts.values()))
        )
        summary = [
            (
                name,
                "failed" if failed else "success" if files_loaded else "skipped",
                files_loaded,
                *counts,
            )
            for name, files_loaded, *counts in stats
        ]
        return create_literal_df(self.spark, summary, SUMMARY_SCHEMA)
