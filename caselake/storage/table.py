"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from caselake.functions.expressions import column_list, to_ddl, quoted
from caselake.operators.conform import conform_schema
from caselake.sources.literals import create_literal_df
from caselake.storage.location import Location

TableMetadata = Mapping[str, str | int]

# SQL expression for the relative path of a row's data file, in the form ``read`` and ``rewrite`` expect.
DATA_FILE_PATH_SQL = "substring_index(_metadata.file_path, '/data/', -1)"

ROWS_PER_FILE = 100_000

_CLUSTER_COLUMN = "cluster"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    # Data directories, oldest first. Each maps to its active files, or to None if all of its files are active.
    folders: dict[str, list[str] | None] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Table:
    """A directory of Parquet files with a versioned manifest that lists the active ones.

    Plain Parquet supports neither merges nor overwrites during reads, so each write adds new files
    and then commits the next manifest. A job that fails partway leaves the previous version intact,
    and a DataFrame keeps reading the snapshot it was created from. Metadata (``notes``) is stored in
    the same manifest, so a job can commit its progress atomically with its data.

    Only one writer at a time is supported. Files are never deleted; see ``unused_files``.

    Args:
        location: The table's root directory.
        cluster_by: Date or numeric expression to partition each write by, so that updates to recent rows
            touch only a few files.
        sort_by: Sort columns within each cluster's files, which let key lookups skip most Parquet pages.
        rows_per_file: Maximum rows per clustered file, which limits how much a single-row update rewrites.
    """

    def __init__(
        self,
        location: Location,
        cluster_by: str | None = None,
        sort_by: Sequence[str] = (),
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = location.spark
        self.location = location
        self._data = location / "data"
        self._cluster_by = cluster_by
        self._sort_by = sort_by
        self._rows_per_file = rows_per_file
        self._seen = _Version()

    def exists(self) -> bool:
        return self.version > 0

    @property
    def version(self) -> int:
        """The current version number, incremented on each commit; 0 if the table does not exist."""
        return self._current().number

    @property
    def notes(self) -> TableMetadata:
        """The latest committed value of each metadata key."""
        return self._current().notes

    def has(self, notes: TableMetadata) -> bool:
        """Return whether the table metadata contains all the given key-value pairs."""
        return notes.items() <= self.notes.items()

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given data files."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"no table at {self.location}")
        schema = StructType.fromJson(version.schema)
        if files is None:
            files = [
                path
                for folder, paths in version.folders.items()
                for path in paths or [folder]
            ]
        if not files:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*[(self._data / path).exact for path in files])

    def as_sql(self) -> str:
        """Return a SQL query for the current snapshot that any session can run without this class."""
        version = self._current()
        schema = StructType.fromJson(version.schema)
        if not any(
            paths or self._files_in(folder) for folder, paths in version.folders.items()
        ):
            nulls = (
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
                for column in schema
            )
            return f"SELECT {', '.join(nulls)} WHERE false"
        patterns = (
            paths or [f"{folder}/*.parquet", f"{folder}/*/*.parquet"]
            for folder, paths in version.folders.items()
        )
        glob_path = f"{self._data.exact}/{{{','.join(map(','.join, patterns))}}}"
        return f"SELECT {column_list(schema.names)} FROM parquet.{quoted(glob_path)}"

    def last_written(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self.read(list(self._current().folders)[-1:])

    def was_written(self) -> bool:
        """Return whether the table has been written to, rather than just created."""
        return bool(self._current().folders)

    def files(self) -> set[str]:
        """Return the relative paths of the data files in the current snapshot."""
        return {
            file
            for folder, paths in self._current().folders.items()
            for file in paths or self._files_in(folder)
        }

    def create(self, columns: Mapping[str, str]) -> Table:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(_Version(1, StructType.fromDDL(to_ddl(columns)).jsonValue()))
        return self

    def replace(self, rows: DataFrame, notes: TableMetadata | None = None) -> Table:
        """Overwrite the table with ``rows``."""
        return self._write(self._current(), {}, rows, notes)

    def append(
        self, rows: DataFrame, notes: TableMetadata | None = None, widen: bool = False
    ) -> Table:
        """Append ``rows``, creating the table if it does not exist.

        Args:
            widen: Allow schema evolution by adding new columns. Columns missing from old or new rows are null.
        """
        version = self._current()
        return self._write(
            version,
            version.folders,
            _align_to_table_schema(rows, version, widen),
            notes,
        )

    def rewrite(
        self,
        files: Collection[str],
        rows: DataFrame,
        notes: TableMetadata | None = None,
        carried: DataFrame | None = None,
    ) -> Table:
        """Replace the given data files with ``rows``, leaving all other files unchanged.

        Args:
            carried: Unchanged rows to copy from the replaced files. They are already clustered, so skip the shuffle.
        """
        version = self._current()
        replaced_files = set(files)
        affected_folders = {file.partition("/")[0] for file in replaced_files}
        retained_folders, matched_files = {}, set()
        for folder, paths in version.folders.items():
            if folder in affected_folders:
                active_files = set(paths or self._files_in(folder))
                matched_files |= active_files & replaced_files
                paths = sorted(active_files - replaced_files)
            if paths != []:
                retained_folders[folder] = paths
        if matched_files != replaced_files:
            raise RuntimeError(f"another job has rewritten files of {self.location}")
        return self._write(
            version,
            retained_folders,
            _align_to_table_schema(rows, version),
            notes,
            carried,
        )

    def unused_files(self) -> list[str]:
        """Return the URLs of data files not referenced by the current version, for storage retention policies."""
        all_files = {
            file for folder in self._data.names() for file in self._files_in(folder)
        }
        return [(self._data / file).url for file in sorted(all_files - self.files())]

    def _write(
        self,
        base: _Version,
        retained_folders: dict,
        rows: DataFrame,
        notes: TableMetadata | None,
        carried: DataFrame | None = None,
    ) -> Table:
        folder = uuid.uuid4().hex
        self._writer(rows, carried).parquet((self._data / folder).url)
        metadata = {**base.notes, **(notes or {})}
        self._publish(
            _Version(
                base.number + 1,
                rows.schema.jsonValue(),
                {**retained_folders, folder: None},
                metadata,
            )
        )
        return self

    def _writer(self, rows: DataFrame, carried: DataFrame | None) -> DataFrameWriter:
        """Build the writer. The rebalance hint splits large clusters across tasks and coalesces small ones."""
        if self._cluster_by is None:
            return (rows if carried is None else rows.unionByName(carried)).write
        cluster_expr = f"{self._cluster_by} AS {_CLUSTER_COLUMN}"
        clustered_df = rows.selectExpr("*", cluster_expr).hint(
            "rebalance", _CLUSTER_COLUMN
        )
        if carried is not None:
            clustered_df = clustered_df.unionByName(
                carried.selectExpr("*", cluster_expr)
            )
        sorted_df = clustered_df.sortWithinPartitions(_CLUSTER_COLUMN, *self._sort_by)
        return sorted_df.write.partitionBy(_CLUSTER_COLUMN).option(
            "maxRecordsPerFile", self._rows_per_file
        )

    def _files_in(self, folder: str) -> list[str]:
        names = (self._data / folder).names()
        nested = (
            self._files_in(f"{folder}/{name}")
            for name in names
            if name.startswith(f"{_CLUSTER_COLUMN}=")
        )
        return [
            *(f"{folder}/{name}" for name in names if name.endswith(".parquet")),
            *chain.from_iterable(nested),
        ]

    def _document(self, version_number: int) -> Location:
        return self.location / f"versions/{version_number:010d}.json"

    def _publish(self, version: _Version) -> None:
        self._document(version.number).create(json.dumps(asdict(version)))
        self._seen = version

    def _current(self) -> _Version:
        if not self._seen.number or self._document(self._seen.number + 1).exists():
            versions_dir = self.location / "versions"
            manifests = [
                name for name in versions_dir.names() if name.endswith(".json")
            ]
            if manifests:
                self._seen = _Version(
                    **json.loads((versions_dir / manifests[-1]).read_bytes())
                )
        return self._seen


def _align_to_table_schema(
    rows: DataFrame, version: _Version, widen: bool = False
) -> DataFrame:
    """Reorder columns to match the table, rejecting name or type mismatches that would make it unreadable."""
    if not version.number:
        return rows
    table_dtypes = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromJson(version.schema)
    }
    if widen:
        rows = conform_schema(rows, table_dtypes | dict(rows.dtypes))
        table_dtypes = dict(rows.dtypes) | table_dtypes
    if dict(rows.dtypes) != table_dtypes:
        raise ValueError(
            f"rows with columns {dict(rows.dtypes)} do not fit a table with {table_dtypes}"
        )
    return rows if rows.columns == list(table_dtypes) else rows.select(*table_dtypes)
