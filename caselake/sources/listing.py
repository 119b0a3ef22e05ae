"""List folders as DataFrames and scan selected files, regardless of file name.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``. An input must never be dropped
because of its name, so folders are listed through the session's file system, and such files are read under an alias.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from caselake.functions.paths import decode_path
from caselake.session import parallel_map
from caselake.sources.literals import with_mapped_column
from caselake.storage.location import Location, escape_glob_path
from caselake.storage.scratch import spool_rows

# Jobs process files in batches of this size. This bounds every list of paths that is collected or broadcast,
# and the amount of work lost if a run is interrupted.
FILES_PER_BATCH = 2_000

# Identifies a row's source file, table or sheet. Normalized source column names have no spaces, so none can collide.
INPUT_COLUMN = "input name"

LISTING_SCHEMA = "file_key string, file_size bigint, last_modified timestamp_ntz, file_url string, file_etag string"

_ALIAS_PREFIX = "viewfs://aliases-"
_SCANNED_PATH = "_metadata.file_path"
_ALIAS_PARTS = f"r'^{_ALIAS_PREFIX}[0-9a-f]+/([0-9a-f]+)[^/]*(.*)'"
# SQL for the source file URL of a row read by ``load_files``, with any alias resolved.
FILE_URL = f"""if(startswith({_SCANNED_PATH}, '{_ALIAS_PREFIX}'),
    concat(string(unhex(regexp_extract({_SCANNED_PATH}, {_ALIAS_PARTS}, 1))),
           {decode_path(f"regexp_extract({_SCANNED_PATH}, {_ALIAS_PARTS}, 2)")}),
    {decode_path(_SCANNED_PATH)})"""


class StoredFile(NamedTuple):
    """The metadata that file readers need from a listing row."""

    file_key: str
    file_size: int
    file_url: str


def to_stored_files(rows: Iterable[Row]) -> list[StoredFile]:
    return [StoredFile(row.file_key, row.file_size, row.file_url) for row in rows]


def iter_rows(files_df: DataFrame) -> Iterator[Row]:
    """Iterate over the rows of a file listing, fetching large listings lazily."""
    first_rows = files_df.take(FILES_PER_BATCH + 1)
    return (
        iter(first_rows)
        if len(first_rows) <= FILES_PER_BATCH
        else files_df.toLocalIterator()
    )


def iter_batches(
    files_df: DataFrame, batch_size: int = FILES_PER_BATCH
) -> Iterator[Sequence[Row]]:
    """Iterate over a file listing in batches of at most ``batch_size`` rows."""
    return batched(iter_rows(files_df), batch_size)


def list_files(
    root: Location,
    prefixes: Iterable[str] = ("",),
    exclude: Callable[[str], object] = lambda key: False,
    include_etags: bool = False,
) -> DataFrame:
    """Recursively list the files under ``root`` whose keys start with one of the prefixes, without reading them.

    Args:
        exclude: Predicate on keys that selects the files and whole folders to skip.
        include_etags: Populate ``file_etag`` with the store's ETag or checksum. It stays null if there is none.
    """

    def list_prefix(prefix: str) -> list[tuple]:
        folder, slash, name_prefix = prefix.rpartition("/")
        entries = (
            entry
            for entry in (root / folder).entries(include_etags)
            if entry.name.startswith(name_prefix)
        )
        return [
            (key, entry)
            for entry in entries
            if not exclude(key := folder + slash + entry.name)
        ]

    def walk(pending_prefixes: list[str]) -> Iterator[tuple]:
        while pending_prefixes:
            listings = parallel_map(
                root.spark, list_prefix, pending_prefixes[-FILES_PER_BATCH:]
            )
            del pending_prefixes[-FILES_PER_BATCH:]
            for key, entry in (pair for listing in listings for pair in listing):
                if entry.is_folder:
                    pending_prefixes.append(key + "/")
                else:
                    yield key, entry.size, entry.modified, f"{root.url}/{key}", entry.tag

    return spool_rows(root.spark, walk(list(prefixes)), LISTING_SCHEMA)


def load_files(
    spark: SparkSession, reader: DataFrameReader, urls: Sequence[str]
) -> DataFrame:
    """Read exactly these files or folders in one scan. Use ``FILE_URL`` to get each row's source file."""
    return _load(spark, reader, urls, as_stored=False)[0]


def scan_files(
    spark: SparkSession,
    reader: DataFrameReader,
    files: Sequence[StoredFile],
    *extra_exprs: str,
    as_stored: bool = False,
) -> DataFrame:
    """Read a batch of files in a single scan, with each row's file key in ``INPUT_COLUMN``.

    Args:
        as_stored: Do not decompress the files, regardless of their extensions.
    """
    df, paths = _load(spark, reader, [file.file_url for file in files], as_stored)
    keys_by_uri = {
        Location.uri_of(spark, path): file.file_key for path, file in zip(paths, files)
    }
    df = df.selectExpr("*", *extra_exprs, f"{_SCANNED_PATH} AS file_uri")
    return with_mapped_column(df, "file_uri", keys_by_uri, INPUT_COLUMN, "string").drop(
        "file_uri"
    )


def _load(
    spark: SparkSession, reader: DataFrameReader, urls: Sequence[str], as_stored: bool
) -> tuple[DataFrame, list[str]]:
    """Load the URLs and return the DataFrame along with the path or alias used to scan each one.

    An alias is a Hadoop ViewFs link that exists only in this scan's options. No data is copied: the executors
    resolve the link using the session's file system and credentials.
    """
    viewfs_root = f"{_ALIAS_PREFIX}{uuid.uuid4().hex}"
    paths, viewfs_options = [], {}
    for url in urls:
        name = url.rpartition("/")[2]
        if as_stored or name.startswith(("_", ".")) or name.endswith("._COPYING_"):
            extension = "" if as_stored else re.search(r"(\.[A-Za-z0-9]+)?\Z", name)[0]
            alias = f"/{Location(spark, url).url.encode().hex()}{extension}"
            target = Location.uri_of(spark, Location(spark, url).url)
            viewfs_options[
                f"fs.viewfs.mounttable.{viewfs_root.removeprefix('viewfs://')}.link.{alias}"
            ] = target
            url = viewfs_root + alias
        paths.append(url)
    if viewfs_options:
        viewfs_options |= {
            "fs.viewfs.impl.disable.cache": "true",
            "fs.viewfs.enable.inner.cache": "false",
        }
    return (
        reader.options(**viewfs_options).load(
            [escape_glob_path(path) for path in paths]
        ),
        paths,
    )
