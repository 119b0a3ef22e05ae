"""ETags for file change detection. Executors read file contents through the session's file system."""

import codecs
import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from caselake.executors import Batches, map_batches
from caselake.functions.expressions import quoted
from caselake.session import parallel_map, session_settings
from caselake.sources.blocks import BLOCK_BYTES, iter_line_blocks, read_lines
from caselake.sources.listing import (
    INPUT_COLUMN,
    StoredFile,
    iter_batches,
    list_files,
    scan_files,
    to_stored_files,
)
from caselake.storage.location import Location
from caselake.storage.scratch import spool_rows

# Larger files are hashed incrementally instead of being loaded into memory.
HASH_IN_MEMORY_BYTES = 128 * 2**20

_HEAD_BYTES = 2**14
_EMPTY_FILE_ETAG = hashlib.md5(usedforsecurity=False).hexdigest()


def list_files_with_etags(
    root: Location,
    prefixes: Iterable[str] = ("",),
    in_memory: int = HASH_IN_MEMORY_BYTES,
) -> DataFrame:
    """Return the ``list_files`` listing with each file's MD5 checksum as ``file_etag``."""
    listing = with_etags(list_files(root, prefixes), in_memory)
    return listing.select("file_key", "file_size", "file_etag", "last_modified")


def with_etags(files: DataFrame, in_memory: int = HASH_IN_MEMORY_BYTES) -> DataFrame:
    """Fill each missing ``file_etag`` with the file's MD5, dropping the row if the file no longer exists."""
    spark = files.sparkSession

    def iter_rows_with_etags() -> Iterator[Iterable]:
        for batch in iter_batches(files):
            files_to_hash = to_stored_files(
                file for file in batch if file.file_etag is None
            )
            try:
                etags = _md5_by_key(spark, files_to_hash, in_memory)
            except AnalysisException:
                exists_mask = parallel_map(
                    spark,
                    lambda file: Location(spark, file.file_url).exists(),
                    files_to_hash,
                )
                etags = _md5_by_key(
                    spark, list(compress(files_to_hash, exists_mask)), in_memory
                )
            for file in batch:
                if etag := file.file_etag or etags.get(file.file_key):
                    yield (file.asDict() | {"file_etag": etag}).values()

    return spool_rows(spark, iter_rows_with_etags(), files.schema)


def _md5_by_key(
    spark: SparkSession, files: Sequence[StoredFile], in_memory: int
) -> dict[str, str]:
    etags = {file.file_key: _EMPTY_FILE_ETAG for file in files if not file.file_size}
    if small_files := [file for file in files if 0 < file.file_size <= in_memory]:
        contents = scan_files(
            spark,
            spark.read.format("binaryFile").option("ignoreMissingFiles", True),
            small_files,
        )
        etags.update(
            contents.selectExpr(quoted(INPUT_COLUMN), "md5(content)").collect()
        )
    large_files = [file for file in files if file.file_size > in_memory]
    heads = parallel_map(
        spark,
        lambda file: Location(spark, file.file_url).read_bytes(_HEAD_BYTES),
        large_files,
    )
    by_separator = defaultdict(dict)
    for file, head in zip(large_files, heads):
        by_separator[_choose_separator(head)][file] = codecs.BOM_UTF8 * head.startswith(
            codecs.BOM_UTF8
        )
    for separator, bom_by_file in by_separator.items():
        etags.update(_streamed_md5(spark, bom_by_file, separator))
    return etags


def _choose_separator(head: bytes) -> str:
    """Choose a separator frequent enough in ``head`` to split the file into short lines, defaulting to newline."""
    return next(
        (char for char in "\n\r, \0" if head.count(char.encode()) > len(head) // 4096),
        "\n",
    )


def _streamed_md5(
    spark: SparkSession, bom_by_file: dict[StoredFile, bytes], separator: str
) -> list:
    """Hash each file incrementally in its own task. ``bom_by_file`` holds the byte order marks the reader strips."""
    metadata_by_key = {
        file.file_key: (file.file_size, bom) for file, bom in bom_by_file.items()
    }

    def hash_files(batches: Batches) -> Batches:
        for (key, _), blocks in iter_line_blocks(batches, BLOCK_BYTES):
            size, bom = metadata_by_key[key]
            digest = hashlib.md5(bom, usedforsecurity=False)
            remaining_bytes = size - len(bom)
            for block in blocks:
                digest.update(block[:remaining_bytes])
                remaining_bytes -= len(block)
            if remaining_bytes not in (0, -1):
                raise OSError(f"{key} was not read as the {size} bytes that are listed")
            yield pa.record_batch({"key": [key], "tag": [digest.hexdigest()]})

    max_size = str(max(file.file_size for file in bom_by_file))
    no_split_settings = {
        "spark.sql.files.maxPartitionBytes": max_size,
        "spark.sql.files.openCostInBytes": max_size,
    }
    with session_settings(spark, no_split_settings):
        lines = read_lines(spark, list(bom_by_file), separator, as_stored=True)
        return map_batches(lines, hash_files, "key string, tag string").collect()
