"""Substring deduplication by relative Lempel-Ziv parsing: remove passages found in a document with a smaller id.

A document's reference is all earlier documents, split into overlapping blocks so that every window fits entirely in
one block. Parsing against every block would be quadratic, so a single index over all windows identifies the blocks
that can contribute an LZ factor to each document:

1. Hash every window and chain the documents containing it by id, so that each references its predecessor. Chains are
   built within each batch first, so even a passage found in a third of the corpus is shuffled only once per batch,
   and no block is requested by more than two documents per window.
2. Extract the referenced range of each block from its source text and send it to the requesting document.
3. Parse each document against its blocks. The long factors, checked at their boundaries, are its duplicate spans.

Matches are verified on the actual words, so a hash collision never removes text. With n windows, a duplicate window is
missed with probability n / 2^64, when a colliding window falls between it and its previous occurrence.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from caselake.executors import Batches, map_batches
from caselake.functions.expressions import named_columns
from caselake.llm.arrays import expand_ranges, list_array, run_starts
from caselake.llm.corpus import (
    DOC_ID,
    TEXT_BYTES,
    select_id_and_text,
    temp_column_name,
    iter_text_batches,
)
from caselake.llm.packed_shuffle import MAX_FAN_OUT, PACKED_SCHEMA, ShuffleRoute
from caselake.llm.relative_lz import RelativeParse, window_hashes
from caselake.session import session_settings
from caselake.storage.scratch import materialize, materialized

BLOCK_WINDOWS = 256
# Input text per index bucket. Each bucket is sorted in memory and holds at most one window per two bytes of text.
BUCKET_TEXT_BYTES = 12 << 20
RESULT_SCHEMA = "struct<n_words: bigint, n_removed: bigint, spans: array<struct<start: bigint, length: bigint>>, kept: binary>"
# The index is as large as the corpus, so delete its shuffle files without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Shuffle record types. An entry is a window's hash, document id and position. A reference (_REFERRALS) is a source
# document id, a later document's id (the reader), and the first and last windows they share within one source block.
_ENTRIES, _REFERRALS = range(2)
_RECORD_WIDTHS = (3, 4)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    block_windows: int = BLOCK_WINDOWS,
    bucket_bytes: int = BUCKET_TEXT_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``spans`` (``start`` and ``length`` of each removed span, in words) and
    ``kept_text`` (the remaining words joined by single spaces). Words are split on ASCII whitespace and compared
    without normalization, and all windows are matched against the original input. Repeats within a document are kept.
    Rows that share an id are not deduplicated against each other, and rows with a null id are excluded from matching.
    A null text has no words.

    Args:
        block_windows: Number of windows that start in each reference block.
        bucket_bytes: Bytes of input text per index bucket.
        max_fan_out: Maximum number of buckets one task writes to. More buckets require multiple shuffle hops.
    """
    blocks_col = temp_column_name()
    temp_col = temp_column_name()
    valid_docs = select_id_and_text(docs).dropna()
    n_buckets = math.ceil(
        (valid_docs.selectExpr("sum(length(text))").first()[0] or 1) / bucket_bytes
    )
    reference_blocks = _fetch_reference_blocks(
        valid_docs,
        window,
        block_windows,
        ShuffleRoute.to(n_buckets, _RECORD_WIDTHS, max_fan_out),
    )

    def parse_batch(texts: pa.Array, block_lists: pa.Array) -> pa.Array:
        results = [
            _remove_passages(text.as_py(), blocks.as_py(), window)
            for text, blocks in zip(texts, block_lists)
        ]
        return pa.array(results, result_type)

    result_type = to_arrow_type(DataType.fromDDL(RESULT_SCHEMA))
    keyed_blocks = reference_blocks.toDF(temp_col, blocks_col)
    joined = docs.withColumn(temp_col, expr(DOC_ID)).join(
        keyed_blocks, temp_col, "left"
    )
    parsed = joined.withColumn(
        temp_col, arrow_udf(parse_batch, RESULT_SCHEMA)(expr(TEXT_BYTES), blocks_col)
    )
    columns = {name: col(temp_col)[name] for name in ("n_words", "n_removed", "spans")}
    return parsed.withColumns(
        columns | {"kept_text": col(temp_col)["kept"].cast("string")}
    ).drop(blocks_col, temp_col)


def _remove_passages(text: bytes, blocks: list[bytes] | None, window: int) -> tuple:
    """Remove duplicate spans from one text and return a tuple matching ``RESULT_SCHEMA``."""
    words = text.split()
    spans = RelativeParse(words, blocks, window).duplicate_spans() if blocks else []
    kept_words, prev_end = [], 0
    for start, end in spans:
        kept_words += words[prev_end:start]
        prev_end = end
    kept_words += words[prev_end:]
    return (
        len(words),
        len(words) - len(kept_words),
        [(start, end - start) for start, end in spans],
        b" ".join(kept_words),
    )


def _fetch_reference_blocks(
    docs: DataFrame, window: int, block_windows: int, route: ShuffleRoute
) -> DataFrame:
    """Return, per ``doc_id``, the reference ``blocks`` covering every window it shares with an earlier document."""

    def extract_blocks(batches: Batches) -> Batches:
        for batch, source_texts in iter_text_batches(batches):
            reader_ids, blocks = [], []
            for words, requests in zip(
                map(bytes.split, source_texts), batch["requests"].to_pylist()
            ):
                reader_ids += [request["reader"] for request in requests]
                blocks += [
                    b" ".join(words[request["first"] : request["last"] + window])
                    for request in requests
                ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(reader_ids, pa.int64()),
                    "block": pa.array(blocks, pa.binary()),
                }
            )

    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        with materialized(
            _build_block_requests(docs, window, block_windows, route)
        ) as block_requests:
            blocks = map_batches(
                docs.join(block_requests, "doc_id"),
                extract_blocks,
                "doc_id bigint, block binary",
            )
            blocks_by_reader = blocks.groupBy("doc_id").agg(
                *named_columns(blocks="collect_set(block)")
            )
            return materialize(blocks_by_reader, "reference-blocks")


def _build_block_requests(
    docs: DataFrame, window: int, block_windows: int, route: ShuffleRoute
) -> DataFrame:
    """Return later documents' ``requests`` per source ``doc_id``: a ``reader`` id and a ``first`` and ``last`` window.

    Entries are shuffled by hash, then references are shuffled by source document. Both are reduced after every hop.
    Each repeat of a window produces at most one reference, regardless of how many documents share it.
    """

    def reduce_and_route(
        hop: int, bucket: int, entries: np.ndarray, references: np.ndarray
    ) -> Batches:
        is_first, new_references = _link_occurrences(entries)
        if hop < route.hops:
            yield from route.parcels(
                bucket, hop, _ENTRIES, entries.compress(is_first, axis=1)
            )
        yield from route.parcels(
            bucket,
            hop,
            _REFERRALS,
            _merge_references(np.hstack([references, new_references]), block_windows),
        )

    def index_windows(batches: Batches) -> Batches:
        for batch, texts in iter_text_batches(batches):
            entries = _entries(batch["doc_id"].to_numpy(), texts, window)
            yield from reduce_and_route(
                0,
                int(entries[0].sum()),
                entries,
                np.empty((_RECORD_WIDTHS[_REFERRALS], 0), np.int64),
            )

    def group_by_source(
        _bucket: int, _index_entries: np.ndarray, references: np.ndarray
    ) -> Batches:
        source_ids, *fields = _merge_references(references, block_windows)
        unique_source_ids, counts = np.unique(source_ids, return_counts=True)
        requests = pa.StructArray.from_arrays(fields, ["reader", "first", "last"])
        yield pa.record_batch(
            {"doc_id": unique_source_ids, "requests": list_array(requests, counts)}
        )

    # Sort so that a retried task builds the same batches and produces the same shuffle output.
    packed = map_batches(
        docs.sortWithinPartitions("doc_id", "text"), index_windows, PACKED_SCHEMA
    )
    for hop in range(1, 2 * route.hops):
        packed = route.deliver(packed, partial(reduce_and_route, hop), PACKED_SCHEMA)
    schema = "doc_id bigint, requests array<struct<reader: bigint, first: bigint, last: bigint>>"
    return route.deliver(packed, group_by_source, schema)


def _entries(doc_ids: np.ndarray, texts: list[bytes], window: int) -> np.ndarray:
    hashes = [window_hashes(text.split(), window).view(np.int64) for text in texts]
    counts = np.array([len(doc_hashes) for doc_hashes in hashes])
    return np.array(
        [
            np.concatenate(hashes),
            np.repeat(doc_ids, counts),
            expand_ranges(np.zeros_like(counts), counts),
        ]
    )


def _link_occurrences(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each hash's first entry, and references from each document to the previous one with the hash."""
    hashes, doc_ids, positions = entries
    order = np.argsort(hashes)
    is_new_hash = run_starts(hashes[order])
    duplicates = order[~(is_new_hash & np.roll(is_new_hash, -1))]
    duplicates = duplicates[
        np.lexsort([positions[duplicates], doc_ids[duplicates], hashes[duplicates]])
    ]
    is_first = np.ones(len(hashes), bool)
    is_first[duplicates] = run_starts(hashes[duplicates])
    first_per_doc = duplicates[run_starts(hashes[duplicates], doc_ids[duplicates])]
    repeat_idx = np.flatnonzero(~is_first[first_per_doc])
    source_idx = first_per_doc[repeat_idx - 1]
    reader_idx = first_per_doc[repeat_idx]
    return is_first, np.array(
        [
            doc_ids[source_idx],
            doc_ids[reader_idx],
            positions[source_idx],
            positions[source_idx],
        ]
    )


def _merge_references(references: np.ndarray, block_windows: int) -> np.ndarray:
    """Merge references into one per (source, reader, block), sorted by that key."""
    source_ids, reader_ids, first, last = references.take(
        np.lexsort(references[2::-1]), axis=1
    )
    starts = np.flatnonzero(run_starts(source_ids, reader_ids, first // block_windows))
    return np.array(
        [
            source_ids[starts],
            reader_ids[starts],
            first[starts],
            np.maximum.reduceat(last, starts),
        ]
    )
