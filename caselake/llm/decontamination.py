"""Detect benchmark contamination in a training corpus with suffix arrays, and drop contaminated documents.

Each partition is split into shards of a few megabytes, and a word-level suffix array is built locally for each shard.
Every suffix of every benchmark item is binary-searched in each shard for its longest exact match. If the match covers
a full window, a range of the suffix array gives all its occurrences. The search does not shuffle the corpus, so
duplicates and common passages cannot cause skew. The benchmark is broadcast in size-limited blocks, with one pass
over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from caselake.executors import Batches, map_batches
from caselake.functions.expressions import named_columns
from caselake.llm.arrays import (
    Words,
    bounded_runs,
    expand_ranges,
    list_array,
    merge_ranges,
    lengths_to_offsets,
    split_words,
)
from caselake.llm.corpus import (
    ROW_KEY,
    ROW_KEY_TYPE,
    TEXT_BYTES,
    select_id_and_text,
    select_key_and_text,
    temp_column_name,
    iter_text_batches,
)
from caselake.llm.suffix_array import SuffixArray
from caselake.storage.scratch import materialize, workspace

BLOCK_BYTES = 4 << 20
OCCURRENCES_PER_STEP = 1 << 21
SPANS = "array<struct<start: bigint, length: bigint, item_id: string>>"
_WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class _WordLayout:
    """Texts concatenated into one word sequence, with a position reserved for a sentinel after each text."""

    def __init__(self, texts: Sequence[bytes]):
        self.words: Words = split_words(texts, _WORD_BYTES)
        self.offsets = lengths_to_offsets(self.words.counts + 1)

    def with_end_marks(
        self, symbols: np.ndarray, sentinels: np.ndarray | int
    ) -> np.ndarray:
        return np.insert(symbols, np.cumsum(self.words.counts), sentinels)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_idx = np.searchsorted(self.offsets, positions, "right") - 1
        return text_idx, positions - self.offsets[text_idx]


class _ItemBlock(_WordLayout):
    """A block of benchmark items and the start positions of their suffixes."""

    def __init__(self, items: Sequence[Row]):
        super().__init__([bytes(item.text) for item in items])
        self.item_ids = pa.array([item.item_id for item in items], pa.string())
        self.suffixes = expand_ranges(self.offsets[:-1], self.words.counts)


class _Shard(_WordLayout):
    """A shard of documents with its suffix array and the longest match for each suffix in an item block."""

    def __init__(self, texts: Sequence[bytes], items: _ItemBlock):
        super().__init__(texts)
        self.items = items
        self.index = SuffixArray(
            self.with_end_marks(
                self.words.ids, len(self.words.distinct) + np.arange(len(texts))
            )
        )
        shard_word_ids = (
            pc.index_in(items.words.distinct, self.words.distinct)
            .fill_null(-1)
            .to_numpy()
        )
        self.query = items.with_end_marks(shard_word_ids[items.words.ids], -1)
        self.longest, self.found_at = self.index.longest_matches(
            self.query, items.suffixes
        )

    def spans(self, window: int) -> pa.Array:
        """Return each document's contaminated word spans, merging the matching windows of each item."""
        suffixes = self.items.suffixes
        shard_size = self.offsets[-1]
        item_idx, _ = self.items.locate(suffixes)
        min_length = np.minimum(self.items.words.counts, window)[item_idx]
        is_match = self.longest >= min_length
        low, high = self.index.occurrences(
            self.query, suffixes[is_match], min_length[is_match]
        )
        # Deduplicate repeated windows within an item so that each is looked up once.
        item_idx, min_length, low, counts = np.unique(
            [item_idx[is_match], min_length[is_match], low, high - low], axis=1
        )
        merged = [np.empty((2, 0), np.int64)]
        for chunk in bounded_runs(counts, OCCURRENCES_PER_STEP):
            # Offset each item into a disjoint range so that only occurrences of the same item are merged.
            starts = self.index.order[
                expand_ranges(low[chunk], counts[chunk])
            ] + np.repeat(item_idx[chunk] * shard_size, counts[chunk])
            merged.append(
                merge_ranges(
                    starts, starts + np.repeat(min_length[chunk], counts[chunk])
                )
            )
        starts, ends = merge_ranges(*np.hstack(merged))
        order = np.argsort(starts % shard_size, kind="stable")
        (item_idx, position), length = (
            np.divmod(starts[order], shard_size),
            (ends - starts)[order],
        )
        doc_idx, start = self.locate(position)
        fields = {
            "start": start,
            "length": length,
            "item_id": self.items.item_ids.take(item_idx),
        }
        spans_per_doc = np.bincount(doc_idx, minlength=len(self.words.counts))
        return list_array(pa.record_batch(fields).to_struct_array(), spans_per_doc)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find document spans that match ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Returns one row per input row, with ``row_key``, ``doc_id``, ``n_words``, ``spans`` (a sorted array with the
    ``start``, ``length`` and ``item_id`` of each matched span) and ``n_hit``, the number of words covered by any span.
    Null and empty texts never match, in either input. Items with a null id can still match. Duplicate documents are
    each reported. Other columns are ignored.

    Args:
        benchmark: Benchmark items with columns ``item_id`` (returned as a string) and ``text``.
    """

    def search_block(item_block: Broadcast) -> DataFrame:
        def search_shards(batches: Batches) -> Batches:
            for batch, texts in iter_text_batches(batches):
                shard = _Shard(texts, item_block.value)
                match_columns = {
                    "n_words": shard.words.counts,
                    "spans": shard.spans(window),
                }
                yield pa.record_batch({"row_key": batch["row_key"], **match_columns})

        return map_batches(
            select_key_and_text(docs),
            search_shards,
            f"row_key {ROW_KEY_TYPE}, n_words bigint, spans {SPANS}",
        )

    blocks = _broadcast_item_blocks(benchmark, block_bytes)
    matches = search_block(next(blocks))
    with workspace(docs.sparkSession) as store:
        block_spans = []
        for item_block in blocks:
            block_spans.append(
                store(
                    search_block(item_block).selectExpr(
                        "row_key", "explode(spans) AS span"
                    )
                )
            )
            item_block.destroy()
        if block_spans:
            extra_spans = (
                reduce(DataFrame.union, block_spans)
                .groupBy("row_key")
                .agg(*named_columns(more="collect_set(span)"))
            )
            matches = matches.join(
                materialize(extra_spans, "contamination"), "row_key", "left"
            )
            matches = matches.withColumn(
                "spans", expr("concat(spans, coalesce(more, array()))")
            )

    merge_expr = """named_struct(
        'words', seen.words + greatest(span.start + span.length - greatest(span.start, seen.reach), 0L),
        'reach', greatest(seen.reach, span.start + span.length))"""
    hit_count_expr = f"aggregate(spans, named_struct('words', 0L, 'reach', 0L), (seen, span) -> {merge_expr}).words"
    sorted_spans = matches.withColumn(
        "spans", expr("sort_array(array_distinct(spans))")
    )
    return sorted_spans.selectExpr(
        "row_key", "row_key.doc_id", "n_words", "spans", f"{hit_count_expr} AS n_hit"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, and return the rest unchanged."""
    join_key = temp_column_name()
    contaminated = find_contamination(docs, benchmark, window).filter("size(spans) > 0")
    contaminated_keys = materialize(
        contaminated.select(col("row_key").alias(join_key)).distinct(), "contaminated"
    )
    return (
        docs.withColumn(join_key, expr(ROW_KEY))
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest matching word sequence for each ``item_id`` that shares a word with the corpus.

    Returns the match's ``length``, its ``item_start``, and the ``doc_id`` and ``start`` of one occurrence.
    Useful for tuning the window size, as it shows how close uncontaminated items come to the threshold.
    """

    def search_block(item_block: Broadcast) -> DataFrame:
        def find_longest_per_shard(batches: Batches) -> Batches:
            item_idx, item_start = item_block.value.locate(item_block.value.suffixes)
            item_offsets = np.flatnonzero(item_start == 0)
            for batch, texts in iter_text_batches(batches):
                shard = _Shard(texts, item_block.value)
                best_idx = np.lexsort([-shard.longest, item_idx])[item_offsets]
                doc_idx, start = shard.locate(shard.found_at[best_idx])
                match = {
                    "length": shard.longest[best_idx],
                    "item_start": item_start[best_idx],
                }
                location = {"doc_id": batch["doc_id"].take(doc_idx), "start": start}
                yield pa.record_batch(
                    {
                        "item_id": item_block.value.item_ids.take(item_idx[best_idx]),
                        **match,
                        **location,
                    }
                )

        schema = "item_id string, length bigint, item_start bigint, doc_id bigint, start bigint"
        return _longest_match_per_item(
            map_batches(
                select_id_and_text(docs), find_longest_per_shard, schema
            ).filter("length > 0")
        )

    with workspace(docs.sparkSession) as store:
        block_matches = []
        for item_block in _broadcast_item_blocks(benchmark, block_bytes):
            block_matches.append(store(search_block(item_block)))
            item_block.destroy()
        return materialize(
            _longest_match_per_item(reduce(DataFrame.union, block_matches)),
            "longest-matches",
        )


def _longest_match_per_item(matches: DataFrame) -> DataFrame:
    longest = matches.groupBy("item_id").agg(
        *named_columns(best="min(struct(-length, length, item_start, doc_id, start))")
    )
    return longest.select(
        "item_id", "best.length", "best.item_start", "best.doc_id", "best.start"
    )


def _broadcast_item_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the benchmark in blocks of at most ``block_bytes`` of text.

    An oversized item gets its own block. Always yields at least one block, even if the benchmark is empty.
    """
    broadcast = benchmark.sparkSession.sparkContext.broadcast
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", f"{TEXT_BYTES} AS text"
    ).filter("length(text) > 0")
    buffer, buffer_bytes = [], 0
    for item in items.toLocalIterator():
        if buffer and buffer_bytes + len(item.text) > block_bytes:
            yield broadcast(_ItemBlock(buffer))
            buffer, buffer_bytes = [], 0
        buffer.append(item)
        buffer_bytes += len(item.text)
    yield broadcast(_ItemBlock(buffer))
