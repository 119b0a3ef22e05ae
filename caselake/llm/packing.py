"""First-fit decreasing bin packing of documents into training sequences.

A document is split only if it exceeds the sequence length. Chunks are randomly assigned to groups of a few thousand,
which mixes sources and gives every group the corpus's length distribution. Each group is packed independently.
Spark sorts the chunks and streams them through the capacity tree, so a task keeps each bin's remaining capacity in
memory, never a whole group's token ids.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from caselake.executors import Batches, map_batches
from caselake.functions.expressions import named_columns
from caselake.llm.arrays import binary_array, expand_ranges, lengths_to_offsets
from caselake.llm.corpus import select_id_and_text, temp_column_name, iter_text_batches
from caselake.llm.tokenizing import SharedTokenizer

CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, draw bigint, ids binary"
DOCUMENTS_PER_GROUP = 4096


class CapacityTree:
    """A tournament tree over bins, where each node stores the maximum remaining capacity in its subtree.

    Starts with at least ``num_bins`` bins and doubles the count whenever an item does not fit in any of them.
    """

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits in. Returns the bin index and the item's offset in that bin."""
        if size > self._capacity:
            raise ValueError(f"no sequence has room for a piece of {size} tokens")
        if self._room[1] < size:
            self._double()
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement

    def _double(self) -> None:
        leaves = self._room[self._first_leaf :] + [self._capacity] * self._first_leaf
        self._first_leaf = len(leaves)
        self._room = remaining = [0] * len(leaves) + leaves
        for node in reversed(range(1, len(leaves))):
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])


def chunk_documents(
    docs: DataFrame, tokenizer: SharedTokenizer, capacity: int
) -> DataFrame:
    """Tokenize each text and split it into chunks of ``capacity`` tokens. The last chunk may be shorter.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens``, ``draw`` (the
    chunk's pseudo-random key) and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields only
    the end token. Duplicate rows are all chunked and get different random keys. Other columns are ignored.
    """

    def chunk_batches(batches: Batches) -> Batches:
        occurrences = Counter()

        def next_random_key(doc_id: int | None, text: bytes) -> int:
            row_hash = xxhash.xxh3_64_intdigest(text, (doc_id or 0) % 2**64)
            occurrences[row_hash] += 1
            return (
                xxhash.xxh3_64_intdigest(row_hash.to_bytes(8), occurrences[row_hash])
                >> 2
            )

        for batch, texts in iter_text_batches(batches):
            token_ids, doc_tokens = tokenizer.encode(texts)
            random_keys = np.fromiter(
                map(next_random_key, batch["doc_id"].to_pylist(), texts), np.int64
            )
            chunk_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), chunk_counts)
            starts = capacity * expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "draw": random_keys[doc_indices] + starts,
                    "ids": binary_array(token_ids, lengths_to_offsets(lengths)),
                }
            )

    return map_batches(select_id_and_text(docs), chunk_batches, CHUNK_SCHEMA)


def compute_num_groups(
    docs: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the number of packing groups. Larger groups waste slightly less capacity and result in fewer tasks."""
    return max(1, math.ceil(docs.count() / documents_per_group))


def pack_chunks(
    chunks_df: DataFrame, capacity: int, groups: int, seed: int = 0
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    ``chunks_df`` must have ``length`` and ``draw`` columns. ``draw`` selects the group, breaks ties between equal
    lengths and is then dropped; all other columns are preserved. The packing therefore depends on the rows and the
    seed, not on the cluster. Sequence ids are not consecutive.
    """
    group_col = temp_column_name()

    def pack_partition(batches: Batches) -> Batches:
        current_group, tree = None, None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            for row, (group_id, length) in enumerate(
                zip(batch[group_col].to_pylist(), batch["length"].to_pylist())
            ):
                if group_id != current_group:
                    current_group = group_id
                    tree = CapacityTree(1, capacity)
                placements[:, row] = tree.place(length)
            sequence_ids = (batch[group_col].to_numpy() << 32) + placements[0]
            yield batch.append_column("sequence_id", sequence_ids).append_column(
                "offset", placements[1]
            )

    assigned_df = chunks_df.drop("sequence_id", "offset").withColumn(
        group_col, expr(f"pmod(xxhash64({seed}, draw), {groups})")
    )
    schema = assigned_df.selectExpr(
        "*", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
    ).schema
    sorted_df = assigned_df.repartition(group_col).sortWithinPartitions(
        group_col, desc("length"), "draw"
    )
    return map_batches(sorted_df, pack_partition, schema.toDDL()).drop(
        group_col, "draw"
    )


def pack_documents(
    docs: DataFrame, tokenizer: SharedTokenizer, capacity: int, seed: int = 0
) -> DataFrame:
    """Split documents with ``chunk_documents`` and assign each chunk a sequence and an offset."""
    return pack_chunks(
        chunk_documents(docs, tokenizer, capacity),
        capacity,
        compute_num_groups(docs),
        seed,
    )


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``ids``, ``n_tokens`` before padding, and its chunks' ``doc_ids`` and ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which already fits a shorter batch.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        *named_columns(
            n_tokens="sum(length)",
            pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
        )
    )
    pad_length_sql = f"if(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))"
    padding_sql = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length_sql}))"
    )
    ids_sql = f"concat(aggregate(pieces.ids, X'', (so_far, piece) -> concat(so_far, piece)), {padding_sql})"
    columns = named_columns(
        ids=ids_sql, doc_ids="pieces.doc_id", offsets="pieces.offset"
    )
    return sequences_df.select("sequence_id", "n_tokens", *columns)
