"""Near-duplicate detection with SimHash and an exact Hamming-distance search in vantage-point trees.

Fingerprints are deduplicated before the search. The top levels of the tree are fitted on a sample, and their leaves
define the shards. Each fingerprint is indexed in one shard and sent as a query to later shards whose boundaries are
within the search radius. Each task builds a subtree over a shard's own points and streams the queries through it.
The sample affects only shard balance, never which pairs are found.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, row_number

from caselake.executors import Batches, map_batches
from caselake.functions.expressions import named_columns
from caselake.llm.corpus import ROW_KEY, temp_column_name, apply_text_udf
from caselake.llm.vantage_tree import Queries, VantageTree
from caselake.operators.components import connected_components
from caselake.operators.skew import lookup_join
from caselake.storage.scratch import materialize, workspace

SHINGLE_SEED = 42
SHARD_SIZE = 1 << 21
LEAF_SIZE = 128
SAMPLE_PER_SHARD = 128
MAX_SAMPLE = 1 << 22
POINTS_PER_STEP = 1 << 20
ROWS_PER_COMPARISON = 4096

Pairs = tuple[np.ndarray, np.ndarray]


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes, counting repeats.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 0xFFFF):
        bit_counts += (
            np.unpackbits(hashes[start : start + 0xFFFF].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def fingerprint_column(docs: DataFrame, shingle_words: int = 3) -> Column:
    """Return a column with each text's SimHash, reinterpreted as a signed 64-bit integer."""

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            np.array([simhash(text, shingle_words) for text in texts], np.uint64).view(
                np.int64
            )
        )

    return apply_text_udf(docs, compute_fingerprints, "bigint")


def find_close_pairs(
    points: DataFrame,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
    spanning: bool = False,
) -> DataFrame:
    """Return each fingerprint pair ``a``, ``b`` within Hamming distance ``max_distance`` exactly once.

    Args:
        points: Distinct ``fingerprint`` values. Should be materialized, because it is scanned three times.
        spanning: Return only enough pairs to preserve the connected components. The output for a cluster of
            near-duplicates then scales with its number of members rather than its number of edges.
    """
    shard_tree = points.sparkSession.sparkContext.broadcast(
        _build_shard_tree(points, shard_size)
    )

    def route_to_shards(batches: Batches) -> Batches:
        shard_ids = {leaf: shard for shard, leaf in enumerate(shard_tree.value.leaves)}
        for chunk in _coalesce_arrays(
            batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches
        ):
            for leaf, queries in shard_tree.value.visit(
                Queries.of(chunk), max_distance, forward_only=True
            ):
                payloads = [
                    queries.points[queries.spent == 0].tobytes(),
                    queries.points[queries.spent > 0].tobytes(),
                ]
                yield pa.record_batch(
                    {
                        "shard": [shard_ids[leaf]] * 2,
                        "visiting": [False, True],
                        "points": payloads,
                    }
                )

    def search_shards(batches: Batches) -> Batches:
        leaves = list(shard_tree.value.leaves)
        for shard, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["shard"],
        ):
            pair_batches = _search_shard(
                shard_tree.value, leaves[shard], rows, max_distance
            )
            for a, b in _spanning_pairs(pair_batches) if spanning else pair_batches:
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = map_batches(
        points.select("fingerprint"),
        route_to_shards,
        "shard bigint, visiting boolean, points binary",
    )
    by_shard = routed.repartitionById(
        len(shard_tree.value.leaves), col("shard").cast("int")
    )
    return map_batches(
        by_shard.sortWithinPartitions("shard", "visiting"),
        search_shards,
        "a bigint, b bigint",
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id, null
    only if all its ids are null) and ``keeper`` (the row key of the group's first document). Null texts and texts
    with no words have fingerprint 0 and are linked as usual. Duplicate rows share a group. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as checkpoint:
        fingerprint = fingerprint_column(docs, shingle_words).alias("fingerprint")
        fingerprinted = checkpoint(
            docs.select(*named_columns(row_key=ROW_KEY), fingerprint)
        )
        first_row_expr = "min(struct(row_key.doc_id IS NULL AS no_id, row_key))"
        points = checkpoint(
            fingerprinted.groupBy("fingerprint").agg(
                *named_columns(first=first_row_expr)
            )
        )
        # Task attempts may pick different spanning pairs. Materialize them so a shuffle cannot mix attempts.
        labels = connected_components(
            checkpoint(
                find_close_pairs(points, max_distance, shard_size, spanning=True)
            ),
            checkpoint,
        )
        labelled = points.join(
            labels.selectExpr("node AS fingerprint", "component"), "fingerprint", "left"
        )
        labelled = checkpoint(
            labelled.withColumn("component", coalesce("component", "fingerprint"))
        )
        canonical_keys = labelled.groupBy("component").agg(
            *named_columns(keeper="min(first).row_key")
        )
        key_lookup = checkpoint(
            lookup_join(labelled, canonical_keys, ["component"]).select(
                "fingerprint", "keeper"
            )
        )
        groups = lookup_join(fingerprinted, key_lookup, ["fingerprint"])
        columns = (
            "row_key.doc_id",
            "fingerprint",
            "keeper.doc_id AS component_id",
            "keeper",
        )
        return materialize(groups.selectExpr(*columns), "simhash-groups")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest id, even if it is duplicated."""
    key_col = temp_column_name()
    rank_col = temp_column_name()
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    canonical_keys = (
        groups.filter("doc_id <=> component_id")
        .selectExpr(f"string(keeper) AS {key_col}")
        .distinct()
    )
    # A string join key needs no cast, so the join can reuse the window's shuffle.
    keyed = docs.selectExpr(
        "*",
        f"string({ROW_KEY}) AS {key_col}",
        f"xxhash64(to_json(struct(* EXCEPT (text)))) AS {rank_col}",
    )
    ranked = keyed.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _build_shard_tree(points: DataFrame, shard_size: int) -> VantageTree:
    """Fit the top levels of the tree on up to roughly ``MAX_SAMPLE`` points, aiming for at least one shard per core."""
    n_points = max(points.count(), 1)
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_points / shard_size), min(n_cores, math.ceil(n_points / LEAF_SIZE))
    )
    sample_modulus = math.ceil(n_points / min(n_shards * SAMPLE_PER_SHARD, MAX_SAMPLE))
    sample = (
        points.select("fingerprint")
        .filter(f"pmod(xxhash64(fingerprint), {sample_modulus}) = 0")
        .toArrow()
    )
    sample = np.unique(sample["fingerprint"].to_numpy().view(np.uint64))
    return VantageTree(sample, max(1, math.ceil(len(sample) / n_shards)))


def _search_shard(
    shard_tree: VantageTree, leaf: int, rows: Iterable[dict], radius: int
) -> Iterator[Pairs]:
    """Yield close pairs among a shard's own points, and between those points and queries from other shards.

    The shard's own points must come first in ``rows``.
    """
    tree = None
    for is_cross_shard, group in groupby(rows, lambda row: row["visiting"]):
        chunks = (np.frombuffer(row["points"], np.uint64) for row in group)
        if is_cross_shard:
            for query_points in _coalesce_arrays(chunks):
                for node, queries in tree.visit(
                    shard_tree.arrive(leaf, query_points, radius), radius
                ):
                    yield from _search_leaf(queries.points, tree.leaves[node], radius)
        else:
            local_points = np.sort(np.concatenate(list(chunks)))
            tree = VantageTree(
                local_points, LEAF_SIZE, first_byte=leaf.bit_length() - 1
            )
            for node, queries in tree.visit(
                Queries.of(local_points), radius, forward_only=True
            ):
                yield from _search_leaf(
                    queries.points[queries.spent > 0], tree.leaves[node], radius
                )
                yield from (
                    (a[a < b], b[a < b])
                    for a, b in _search_leaf(
                        tree.leaves[node], tree.leaves[node], radius
                    )
                )


def _search_leaf(
    queries: np.ndarray, leaf_points: np.ndarray, radius: int
) -> Iterator[Pairs]:
    for start in range(0, len(queries), ROWS_PER_COMPARISON):
        chunk = queries[start : start + ROWS_PER_COMPARISON]
        if len(
            matches := np.flatnonzero(
                np.bitwise_count(chunk[:, None] ^ leaf_points) <= radius
            )
        ):
            yield chunk[matches // len(leaf_points)], leaf_points[
                matches % len(leaf_points)
            ]


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into chunks of roughly ``POINTS_PER_STEP`` rows."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= POINTS_PER_STEP:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _spanning_pairs(pair_batches: Iterable[Pairs]) -> Iterator[Pairs]:
    """Reduce each coalesced batch of pairs to (point, root) edges with the same connected components."""
    for pairs in _coalesce_arrays(map(np.column_stack, pair_batches)):
        points, edges = np.unique(pairs, return_inverse=True)
        edges = edges.reshape(-1, 2)
        parent = np.arange(len(points))
        while len(edges := edges[edges[:, 0] != edges[:, 1]]):
            np.minimum.at(parent, edges.max(1), edges.min(1))
            while (parent != (grandparent := parent[parent])).any():
                parent = grandparent
            edges = parent[edges]
        is_child = parent != np.arange(len(points))
        yield points[is_child], points[parent[is_child]]
