"""Exact top-k search by inner product, using distributed histogram selection.

The full score matrix is never shuffled or stored. In each pass, tasks score their vectors against a block of queries
and build a histogram over each query's current search range. The summed histograms identify the bin containing the
kth score, which becomes the next pass's range. Scores are integers, so the range narrows to one value after a few
passes. A final pass keeps the scores above that value and breaks ties at it by smallest id.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row

from caselake.executors import Batches, map_batches
from caselake.llm.arrays import run_starts
from caselake.llm.corpus import tree_sum
from caselake.sources.literals import create_literal_df
from caselake.storage.scratch import scratch_folder, workspace

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
NUM_BINS = 512
QUERIES_PER_BLOCK = 2048
SCORES_PER_STEP = 1 << 18
# Integers up to MAX_EXACT_DOUBLE_INT are exact as doubles; below MAX_SCORE, score differences fit in 64 bits.
MAX_EXACT_DOUBLE_INT = 2**53
MAX_SCORE = 2**61


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` with floor(scale * x), returning ``vec_id`` and the integer ``vector``.

    Rows are dropped if the id or embedding is null, or if any component is null or non-finite.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    valid_embeddings = embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}")
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x)))"
    return valid_embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"{vector_expr} AS vector"
    )


@dataclass(frozen=True)
class QueryBlock:
    """Query vectors stored as matrix columns. Each query's scores lie within ``[-bound, bound]``."""

    ids: np.ndarray
    matrix: np.ndarray
    bound: np.ndarray

    def scores(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate ids and one score row per candidate, in small chunks. Self-matches score below ``-bound``."""
        step = max(1, SCORES_PER_STEP // max(self.matrix.shape))
        for batch in batches:
            for start in range(0, len(batch), step):
                rows = batch[start : start + step]
                ids = rows["vec_id"].to_numpy()
                vectors = _pad_vectors(rows["vector"], len(self.matrix))
                scores = (vectors.astype(self.matrix.dtype) @ self.matrix).astype(
                    np.int64
                )
                np.copyto(scores, -self.bound - 1, where=ids[:, None] == self.ids)
                yield ids, scores


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs have ``vec_id`` and ``vector``, as produced by ``quantize``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``; ties go to the smaller id. Candidates with the query's own id are excluded. Duplicate
    candidates are ranked separately, and duplicate queries each get results. Shorter vectors are zero-padded.

    Args:
        block_size: Number of queries processed together. Only one block is broadcast at a time.

    Raises:
        OverflowError: If vector norms are so large that scores may not fit in 64 bits.
    """
    spark = candidates.sparkSession
    results = scratch_folder(spark, "top-k")
    with workspace(spark) as store:
        candidates = store(candidates.select("vec_id", "vector"))
        sq_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
        count, dims, max_sq_norm = candidates.selectExpr(
            "count(*)", "max(size(vector))", f"max({sq_norm})"
        ).first()
        query_rows = (
            store(queries.select("vec_id", "vector")).toLocalIterator()
            if count and k > 0
            else ()
        )
        for rows in batched(query_rows, block_size):
            block = spark.sparkContext.broadcast(
                _build_query_block(rows, dims, math.sqrt(max_sq_norm))
            )
            _select_top_k(
                candidates, block, _find_kth_scores(candidates, block, k), k
            ).write.mode("append").parquet(results.url)
            block.destroy()
    return (
        spark.read.schema(RESULT_SCHEMA).parquet(results.exact)
        if results.exists()
        else create_literal_df(spark, [], RESULT_SCHEMA)
    )


def _pad_vectors(vectors: pa.Array, dims: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dims), np.int64)
    matrix[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _build_query_block(
    rows: Sequence[Row], dims: int, max_candidate_norm: float
) -> QueryBlock:
    matrix = _pad_vectors(
        pa.array([row.vector[:dims] for row in rows], pa.list_(pa.int64())), dims
    ).T
    # Cauchy-Schwarz bound, with a margin for rounding error in the two norms.
    bound = np.ceil(np.linalg.norm(matrix, axis=0) * max_candidate_norm * (1 + 1e-9))
    if bound.max() >= MAX_SCORE:
        raise OverflowError(
            "inner products of these vectors may not fit 64 bits; quantize with a smaller scale"
        )
    dtype = np.float64 if bound.max() <= MAX_EXACT_DOUBLE_INT else np.int64
    return QueryBlock(
        np.array([row.vec_id for row in rows]),
        matrix.astype(dtype),
        bound.astype(np.int64),
    )


def _find_kth_scores(candidates: DataFrame, block: Broadcast, k: int) -> np.ndarray:
    """Return each query's kth highest score, or its lower bound if it has fewer than ``k`` candidates."""
    low, high = -block.value.bound, block.value.bound
    remaining = np.full(len(low), k)
    while (low < high).any():
        bin_width = (high - low) // NUM_BINS + 1
        counts = _compute_histograms(candidates, block, low, high, bin_width)
        suffix_sums = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
        kth_bin = np.maximum((suffix_sums >= remaining[:, None]).sum(1) - 1, 0)
        remaining = remaining - (suffix_sums - counts)[np.arange(len(low)), kth_bin]
        low = low + kth_bin * bin_width
        high = np.minimum(high, low + bin_width - 1)
    return low


def _compute_histograms(
    candidates: DataFrame,
    block: Broadcast,
    low: np.ndarray,
    high: np.ndarray,
    bin_width: np.ndarray,
) -> np.ndarray:
    """Return each query's histogram of scores in ``[low, high]``, using bins of ``bin_width``."""

    def count_scores(batches: Batches) -> np.ndarray:
        counts = np.zeros(len(low) * NUM_BINS, np.int64)
        for _, scores in block.value.scores(batches):
            in_range = np.flatnonzero((scores >= low) & (scores <= high))
            query = in_range % len(low)
            np.add.at(
                counts,
                query * NUM_BINS
                + (scores.ravel()[in_range] - low[query]) // bin_width[query],
                1,
            )
        return counts

    return tree_sum(candidates, count_scores).reshape(-1, NUM_BINS)


def _select_top_k(
    candidates: DataFrame, block: Broadcast, kth_scores: np.ndarray, k: int
) -> DataFrame:
    """Rank the scores at or above ``kth_scores``.

    Each task emits at most ``k`` rows per query regardless of ties, which go to the smallest ids.
    """

    def select_partition_top_k(batches: Batches) -> Batches:
        top = np.empty((3, 0), np.int64)
        for ids, scores in block.value.scores(batches):
            row, query = np.nonzero(scores >= kth_scores)
            top = np.hstack([top, [query, scores[row, query], ids[row]]])
            top = top[:, np.lexsort([top[2], -top[1], top[0]])]
            positions = np.arange(top.shape[1])
            top = top[
                :, positions - np.maximum.accumulate(positions * run_starts(top[0])) < k
            ]
        query, score, vec_id = map(np.ascontiguousarray, top)
        yield pa.record_batch(
            {
                "query": query,
                "query_id": block.value.ids[query],
                "vec_id": vec_id,
                "score": score,
            }
        )

    hits = map_batches(
        candidates,
        select_partition_top_k,
        "query bigint, query_id bigint, vec_id bigint, score bigint",
    )
    rank_expr = "row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id)"
    return hits.selectExpr(
        "query_id", f"{rank_expr} AS rank", "vec_id", "score"
    ).filter(f"rank <= {k}")
