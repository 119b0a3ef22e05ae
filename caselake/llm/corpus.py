"""Shared Spark helpers for the corpus operators: reading texts, joining results back to rows and summing arrays."""

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from caselake.executors import Batches, map_batches, prepare_executors
from caselake.llm.arrays import bounded_runs
from caselake.operators.skew import estimate_size_bytes

DOC_ID = "CAST(doc_id AS bigint)"
# Tasks process UTF-8 bytes, so split, strip and lower only affect ASCII characters.
TEXT_BYTES = "CAST(make_valid_utf8(coalesce(text, '')) AS binary)"
# Join key that distinguishes rows even when ids are duplicated or null. Rows with equal keys get equal results.
ROW_KEY = f"named_struct('doc_id', {DOC_ID}, 'text_hash', xxhash64(text))"
ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

BATCH_BYTES = 4 << 20
SUM_FAN_IN = 16
ROW_GROUP_BYTES = 128 << 20


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores. Return any other table unchanged.

    A small file is usually a single row group, so one task would otherwise process all of its texts.
    """
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(docs) > ROW_GROUP_BYTES
        or 2 * len(docs.inputFiles()) > num_cores
    ):
        return docs
    return docs.repartition(num_cores, "doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 bytes of ``text``."""
    return docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT_BYTES} AS text")


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and the UTF-8 bytes of ``text``."""
    return docs.selectExpr(
        f"CAST({ROW_KEY} AS {ROW_KEY_TYPE}) AS row_key", f"{TEXT_BYTES} AS text"
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def iter_text_batches(
    batches: Batches, max_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield chunks of rows with their texts. Only a chunk's last text can push its size to ``max_bytes`` or beyond."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        for chunk in bounded_runs([len(text) for text in texts], max_bytes):
            yield batch[chunk], texts[chunk]


def apply_text_udf(
    docs: DataFrame, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Return a ``return_type`` column computed by applying ``func`` to batches of texts, without a shuffle."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk)
                for _, chunk in iter_text_batches([pa.record_batch({"text": texts})])
            ]
        )

    prepare_executors(docs.sparkSession)
    return arrow_udf(apply, return_type)(expr(TEXT_BYTES))


def join_on_row_key(docs: DataFrame, results: DataFrame, column: str) -> DataFrame:
    """Left join ``column`` from ``results``, which must be unique on ``row_key``. Unmatched rows get null."""
    join_key = temp_column_name()
    keyed_results = results.select(col("row_key").alias(join_key), column)
    return (
        docs.drop(column)
        .withColumn(join_key, expr(ROW_KEY))
        .join(keyed_results, join_key, "left")
        .drop(join_key)
    )


def tree_sum(df: DataFrame, func: Callable[[Batches], np.ndarray]) -> np.ndarray:
    """Apply ``func`` to each partition and sum the flattened arrays. ``df`` must have at least one partition.

    Uses a tree reduction, so neither a task nor the driver receives more than about ``SUM_FAN_IN`` arrays.
    """

    def compute_partial_sum(batches: Batches) -> Batches:
        partial_sum = func(batches)
        yield pa.record_batch(
            {"content": [partial_sum.tobytes()], "kind": [partial_sum.dtype.str]}
        )

    partial_sums = map_batches(
        df, compute_partial_sum, "content binary, kind string"
    ).rdd
    depth = max(1, math.ceil(math.log(partial_sums.getNumPartitions(), SUM_FAN_IN)))
    return partial_sums.map(
        lambda row: np.frombuffer(row.content, row.kind)
    ).treeReduce(np.add, depth)
