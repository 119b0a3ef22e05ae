"""Mitigate data skew so that hot keys do not overload individual tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from caselake.functions.expressions import column_list, named_columns, is_in, quoted
from caselake.storage.scratch import materialize

MIN_HOT_KEYS = 32
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT_BUCKET = 2_000
MAX_TASKS = 100_000

# When the size is unknown, Spark starts from Long.MaxValue and scales it by the projected columns.
_UNKNOWN_BYTES = 1 << 50


def build_hot_key_filters(df: DataFrame, *key_sets: Sequence[str]) -> list[str | None]:
    """Return a SQL predicate matching the hot keys of each set of key columns, or None for a set without any.

    Hot keys are those that would skew a shuffle partition. Up to ``MAX_HOT_KEYS`` are detected in a single pass
    using fixed-size frequent-items sketches, without shuffling keys. The predicates only route rows, so
    approximation error cannot affect results.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_k = min(max(4 * num_partitions, MIN_HOT_KEYS), MAX_HOT_KEYS)
    hashes = [f"xxhash64({column_list(keys)})" for keys in key_sets]
    sketches = [
        f"approx_top_k({key_hash}, {top_k}, {8 * top_k})" for key_hash in hashes
    ]
    num_rows, *frequent_items = df.selectExpr("count(*)", *sketches).collect()[0]
    hot_hashes = [
        [item for item, count in top if count > max(num_rows / top_k, 1)]
        for top in frequent_items
    ]
    return [
        is_in(key_hash, items) if items else None
        for key_hash, items in zip(hashes, hot_hashes)
    ]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df`` without running a job. For a plain scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count needed to process ``df`` at about ``bytes_per_task`` each, with at least one per core."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    if size_bytes >= _UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(size_bytes // bytes_per_task + 1, MAX_TASKS),
        spark.sparkContext.defaultParallelism,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has at most one row per join key.

    Spark broadcasts a small lookup table automatically. For a larger one, only the lookup rows for the hot keys
    (at most ``MAX_HOT_KEYS``) are broadcast, so rows with those keys avoid the shuffle. The remaining rows are
    distributed evenly enough for a shuffle join.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``. Semi and anti joins allow duplicate lookup keys.
    """
    keys = list(keys)
    is_semi_or_anti = how in ("left_semi", "left_anti")
    if fits_broadcast(
        lookup_df.selectExpr(*map(quoted, keys)) if is_semi_or_anti else lookup_df
    ):
        return df.join(lookup_df, keys, how)
    if is_semi_or_anti:
        lookup_df = lookup_df.selectExpr(*map(quoted, keys)).distinct()
    (is_hot,) = build_hot_key_filters(df, keys)
    if is_hot is None:
        return df.join(lookup_df, keys, how)
    hot_joined_df = df.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), keys, how
    )
    return df.filter(f"NOT {is_hot}").join(lookup_df, keys, how).union(hot_joined_df)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join two DataFrames, salting the join keys to handle skew on both sides.

    Each side of a hot key is split into salt buckets in proportion to its row count and replicated across the other
    side's buckets. Each bucket pair is joined separately, which spreads the key over many tasks. Rows with other
    keys are not replicated. Both sides are scanned more than once.
    """
    keys = list(keys)
    keys_df = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    bucket_counts = named_columns(
        _rows=f"ceil(count_if(is_left) / {rows_per_bucket})",
        _columns=f"ceil(count_if(NOT is_left) / {rows_per_bucket})",
    )
    hot_keys_df = materialize(
        keys_df.groupBy(*keys).agg(*bucket_counts).filter("_rows * _columns > 1"),
        "crowded",
    )
    if hot_keys_df.isEmpty():
        return left.join(right, keys)

    def salt_and_repartition(
        df: DataFrame, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        salt_expr = f"pmod(xxhash64({column_list(df.columns)}), coalesce({salt_column}, 1)) AS {salt_column}"
        replicate_expr = f"explode(sequence(0L, coalesce({other_salt_column}, 1) - 1)) AS {other_salt_column}"
        salted_df = lookup_join(df, hot_keys_df, keys).selectExpr(
            *map(quoted, df.columns), salt_expr, replicate_expr
        )
        # Set the partition count explicitly: Spark would otherwise coalesce by input size, not join output size.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return salted_df.repartition(num_partitions, *keys, "_rows", "_columns")

    salted_dfs = salt_and_repartition(left, "_rows", "_columns"), salt_and_repartition(
        right, "_columns", "_rows"
    ).hint("merge")
    return (
        salted_dfs[0]
        .join(salted_dfs[1], [*keys, "_rows", "_columns"])
        .drop("_rows", "_columns")
    )
