"""Cube aggregation with exact distinct counts."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from caselake.functions.expressions import column_list, named_columns
from caselake.operators.skew import estimate_task_count

# Compressed input bytes per task. A task buffers its rows once per sort order, each copy at many times this size.
BYTES_PER_TASK = 4 << 20


def cube_with_distinct(
    df: DataFrame, dimensions: Sequence[str], distinct_column: str
) -> DataFrame:
    """Cube by ``dimensions``, returning ``grouping_id``, ``n_rows`` and ``n_distinct`` of ``distinct_column``.

    Spark's default plan replicates every row once per grouping set and shuffles all the copies. Instead, this
    sorts each value's distinct dimension combinations a few times and flags the first occurrence in each group.
    The flags are additive, so only the pre-aggregated totals are cubed.

    The sort partition count is derived from the input size. Otherwise Spark would coalesce partitions by their
    compressed size, ignoring the memory needed to hold all the sorts at once.
    """
    flag_exprs = {}
    for subset, sort_order in _sort_orders(dimensions).items():
        grouping_id = sum(
            2**bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in subset
        )
        window = (
            f"OVER (PARTITION BY {distinct_column} ORDER BY {column_list(sort_order)})"
        )
        is_duplicate = " AND ".join(
            f"{name} <=> lag({name}) {window}"
            for name in (distinct_column, *sorted(subset))
        )
        flag_exprs[grouping_id] = (
            f"int({distinct_column} IS NOT NULL AND NOT ({is_duplicate})) AS _first_{grouping_id}"
        )
    sum_exprs = {
        f"_first_{grouping_id}": f"sum(_first_{grouping_id})"
        for grouping_id in flag_exprs
    }
    cases = " ".join(
        f"WHEN {grouping_id} THEN sum(_first_{grouping_id})"
        for grouping_id in flag_exprs
    )
    return (
        df.groupBy(distinct_column, *dimensions)
        .count()
        .repartition(
            estimate_task_count(
                df.select(distinct_column, *dimensions), BYTES_PER_TASK
            ),
            distinct_column,
        )
        .selectExpr(*dimensions, "count", *flag_exprs.values())
        .groupBy(*dimensions)
        .agg(*named_columns(count="sum(count)", **sum_exprs))
        .cube(*dimensions)
        .agg(
            *named_columns(
                grouping_id="grouping_id()",
                n_rows="sum(count)",
                n_distinct=f"CASE grouping_id() {cases} END",
            )
        )
    )


def _sort_orders(dimensions: Sequence[str]) -> dict[frozenset[str], tuple[str, ...]]:
    """Map each subset of ``dimensions`` to a sort order with that subset as a prefix, reusing orders if possible."""
    rotations = [
        (*dimensions[start:], *dimensions[:start]) for start in range(len(dimensions))
    ]
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return {
        frozenset(subset): next(
            (order for order in rotations if set(order[: len(subset)]) == set(subset)),
            subset,
        )
        for subset in subsets
    }
