"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from caselake.functions.expressions import column_list, named_columns
from caselake.operators.skew import lookup_join
from caselake.storage.scratch import materialize

BUCKETS_PER_DOUBLING = 256


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_expr: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``size``, ``mean`` and named quantiles of ``value_expr`` per group, using linear interpolation.

    Spark's ``percentile`` holds all values of a group in one task's memory. Instead, this builds a histogram to
    locate the few buckets containing the target ranks, then sorts only the distinct values in those buckets.
    """
    bucket_expr = f"int(sign(value) * log2(1 + abs(value)) * {BUCKETS_PER_DOUBLING})"
    keyed_df = df.selectExpr(
        f"struct({column_list(keys)}) AS grp", f"{value_expr} AS value"
    )
    values_df = materialize(keyed_df.filter("value IS NOT NULL")).selectExpr(
        "*", f"{bucket_expr} AS bucket"
    )
    rank_exprs = {
        name: f"({probability}D * (size - 1))"
        for name, probability in quantiles.items()
    }
    target_buckets_df = (
        values_df.groupBy("grp", "bucket")
        .agg(*named_columns(n="count(*)", total="sum(value)"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY grp ORDER BY bucket) - n AS below",
            "sum(n) OVER (PARTITION BY grp) AS size",
            "sum(total) OVER (PARTITION BY grp) AS group_total",
        )
        .filter(
            " OR ".join(
                f"(ceil({rank}) >= below AND floor({rank}) < below + n)"
                for rank in rank_exprs.values()
            )
        )
        .selectExpr("grp", "bucket", "below", "size", "group_total / size AS mean")
    )
    quantile_exprs = {}
    for name, rank in rank_exprs.items():
        lower, upper = (
            f"min(value) FILTER (WHERE through > {round_fn}({rank}))"
            for round_fn in ("floor", "ceil")
        )
        quantile_exprs[name] = (
            f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"
        )
    return (
        lookup_join(
            values_df, materialize(target_buckets_df), ["grp", "bucket"], "inner"
        )
        .groupBy("grp", "bucket", "below", "size", "mean", "value")
        .count()
        .selectExpr(
            "*",
            "below + sum(count) OVER (PARTITION BY grp, bucket ORDER BY value) AS through",
        )
        .groupBy("grp", "size", "mean")
        .agg(*named_columns(**quantile_exprs))
        .selectExpr("grp.*", "size", "mean", *quantiles)
    )
