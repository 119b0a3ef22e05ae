"""Deduplicate record versions to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caselake.functions.expressions import column_list, named_columns, quoted


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_column``.

    Spark applies the limit in each map task before the shuffle, so even a heavily skewed key shuffles
    at most ``limit`` rows per task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {column_list(keys)} ORDER BY {order_by}) AS {rank_column}"
    return df.selectExpr("*", rank_expr).filter(f"{rank_column} <= {limit}")


def latest_per_key(df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Return the latest row for each key.

    A null ``time_column`` ranks as latest because such rows are manual corrections. Ties are broken by the
    remaining columns in descending order, so the result does not depend on input order.
    """
    tiebreakers = [
        f"{quoted(name)} DESC NULLS LAST"
        for name in df.columns
        if name not in (*keys, time_column)
    ]
    order_by = ", ".join([f"{quoted(time_column)} DESC NULLS FIRST", *tiebreakers])
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def collapse_by_max(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with the maximum of each column. The values may come from different rows."""
    max_exprs = {
        name: f"max({quoted(name)})" for name in df.columns if name not in keys
    }
    return df.groupBy(*keys).agg(*named_columns(**max_exprs))
