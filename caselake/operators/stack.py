"""Union multiple DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows.

    With ``fill_missing``, columns missing from an input are filled with nulls. The unions form a balanced
    tree to keep query planning fast for hundreds of inputs.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is no table to stack")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid], fill_missing).unionByName(
        union_by_name(dfs[mid:], fill_missing), fill_missing
    )
