"""Skew-resistant window operations over the ordered rows of each key.

A plain window sorts all rows of a key in one task. These operators split a key's timeline into slices, process
the slices in parallel, and pass only one summary row per slice through the key-level window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from caselake.functions.expressions import column_list, named_columns, quoted
from caselake.functions.times import MICROS_PER_HOUR, to_micros
from caselake.operators.skew import build_hot_key_filters, lookup_join


@dataclass(frozen=True)
class RunningAggregateSpec:
    """The running aggregates to compute over each key's timeline.

    Attributes:
        keys: The partition columns that identify a timeline.
        position: A non-null integer column to order by.
        slice_by: An expression that assigns rows to slices. Must be non-decreasing in ``position``.
        sums: Maps each output column name to the expression for its running sum.
        maxima: Maps each output column name to the expression for its running maximum.
        inclusive: Whether the frame includes rows at the current position, or only those strictly before it.
    """

    keys: Sequence[str]
    position: str
    slice_by: str
    sums: Mapping[str, str] = field(default_factory=dict)
    maxima: Mapping[str, str] = field(default_factory=dict)
    inclusive: bool = True

    @property
    def functions(self) -> dict[str, str]:
        return {**dict.fromkeys(self.sums, "sum"), **dict.fromkeys(self.maxima, "max")}

    @property
    def aggregates(self) -> dict[str, str]:
        input_exprs = {**self.sums, **self.maxima}
        return {
            name: f"{function}({input_exprs[name]})"
            for name, function in self.functions.items()
        }

    def window(self, partition_cols: Sequence[str]) -> str:
        frame_end = "CURRENT ROW" if self.inclusive else "1 PRECEDING"
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"OVER (PARTITION BY {column_list(partition_cols)} ORDER BY {self.position} {frame})"


def with_running_aggregates(df: DataFrame, spec: RunningAggregateSpec) -> DataFrame:
    """Add the running aggregates at each row's position. Keys must not be null.

    Only hot keys are split into multiple slices. If a slice is still hot, its rows are pre-aggregated to
    one per position before sorting. ``df`` is read several times, so materialize it if it is expensive
    to compute.
    """
    slice_keys = [*spec.keys, "_slice"]
    is_hot_key, is_hot_slice = build_hot_key_filters(
        df.selectExpr("*", f"{spec.slice_by} AS _slice"), spec.keys, slice_keys
    )
    if is_hot_key is None:
        window = spec.window(spec.keys)
        return df.selectExpr(
            "*",
            *[
                f"{agg_expr} {window} AS {name}"
                for name, agg_expr in spec.aggregates.items()
            ],
        )

    sliced_df = df.selectExpr("*", f"if({is_hot_key}, {spec.slice_by}, NULL) AS _slice")
    carryover_df = _compute_slice_carryover(sliced_df.filter(is_hot_key), spec)
    if is_hot_slice is None:
        return _accumulate_within_slices(sliced_df, carryover_df, spec)

    hot_slices_df = sliced_df.filter(is_hot_slice)
    preaggregated_df = hot_slices_df.groupBy(*slice_keys, spec.position).agg(
        *named_columns(
            **{f"_step_{name}": agg_expr for name, agg_expr in spec.aggregates.items()}
        )
    )
    sums, maxima = (
        {name: f"_step_{name}" for name in names} for names in (spec.sums, spec.maxima)
    )
    position_aggs_df = _accumulate_within_slices(
        preaggregated_df, carryover_df, replace(spec, sums=sums, maxima=maxima)
    )
    regular_df = _accumulate_within_slices(
        sliced_df.filter(f"NOT {is_hot_slice}"), carryover_df, spec
    )
    return regular_df.union(
        lookup_join(
            hot_slices_df, position_aggs_df, [*spec.keys, spec.position]
        ).select(*regular_df.columns)
    )


def _compute_slice_carryover(
    sliced_df: DataFrame, spec: RunningAggregateSpec
) -> DataFrame:
    """For each key and slice, return the running aggregates at the end of the previous slice."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding_window = (
        f"OVER (PARTITION BY {column_list(spec.keys)} ORDER BY _slice {frame})"
    )
    carryover_exprs = [
        f"{function}({name}) {preceding_window} AS _carried_{name}"
        for name, function in spec.functions.items()
    ]
    slice_aggs_df = sliced_df.groupBy(*spec.keys, "_slice").agg(
        *named_columns(**spec.aggregates)
    )
    return slice_aggs_df.selectExpr(*spec.keys, "_slice", *carryover_exprs)


def _accumulate_within_slices(
    sliced_df: DataFrame, carryover_df: DataFrame, spec: RunningAggregateSpec
) -> DataFrame:
    """Compute running aggregates within each slice and combine them with the carryover from earlier slices."""
    slice_keys = [*spec.keys, "_slice"]
    running_exprs = []
    for name, agg_expr in spec.aggregates.items():
        slice_agg = f"{agg_expr} {spec.window(slice_keys)}"
        carryover_col = f"_carried_{name}"
        if name in spec.sums:
            running_exprs.append(
                f"coalesce({slice_agg} + coalesce({carryover_col}, 0), {carryover_col}) AS {name}"
            )
        else:
            running_exprs.append(f"greatest({slice_agg}, {carryover_col}) AS {name}")
    input_cols = [quoted(name) for name in sliced_df.columns if name != "_slice"]
    return sliced_df.join(carryover_df, slice_keys, "left").selectExpr(
        *input_cols, *running_exprs
    )


def as_of_join(
    df: DataFrame, history_df: DataFrame, key: str, time: str, since: str
) -> DataFrame:
    """Join each row to the latest ``history_df`` row with the same key and ``since`` at or before ``time``.

    Unmatched rows get nulls. Ties go to the history row with the greatest values in its other columns. Both
    sides are unioned into one timeline, so the cost per key is the sum of their sizes rather than the product.
    """
    history_cols = [
        since,
        *[name for name in history_df.columns if name not in (key, since)],
    ]
    is_joinable = f"{key} IS NOT NULL AND {time} IS NOT NULL"
    probe_df = df.filter(is_joinable).selectExpr("*", f"{to_micros(time)} AS _at")
    versions_df = history_df.filter(
        f"{key} IS NOT NULL AND {since} IS NOT NULL"
    ).selectExpr(
        key,
        f"{to_micros(since)} AS _at",
        f"struct({column_list(history_cols)}) AS _version",
    )
    latest_version_spec = RunningAggregateSpec(
        [key], "_at", f"_at DIV {MICROS_PER_HOUR}", maxima={"_match": "_version"}
    )
    joined_df = (
        with_running_aggregates(
            probe_df.unionByName(versions_df, allowMissingColumns=True),
            latest_version_spec,
        )
        .filter("_version IS NULL")
        .selectExpr(*df.columns, "_match.*")
    )
    return joined_df.unionByName(
        df.filter(f"NOT ({is_joinable})"), allowMissingColumns=True
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], slice_by: str
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order_cols`` within the key; null for the first row.

    ``order_cols`` must be unique within a key, and ``slice_by`` must be non-decreasing in that order. Only the
    first and last rows of each slice pass through the key-level window.
    """
    order_by = column_list(order_cols)
    slice_window = (
        f"OVER (PARTITION BY {column_list(keys)}, _slice ORDER BY {order_by})"
    )
    key_window = f"OVER (PARTITION BY {column_list(keys)} ORDER BY {order_by})"
    lagged_df = df.selectExpr("*", f"{slice_by} AS _slice").selectExpr(
        *df.columns,
        f"lag(struct({order_by})) {slice_window} AS previous",
        f"lead(false, 1, true) {slice_window} AS _ends_slice",
    )
    slice_starts_df = (
        lagged_df.filter("previous IS NULL OR _ends_slice")
        .selectExpr("*", f"lag(struct({order_by})) {key_window} AS _across")
        .filter("previous IS NULL")
        .selectExpr(*df.columns, "_across AS previous")
    )
    return (
        lagged_df.filter("previous IS NOT NULL")
        .drop("_ends_slice")
        .unionByName(slice_starts_df)
    )
