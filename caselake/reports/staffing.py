"""Hourly call centre load reports."""

from pyspark.sql import DataFrame, SparkSession

from caselake.feeds import CALL_LOGS
from caselake.functions.expressions import named_columns
from caselake.functions.times import MICROS_PER_HOUR, from_micros, to_micros
from caselake.models.fact import read_current_complaints


def _compute_concurrency_deltas(
    intervals: DataFrame, start: str, end: str
) -> DataFrame:
    """Compute the net change in active intervals at each timestamp, given in epoch microseconds.

    Intervals are split at year boundaries, so each year starts from zero and can be processed independently.
    """
    year_start = "make_timestamp_ntz(year + {}, 1, 1, 0, 0, 0)".format
    start_micros = to_micros(f"greatest({start}, {year_start(0)})")
    end_micros = to_micros(f"least({end}, {year_start(1)})")
    return (
        intervals.filter(f"{end} > {start}")
        .selectExpr(
            start, end, f"explode(sequence(year({start}), year({end}))) AS year"
        )
        .selectExpr(
            "year",
            f"stack(2, {start_micros}, 1, {end_micros}, -1) AS (instant, change)",
        )
        .groupBy("year", "instant")
        .agg(*named_columns(change="sum(change)"))
    )


def hourly_concurrency(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Compute the ``peak`` concurrency and total active ``seconds`` of half-open intervals per clock hour.

    Uses a two-level sweep line: hours are processed in parallel starting from zero, then a window over one
    row per hour adds the concurrency carried over from earlier hours.
    """
    hour_micros = MICROS_PER_HOUR
    year_window = "OVER (PARTITION BY year ORDER BY hour_start)"
    hourly_aggs = named_columns(
        net="sum(change)",
        rise="if(min(instant) = hour_start, max(level), greatest(max(level), 0))",
        micros=f"sum(change * (hour_start + {hour_micros} - instant))",
    )
    # Hours with no start or end events have no row yet, so forward-fill the previous row's closing concurrency.
    hours_covered = f"sequence(hour_start, if(leaving > 0, next_start - {hour_micros}, hour_start), {hour_micros})"
    return (
        _compute_concurrency_deltas(intervals, start, end)
        .selectExpr("*", f"instant - pmod(instant, {hour_micros}) AS hour_start")
        .selectExpr(
            "*",
            "sum(change) OVER (PARTITION BY year, hour_start ORDER BY instant) AS level",
        )
        .groupBy("year", "hour_start")
        .agg(*hourly_aggs)
        .selectExpr(
            "*",
            f"sum(net) {year_window} AS leaving",
            f"lead(hour_start) {year_window} AS next_start",
        )
        .selectExpr("*", f"explode({hours_covered}) AS covered")
        .selectExpr(
            f"{from_micros('covered')} AS hour_start",
            "if(covered = hour_start, leaving - net + rise, leaving) AS peak",
            f"if(covered = hour_start, (leaving - net) * {hour_micros} + micros, leaving * {hour_micros}) / 1e6 AS seconds",
        )
        .filter("peak > 0")
    )


def peak_concurrent_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report peak concurrent calls and total talk time per hour, for staffing."""
    hourly = hourly_concurrency(
        read_current_complaints(spark, tables_dir, [CALL_LOGS]),
        "complaint_date",
        "resolution_date",
    )
    return hourly.toDF("hour_start", "peak_calls", "talk_seconds")
