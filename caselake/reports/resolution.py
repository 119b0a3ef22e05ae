"""Resolution time and backlog reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caselake.defaults import REPORT_TIME
from caselake.functions.expressions import literal, named_columns
from caselake.functions.times import (
    day_of,
    seconds_between,
    truncate_to_week,
    whole_days_between,
)
from caselake.models.fact import (
    COMPLAINT_KEY,
    DURATION_SECONDS,
    HAS_RESOLUTION_TIME,
    IS_OPEN,
    IS_RESOLVED,
    read_complaints,
    read_current_complaints,
)
from caselake.operators.quantiles import exact_quantiles

PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

AGE_BANDS = {
    "age_0_1": "age <= 1",
    "age_2_7": "age BETWEEN 2 AND 7",
    "age_8_30": "age BETWEEN 8 AND 30",
    "age_over_30": "age > 30",
}


def resolution_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the mean and exact percentiles of resolution time, by channel and category."""
    resolved = read_current_complaints(spark, tables_dir).filter(HAS_RESOLUTION_TIME)
    report = exact_quantiles(
        resolved, ["channel", "complaint_category"], DURATION_SECONDS, PERCENTILES
    )
    return report.withColumnsRenamed({"size": "resolved", "mean": "mean_seconds"})


def approx_resolution_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate weekly median and tail resolution times per channel using mergeable quantile sketches."""
    quantiles = f"percentile_approx({DURATION_SECONDS}, array{tuple(PERCENTILES.values())}, {QUANTILE_ACCURACY})"
    return (
        read_current_complaints(spark, tables_dir)
        .filter(HAS_RESOLUTION_TIME)
        .groupBy(
            "channel", *named_columns(week_start=truncate_to_week("complaint_date"))
        )
        .agg(
            *named_columns(
                resolved="count(*)",
                **{
                    name: f"{quantiles}[{index}]"
                    for index, name in enumerate(PERCENTILES)
                },
            )
        )
    )


def backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count opened, closed and still-open complaints per channel and day.

    A resolved complaint whose resolution date is null or precedes its complaint date closes on the day it opened.
    """
    opening_day = day_of("complaint_date")
    closing_day = f"if({IS_RESOLVED}, {day_of('greatest(complaint_date, resolution_date)')}, NULL)"
    return (
        read_current_complaints(spark, tables_dir)
        .filter("complaint_date IS NOT NULL")
        .selectExpr(
            "channel",
            f"stack(2, {opening_day}, true, {closing_day}, false) AS (backlog_day, opens)",
        )
        .filter("backlog_day IS NOT NULL")
        .groupBy("channel", "backlog_day")
        .agg(*named_columns(opened="count_if(opens)", closed="count_if(NOT opens)"))
        .selectExpr(
            "*",
            "sum(opened - closed) OVER (PARTITION BY channel ORDER BY backlog_day) AS open_at_end",
        )
    )


def backlog_aging(
    spark: SparkSession, tables_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """Show each agent's open complaints by their age in days, to find stale work."""
    band_counts = {
        name: f"count_if({condition})" for name, condition in AGE_BANDS.items()
    }
    return (
        read_current_complaints(spark, tables_dir)
        .filter(f"{IS_OPEN} AND complaint_date <= {literal(clock)}")
        .selectExpr(
            "*", f"{whole_days_between('complaint_date', literal(clock))} AS age"
        )
        .groupBy("agent_id", "resolution_status")
        .agg(*named_columns(**band_counts, oldest_complaint="min(complaint_date)"))
    )


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive status transition counts and mean wait times from the load history.

    Each complaint is first reduced to one status per load, which bounds the size of the window partition to sort.
    """
    load_window = "OVER (PARTITION BY complaint_id, channel ORDER BY load_timestamp)"
    wait_seconds = seconds_between("since", "load_timestamp")
    return (
        read_complaints(spark, tables_dir)
        .filter("load_timestamp IS NOT NULL AND resolution_status IS NOT NULL")
        .groupBy(*COMPLAINT_KEY, "load_timestamp")
        .agg(*named_columns(to_status="max(resolution_status)"))
        .selectExpr("*", f"lag(to_status) {load_window} AS from_status")
        .filter("NOT from_status <=> to_status")
        .selectExpr("*", f"lag(load_timestamp) {load_window} AS since")
        .filter("from_status IS NOT NULL")
        .groupBy("channel", "from_status", "to_status")
        .agg(
            *named_columns(
                transitions="count(*)", mean_wait_hours=f"avg({wait_seconds}) / 3600"
            )
        )
    )
