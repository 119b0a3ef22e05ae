"""Forecasting daily complaint volume."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from caselake.defaults import PERIOD_START
from caselake.functions.expressions import literal, named_columns
from caselake.functions.times import day_of
from caselake.models.fact import read_current_complaints
from caselake.storage.scratch import materialize

HISTORY_DAYS = 28
HORIZON_DAYS = 14

_SERIES_KEY = ["channel", "complaint_category"]


def _fill_missing_days(
    series: DataFrame, daily_counts: DataFrame, start: date, num_days: int
) -> DataFrame:
    """Return each series' daily ``count`` for ``num_days`` days from ``start``, filling missing days with zero."""
    calendar = f"explode(sequence({literal(start)}, {literal(start + timedelta(num_days - 1))})) AS day"
    return (
        series.selectExpr("*", calendar)
        .join(daily_counts, [*_SERIES_KEY, "day"], "left")
        .fillna(0, ["count"])
    )


def forecast_series(
    daily_counts: DataFrame, start: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each series from the four weeks before ``start``, and return the forecasts with the actuals.

    A forecast is the series level times its channel's day-of-week factor. Outages are unpredictable, so
    outlier days far above the series median are excluded from both estimates.
    """
    series = (
        daily_counts.filter(f"day < {literal(start)}").select(*_SERIES_KEY).distinct()
    )
    median = "median(count) OVER (PARTITION BY channel, complaint_category)"
    is_inlier = "count <= 1.5 * usual + 3 * sqrt(usual + 1)"
    by_weekday = (
        _fill_missing_days(
            series, daily_counts, start - timedelta(HISTORY_DAYS), HISTORY_DAYS
        )
        .selectExpr("*", f"{median} AS usual")
        .groupBy(*_SERIES_KEY, *named_columns(weekday="weekday(day)"))
        .agg(
            *named_columns(
                typical=f"coalesce(avg(count) FILTER (WHERE {is_inlier}), median(count))"
            )
        )
    )
    levels = by_weekday.groupBy(*_SERIES_KEY).agg(*named_columns(level="avg(typical)"))
    seasonal_factors = (
        by_weekday.groupBy("channel", "weekday")
        .agg(*named_columns(total="sum(typical)"))
        .selectExpr(
            "channel",
            "weekday",
            "try_divide(total, avg(total) OVER (PARTITION BY channel)) AS factor",
        )
    )
    # Use the Poisson median, which minimizes the expected absolute error.
    forecast_expr = "double(if(expected < ln(2), 0, floor(expected + 1 / 3)))"
    return (
        _fill_missing_days(series, daily_counts, start, horizon)
        .selectExpr("*", "weekday(day) AS weekday")
        .join(levels, _SERIES_KEY)
        .join(seasonal_factors, ["channel", "weekday"])
        .selectExpr("*", "coalesce(level * factor, 0) AS expected")
        .selectExpr(
            *_SERIES_KEY,
            "day AS forecast_day",
            "count AS actual",
            f"{forecast_expr} AS forecast",
        )
    )


def forecast_daily_volume(
    spark: SparkSession, tables_dir: str, since: datetime = PERIOD_START
) -> DataFrame:
    """Forecast two weeks of daily complaints per channel and category, starting at ``since``, to plan staffing."""
    complaints = read_current_complaints(spark, tables_dir).filter(
        "complaint_category IS NOT NULL AND complaint_date IS NOT NULL"
    )
    daily_counts = complaints.groupBy(
        *_SERIES_KEY, *named_columns(day=day_of("complaint_date"))
    ).count()
    return forecast_series(materialize(daily_counts), since.date())
