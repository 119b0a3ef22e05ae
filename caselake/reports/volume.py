"""Complaint volume reports by day, category, channel and social network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caselake.feeds import SOCIAL_MEDIA
from caselake.functions.expressions import named_columns
from caselake.functions.text import normalize_text
from caselake.functions.times import day_of, truncate_to_week
from caselake.models.fact import IS_RESOLVED, read_complaints, read_current_complaints
from caselake.operators.cube import cube_with_distinct
from caselake.sources.tables import read_raw
from caselake.storage.scratch import materialize
from caselake.storage.warehouse import Warehouse

SPIKE_MIN_COMPLAINTS = 10
SPIKE_FACTOR = 2

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14

_DAY = day_of("complaint_date")
_DISTINCT_CUSTOMER_COUNT = "count(DISTINCT customer_id)"


def complaint_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report daily volume by channel and category, with a rolling total over seven calendar days."""
    rolling_window = "OVER (PARTITION BY channel, complaint_category ORDER BY complaint_day RANGE 6 PRECEDING)"
    return (
        read_current_complaints(spark, tables_dir)
        .filter("complaint_date IS NOT NULL")
        .groupBy(*named_columns(complaint_day=_DAY), "channel", "complaint_category")
        .agg(
            *named_columns(
                complaints="count(*)",
                resolved=f"count_if({IS_RESOLVED})",
                customers=_DISTINCT_CUSTOMER_COUNT,
            )
        )
        .selectExpr("*", f"sum(complaints) {rolling_window} AS complaints_7d")
    )


def complaint_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count complaints and distinct customers over a cube of channel, category and status.

    ``rolled_up`` is the grouping ID, which distinguishes rolled-up dimensions from null values. Its bits are
    4 for channel, 2 for category and 1 for status.
    """
    dimensions = ("channel", "complaint_category", "resolution_status")
    return cube_with_distinct(
        read_current_complaints(spark, tables_dir), dimensions, "customer_id"
    ).selectExpr(
        "int(grouping_id) AS rolled_up",
        *dimensions,
        "n_rows AS complaints",
        "n_distinct AS customers",
    )


def volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect days when a category's volume is at least twice its prior seven-day mean, such as during an outage.

    The first week of data is excluded because it has no full baseline.
    """
    daily_counts = materialize(
        read_current_complaints(spark, tables_dir)
        .filter("complaint_date IS NOT NULL AND complaint_category IS NOT NULL")
        .groupBy("complaint_category", *named_columns(complaint_day=_DAY))
        .agg(*named_columns(complaints="count(*)", customers=_DISTINCT_CUSTOMER_COUNT))
    )
    baseline_window = "OVER (PARTITION BY complaint_category ORDER BY complaint_day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    return (
        daily_counts.selectExpr(
            "*", f"coalesce(sum(complaints) {baseline_window}, 0) AS before"
        )
        .filter(
            col("complaint_day")
            >= daily_counts.selectExpr("min(complaint_day) + 7").scalar()
        )
        .filter(
            f"complaints >= {SPIKE_MIN_COMPLAINTS} AND 7 * complaints >= {SPIKE_FACTOR} * before"
        )
        .selectExpr(
            "complaint_category",
            "complaint_day",
            "complaints",
            "before / 7 AS baseline",
            "customers",
        )
    )


def social_network_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report weekly volume and resolution rate by social network, a column the fact table does not retain."""
    network = f"coalesce(nullif({normalize_text('media_channel')}, ''), 'unknown')"
    return (
        read_raw(spark, tables_dir, SOCIAL_MEDIA)
        .filter("complaint_id IS NOT NULL AND request_date IS NOT NULL")
        .groupBy(
            *named_columns(
                network=network, week_start=truncate_to_week("request_date")
            ),
            "complaint_id",
        )
        .agg(*named_columns(was_resolved=f"bool_or({IS_RESOLVED})"))
        .groupBy("network", "week_start")
        .agg(*named_columns(complaints="count(*)", resolved="count_if(was_resolved)"))
        .selectExpr("*", "resolved / complaints AS resolution_rate")
    )


def build_customer_sketches(complaints: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of customer IDs per day and channel."""
    # Sketches ignore empty strings, so hash the IDs first.
    sketch_expr = f"hll_sketch_agg(xxhash64(customer_id), {SKETCH_PRECISION})"
    valid_rows = complaints.filter(
        "customer_id IS NOT NULL AND complaint_date IS NOT NULL"
    )
    return valid_rows.groupBy(*named_columns(complaint_day=_DAY), "channel").agg(
        *named_columns(sketch=sketch_expr)
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate daily and trailing-week distinct customers, per channel and for ``all``."""
    estimate_aggs = named_columns(
        customers_1d="hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE days_later = 0))",
        customers_7d="hll_sketch_estimate(hll_union_agg(sketch))",
        occurs="bool_or(days_later = 0)",
    )
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .selectExpr(
            "complaint_day + days_later AS complaint_day",
            "explode(array(channel, 'all')) AS channel",
            "days_later",
            "sketch",
        )
        .groupBy("complaint_day", "channel")
        .agg(*estimate_aggs)
        .filter("occurs")
        .drop("occurs")
    )


def approx_distinct_complainers(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Persist compact sketches and use them to estimate distinct complaining customers per day and trailing week."""
    table = Warehouse(spark, warehouse_dir).mart("complainer_sketches")
    return estimate_distinct_customers(
        table.replace(
            build_customer_sketches(read_complaints(spark, tables_dir))
        ).read()
    )
