"""Timeliness audits: delivery gaps, arrival lag and late-arriving data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from caselake.defaults import LAKE_URL
from caselake.feeds import COMPLAINT_FEEDS, CUSTOMERS, Feed
from caselake.functions.expressions import named_columns
from caselake.functions.paths import landed_key
from caselake.functions.times import day_of
from caselake.models.fact import COMPLAINT_KEY, read_complaints
from caselake.models.staging import CHANNEL_BY_FEED
from caselake.operators.skew import lookup_join
from caselake.operators.stack import union_by_name
from caselake.sources.tables import read_raw, read_raw_tables, read_table
from caselake.storage.scratch import materialize


def find_delivery_gaps(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return, per channel, each date range between two deliveries in which no export was generated."""
    export_days_df = union_by_name(
        df.selectExpr(
            f"'{CHANNEL_BY_FEED[feed].name}' AS channel",
            f"{day_of(CHANNEL_BY_FEED[feed].generation_date)} AS day",
        )
        for feed, df in raw_tables.items()
    )
    return (
        export_days_df.filter("day IS NOT NULL")
        .distinct()
        .selectExpr(
            "*", "lead(day) OVER (PARTITION BY channel ORDER BY day) AS next_day"
        )
        .selectExpr(
            "channel",
            "day + 1 AS gap_start",
            "next_day - 1 AS gap_end",
            "datediff(next_day, day) - 1 AS gap_days",
        )
        .filter("gap_days > 0")
    )


def compute_arrival_lags(complaints_df: DataFrame) -> DataFrame:
    """Compute the per-channel distribution of days between a complaint's date and its first load."""
    running_total_expr = "sum(complaints) OVER (PARTITION BY channel ORDER BY lag_days)"
    return (
        complaints_df.groupBy(*COMPLAINT_KEY)
        .agg(
            *named_columns(
                lag_days=f"datediff({day_of('min(load_timestamp)')}, {day_of('min(complaint_date)')})"
            )
        )
        .filter("lag_days IS NOT NULL")
        .groupBy("channel", "lag_days")
        .agg(*named_columns(complaints="count(*)"))
        .selectExpr(
            "*",
            f"{running_total_expr} / sum(complaints) OVER (PARTITION BY channel) AS cumulative_share",
        )
    )


def find_late_arriving_customers(
    complaints_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return customers whose record was loaded after one of their complaints (``late``) or not at all (``never``)."""
    first_loads_df = customers_df.groupBy("customer_id").agg(
        *named_columns(first_customer_load="min(load_timestamp)", arrival="'late'")
    )
    complaint_loads_df = complaints_df.select("customer_id", "load_timestamp").dropna()
    return (
        lookup_join(complaint_loads_df, first_loads_df, ["customer_id"])
        .filter("arrival IS NULL OR load_timestamp < first_customer_load")
        .groupBy("customer_id", *named_columns(arrival="coalesce(arrival, 'never')"))
        .agg(
            *named_columns(
                first_complaint_load="min(load_timestamp)",
                first_customer_load="min(first_customer_load)",
                early_rows="count(*)",
            )
        )
    )


def find_missed_files(
    raw_tables: Mapping[Feed, DataFrame], ledger_df: DataFrame, lake_url: str = LAKE_URL
) -> DataFrame:
    """Return files that were not above the fact table's high-water mark on the day they were loaded.

    The fact table is merged once a day, so a day's high-water mark is the latest load time of all earlier days' files.
    """
    load_counts_df = union_by_name(
        df.filter(f"{CHANNEL_BY_FEED[feed].complaint_id} IS NOT NULL")
        .groupBy("source_stem", "load_timestamp")
        .count()
        .selectExpr(
            "*",
            f"'{feed.name}' AS table_name",
            f"{landed_key(lake_url + feed.prefix, 'source_stem')} AS file_path",
        )
        for feed, df in raw_tables.items()
    )
    files_df = materialize(
        load_counts_df.groupBy("table_name", "file_path", "source_stem")
        .agg(
            *named_columns(
                newest="max(struct(load_timestamp AS file_stamp, count AS missed_rows))"
            )
        )
        .join(ledger_df.filter("processed_at IS NOT NULL"), ["table_name", "file_path"])
        .selectExpr(
            "table_name",
            "source_stem",
            "newest.*",
            "processed_at",
            f"{day_of('processed_at')} AS day",
        )
    )
    # The unpartitioned window holds only one row per calendar day, regardless of the number of files.
    high_water_mark_expr = "max(stamp) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    high_water_marks_df = (
        files_df.groupBy("day")
        .agg(*named_columns(stamp="max(file_stamp)"))
        .selectExpr("day", f"{high_water_mark_expr} AS mark")
    )
    return (
        files_df.join(high_water_marks_df, "day")
        .filter("mark IS NOT NULL AND (file_stamp IS NULL OR file_stamp <= mark)")
        .select(
            "table_name",
            "source_stem",
            "file_stamp",
            "processed_at",
            "mark",
            "missed_rows",
        )
    )


def feed_delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the date ranges in which a daily complaint feed delivered no data."""
    return find_delivery_gaps(read_raw_tables(spark, tables_dir, COMPLAINT_FEEDS))


def arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show how many days complaints take to reach the warehouse, to size look-back windows."""
    return compute_arrival_lags(read_complaints(spark, tables_dir))


def late_arriving_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find customers whose complaints were loaded before their customer record, or whose record never arrived."""
    return find_late_arriving_customers(
        read_complaints(spark, tables_dir), read_raw(spark, tables_dir, CUSTOMERS)
    )


def high_water_missed_files(
    spark: SparkSession, tables_dir: str, lake_url: str = LAKE_URL
) -> DataFrame:
    """Find late-arriving complaint files that the fact table's high-water mark filter silently skipped."""
    raw_tables = read_raw_tables(spark, tables_dir, COMPLAINT_FEEDS)
    return find_missed_files(
        raw_tables, read_table(spark, tables_dir, "file_ledger"), lake_url
    )
