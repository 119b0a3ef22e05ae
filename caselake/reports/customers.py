"""Customer reports. Complaints are aggregated per customer before joining to avoid skew from shared accounts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caselake.defaults import REPORT_TIME
from caselake.feeds import CUSTOMERS
from caselake.functions.expressions import literal, named_columns
from caselake.functions.times import day_of
from caselake.models.dimensions import get_dimension_keys, read_customers
from caselake.models.fact import IS_OPEN, read_current_complaints
from caselake.sources.tables import read_raw

CHANNEL_COUNTS = {
    "calls": "count_if(channel = 'call')",
    "webforms": "count_if(channel = 'webform')",
    "social_posts": "count_if(channel = 'social')",
}


def customer_complaint_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build one cross-channel complaint profile per known customer, including those with no complaints."""
    count_exprs = {**CHANNEL_COUNTS, "open_complaints": f"count_if({IS_OPEN})"}
    most_frequent = "min(struct(-n, complaint_category)) FILTER (WHERE complaint_category IS NOT NULL)"
    profile_aggs = named_columns(
        **{name: f"sum({name})" for name in count_exprs},
        first_complaint="min(earliest)",
        last_complaint="max(latest)",
        top_category=f"({most_frequent}).complaint_category",
    )
    profiles = (
        read_current_complaints(spark, tables_dir)
        .groupBy("customer_id", "complaint_category")
        .agg(
            *named_columns(
                **count_exprs,
                n="count(*)",
                earliest="min(complaint_date)",
                latest="max(complaint_date)",
            )
        )
        .groupBy("customer_id")
        .agg(*profile_aggs)
    )
    customers = get_dimension_keys(
        read_raw(spark, tables_dir, CUSTOMERS), "customer_id"
    )
    return customers.join(profiles, "customer_id", "left").fillna(0, list(count_exprs))


def complaint_rate_by_age_gender(
    spark: SparkSession, tables_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """Report customer complaint rates by ten-year age band and gender."""
    today = clock.date()
    is_before_birthday = f"100 * month(date_of_birth) + day(date_of_birth) > {100 * today.month + today.day}"
    age = f"{today.year} - year(date_of_birth) - int({is_before_birthday})"
    return (
        read_customers(spark, tables_dir)
        .join(
            read_current_complaints(spark, tables_dir).groupBy("customer_id").count(),
            "customer_id",
            "left",
        )
        .groupBy(
            *named_columns(
                age_band=f"if(date_of_birth <= {literal(today)}, int(({age}) DIV 10 * 10), NULL)"
            ),
            "gender",
        )
        .agg(
            *named_columns(
                customers="count(*)",
                complainers="count(count)",
                complaints="coalesce(sum(count), 0)",
            )
        )
        .selectExpr("*", "complainers / customers AS complainer_share")
    )


def signup_cohort_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the share of each monthly signup cohort that complains, by months since signup."""
    cohorts = (
        read_customers(spark, tables_dir)
        .filter("signup_date IS NOT NULL")
        .selectExpr("customer_id", "trunc(signup_date, 'month') AS cohort_month")
    )
    month_index = "(12 * year({0}) + month({0}))".format
    monthly_counts = (
        read_current_complaints(spark, tables_dir)
        .filter("complaint_date IS NOT NULL")
        .groupBy(
            "customer_id",
            *named_columns(month_no=month_index(day_of("complaint_date"))),
        )
        .count()
    )
    return (
        monthly_counts.join(cohorts, "customer_id")
        .groupBy(
            "cohort_month",
            *named_columns(months_since=f"month_no - {month_index('cohort_month')}"),
        )
        .agg(*named_columns(complainers="count(*)", complaints="sum(count)"))
        .join(
            cohorts.groupBy("cohort_month").agg(*named_columns(cohort_size="count(*)")),
            "cohort_month",
        )
        .select(
            "cohort_month", "months_since", "cohort_size", "complainers", "complaints"
        )
        .selectExpr("*", "complainers / cohort_size AS complainer_share")
    )
