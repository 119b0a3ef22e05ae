"""Complaint rows and values that fail data quality checks, for fixing upstream or quarantining."""

from pyspark.sql import DataFrame, SparkSession

from caselake.feeds import AGENTS, CUSTOMERS, STATUSES
from caselake.functions.expressions import named_columns, is_in
from caselake.models.dimensions import get_dimension_keys
from caselake.models.fact import CHANNEL_BIT, read_complaints
from caselake.operators.skew import lookup_join
from caselake.operators.stack import union_by_name
from caselake.quality.checks import Relationship
from caselake.session import parallel_map
from caselake.sources.tables import read_raw
from caselake.storage.warehouse import Warehouse

HAS_BAD_STATUS = f"NOT {is_in('resolution_status', STATUSES)}"
HAS_UNKNOWN_CUSTOMER = "customer_id IS NOT NULL AND customer_known IS NULL"

# Maps each required column to the condition under which it counts as missing.
MISSING_KEY_CONDITIONS = {
    "customer_id": "customer_id IS NULL",
    "agent_id": "channel = 'call' AND agent_id IS NULL",
}

# Rules that exclude a row from the fact table. The first matching rule is reported.
QUARANTINE_RULES = {
    "null_customer": MISSING_KEY_CONDITIONS["customer_id"],
    "unknown_customer": HAS_UNKNOWN_CUSTOMER,
    "null_agent": MISSING_KEY_CONDITIONS["agent_id"],
    "bad_status": f"channel = 'call' AND {HAS_BAD_STATUS}",
}


def mark_known_customers(complaints: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_known``: true if the customer exists in ``customers``, otherwise null."""
    known_customers = get_dimension_keys(customers, "customer_id").selectExpr(
        "customer_id", "true AS customer_known"
    )
    return lookup_join(complaints, known_customers, ["customer_id"])


def with_outcome(complaints: DataFrame, customers: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: the first matching quarantine rule, or ``published``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in QUARANTINE_RULES.items()
    )
    outcome_expr = f"CASE {when_clauses} ELSE 'published' END AS outcome"
    return mark_known_customers(complaints, customers).selectExpr(
        *complaints.columns, outcome_expr
    )


def publish_with_quarantine(
    warehouse: Warehouse, complaints: DataFrame, customers: DataFrame
) -> DataFrame:
    """Overwrite the fact table with valid rows and the quarantine table with invalid rows, then return row counts."""
    classified = with_outcome(complaints, customers)
    writes = [
        (warehouse.fact, classified.filter("outcome = 'published'").drop("outcome")),
        (
            warehouse.audit("complaint_quarantine"),
            classified.filter("outcome != 'published'"),
        ),
    ]
    fact, quarantine = parallel_map(
        warehouse.spark, lambda write: write[0].replace(write[1]).read(), writes
    )
    written = fact.selectExpr("*", "'published' AS outcome").unionByName(quarantine)
    return written.groupBy("channel", "outcome").agg(
        *named_columns(n_records="count(*)")
    )


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return complaint rows with a null in a required column, one row per missing value."""
    stack_args = ", ".join(
        f"'{column}', {is_missing}"
        for column, is_missing in MISSING_KEY_CONDITIONS.items()
    )
    return (
        read_complaints(spark, tables_dir)
        .filter(
            " OR ".join(
                f"({is_missing})" for is_missing in MISSING_KEY_CONDITIONS.values()
            )
        )
        .selectExpr(
            "*",
            f"stack({len(MISSING_KEY_CONDITIONS)}, {stack_args}) AS (column_name, is_missing)",
        )
        .filter("is_missing")
        .select(
            "channel", "complaint_id", "column_name", "complaint_date", "load_timestamp"
        )
    )


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return duplicate complaint IDs. Multiple channels or customers suggest an ID collision rather than an update."""
    count_aggs = named_columns(
        n_records="count(*)",
        n_channels=f"bigint(bit_count(bit_or({CHANNEL_BIT})))",
        n_customers="count(DISTINCT customer_id)",
    )
    return (
        read_complaints(spark, tables_dir)
        .groupBy("complaint_id")
        .agg(*count_aggs)
        .filter("n_records > 1")
    )


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows whose resolution status is not an accepted value, by channel and status."""
    invalid_rows = read_complaints(spark, tables_dir).filter(HAS_BAD_STATUS)
    return invalid_rows.groupBy("channel", "resolution_status").agg(
        *named_columns(n_records="count(*)")
    )


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return complaint rows that reference an unknown customer or agent, one row per unmatched foreign key."""
    models = {
        "complaints": read_complaints(spark, tables_dir),
        "customers": read_raw(spark, tables_dir, CUSTOMERS),
        "agents": read_raw(spark, tables_dir, AGENTS),
    }
    checks = (
        Relationship("complaints", "customer_id", "customers"),
        Relationship("complaints", "agent_id", "agents"),
    )
    return union_by_name(
        check.violations(models).selectExpr(
            "channel",
            "complaint_id",
            f"'{check.column}' AS column_name",
            f"{check.column} AS missing_key",
            "load_timestamp",
        )
        for check in checks
    )


def fact_publish_with_quarantine(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run row-level checks before publishing so that only valid complaints reach the fact table."""
    complaints = read_complaints(spark, tables_dir)
    customers = read_raw(spark, tables_dir, CUSTOMERS)
    return publish_with_quarantine(
        Warehouse(spark, warehouse_dir), complaints, customers
    )
