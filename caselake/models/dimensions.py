"""The customer and agent dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caselake.defaults import PERIOD_START
from caselake.feeds import AGENTS, CUSTOMERS
from caselake.functions.expressions import column_list, literal, named_columns
from caselake.models.staging import stage_agents, stage_customers
from caselake.operators.latest import collapse_by_max, latest_per_key
from caselake.operators.merge import upsert_latest
from caselake.sources.tables import read_raw
from caselake.storage.table import Table
from caselake.storage.warehouse import Warehouse

CUSTOMER_DETAILS = (
    "customer_name",
    "gender",
    "date_of_birth",
    "signup_date",
    "email",
    "address",
)
_DETAILS_STRUCT = f"struct({column_list(CUSTOMER_DETAILS)})"


def _customer_versions(raw: DataFrame) -> DataFrame:
    staged = stage_customers(raw).withColumn("email", expr("trim(email)"))
    return staged.withColumnRenamed("load_timestamp", "last_load_ts")


def _agent_versions(raw: DataFrame) -> DataFrame:
    return stage_agents(raw).withColumnRenamed("load_timestamp", "last_load_ts")


def get_latest_customers(raw: DataFrame) -> DataFrame:
    """Return the latest record for each customer, with the email lowercased and trimmed."""
    return latest_per_key(_customer_versions(raw), ["customer_id"], "last_load_ts")


def get_latest_agents(raw: DataFrame) -> DataFrame:
    """Return the latest record for each agent."""
    return latest_per_key(_agent_versions(raw), ["agent_id"], "last_load_ts")


def read_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the customer dimension without writing it."""
    return get_latest_customers(read_raw(spark, tables_dir, CUSTOMERS))


def read_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the agent dimension without writing it."""
    return get_latest_agents(read_raw(spark, tables_dir, AGENTS))


def get_dimension_keys(raw: DataFrame, key: str) -> DataFrame:
    """Return a dimension's distinct non-null keys from its raw rows, without resolving the latest version."""
    return raw.select(key).filter(f"{key} IS NOT NULL").distinct()


def update_customers(dimension: Table, raw: DataFrame) -> None:
    """Upsert raw records into the customer dimension table. The result matches a full rebuild."""
    upsert_latest(dimension, _customer_versions(raw), ["customer_id"], "last_load_ts")


def diff_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with an ``action`` column: inserted, changed or unchanged relative to ``before``."""
    action_expr = (
        "CASE WHEN earlier IS NULL THEN 'inserted'"
        f" WHEN earlier <=> {_DETAILS_STRUCT} THEN 'unchanged' ELSE 'changed' END"
    )
    previous = before.selectExpr("customer_id", f"{_DETAILS_STRUCT} AS earlier")
    return after.join(previous, "customer_id", "left").selectExpr(
        *after.columns, f"{action_expr} AS action"
    )


def build_customer_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per customer and period of unchanged details.

    Conflicting records within a load are deduplicated first, so each window has at most one row per load.
    """
    window_spec = "OVER (PARTITION BY customer_id ORDER BY last_load_ts)"
    return (
        _customer_versions(raw)
        .filter("last_load_ts IS NOT NULL")
        .groupBy("customer_id", "last_load_ts")
        .agg(*named_columns(details=f"max({_DETAILS_STRUCT})"))
        .selectExpr("*", f"lag(details) {window_spec} AS earlier")
        .filter("NOT details <=> earlier")
        .selectExpr(
            "customer_id",
            f"row_number() {window_spec} AS version_no",
            "details.*",
            "last_load_ts AS valid_from",
            f"lead(last_load_ts) {window_spec} AS valid_to",
        )
        .selectExpr("*", "valid_to IS NULL AS is_current")
    )


def dim_customers(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension table from each customer's latest record."""
    return (
        Warehouse(spark, warehouse_dir)
        .mart("dim_customers")
        .replace(read_customers(spark, tables_dir))
        .read()
    )


def dim_agents(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the agent dimension table from each agent's latest record."""
    return (
        Warehouse(spark, warehouse_dir)
        .mart("dim_agents")
        .replace(read_agents(spark, tables_dir))
        .read()
    )


def dim_agents_by_max(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the legacy agent dimension, which takes the maximum of each column and may mix versions."""
    agents = collapse_by_max(
        _agent_versions(read_raw(spark, tables_dir, AGENTS)), ["agent_id"]
    )
    return (
        Warehouse(spark, warehouse_dir).mart("dim_agents_by_max").replace(agents).read()
    )


def dim_customers_incremental(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = PERIOD_START,
) -> DataFrame:
    """Upsert records loaded at or after ``since`` into the customer dimension table and return the diff.

    If the table does not exist, it is first initialized from the earlier records.
    """
    raw = read_raw(spark, tables_dir, CUSTOMERS)
    is_before_cutoff = f"load_timestamp < {literal(since)}"
    dimension = Warehouse(spark, warehouse_dir).mart("dim_customers")
    if not dimension.exists():
        dimension.replace(get_latest_customers(raw.filter(is_before_cutoff)))
    before = dimension.read()
    update_customers(
        dimension, raw.filter(f"load_timestamp IS NULL OR NOT {is_before_cutoff}")
    )
    return diff_customers(before, dimension.read())


def dim_customers_history(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer history table, with a validity period for each version."""
    history = build_customer_history(read_raw(spark, tables_dir, CUSTOMERS))
    return (
        Warehouse(spark, warehouse_dir)
        .mart("dim_customers_history")
        .replace(history)
        .read()
    )
