"""Complaints joined to their customers and agents."""

from pyspark.sql import DataFrame, SparkSession

from caselake.feeds import CUSTOMERS
from caselake.models.dimensions import (
    build_customer_history,
    read_agents,
    read_customers,
)
from caselake.models.fact import read_complaints, read_current_complaints
from caselake.operators.skew import lookup_join
from caselake.operators.timeline import as_of_join
from caselake.session import parallel_map
from caselake.sources.tables import read_raw
from caselake.storage.scratch import materialize
from caselake.storage.warehouse import Warehouse


def enrich_complaints(
    complaints: DataFrame, customers: DataFrame, agents: DataFrame
) -> DataFrame:
    """Add customer and agent attributes to each complaint where they match, without dropping or duplicating rows."""
    customers = customers.selectExpr(
        "customer_id",
        "true AS customer_known",
        "customer_name",
        "gender",
        "date_of_birth",
        "signup_date",
    )
    agents = agents.selectExpr(
        "agent_id",
        "true AS agent_known",
        "agent_name",
        "experience_type",
        "state AS agent_state",
    )
    joined = lookup_join(
        lookup_join(complaints, customers, ["customer_id"]), agents, ["agent_id"]
    )
    enriched = joined.select(
        *complaints.columns, *customers.columns[1:], *agents.columns[1:]
    )
    return enriched.fillna(False, ["customer_known", "agent_known"])


def with_contact_details(complaints: DataFrame, history: DataFrame) -> DataFrame:
    """Add the email and address valid as of each complaint's date, never a later version."""
    join_inputs = [
        complaints.select("channel", "complaint_id", "customer_id", "complaint_date"),
        history.select("customer_id", "email", "address", "valid_from"),
    ]
    complaint_events, contacts = parallel_map(
        complaints.sparkSession, materialize, join_inputs
    )
    joined = as_of_join(
        complaint_events,
        contacts,
        "customer_id",
        time="complaint_date",
        since="valid_from",
    )
    return joined.select(*complaint_events.columns, "email", "address", "valid_from")


def complaints_enriched(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the denormalized table that joins the fact table to both dimensions."""
    enriched = enrich_complaints(
        read_complaints(spark, tables_dir),
        read_customers(spark, tables_dir),
        read_agents(spark, tables_dir),
    )
    return (
        Warehouse(spark, warehouse_dir)
        .mart("complaints_enriched")
        .replace(enriched)
        .read()
    )


def complaints_customer_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach to each complaint the contact details that the warehouse knew when it was made."""
    history = build_customer_history(read_raw(spark, tables_dir, CUSTOMERS))
    return with_contact_details(read_current_complaints(spark, tables_dir), history)
