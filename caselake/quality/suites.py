"""The checks that the warehouse declares for its models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from caselake.control.runs import Outcome, record_run
from caselake.feeds import AGENTS, CHANNELS, COMPLAINT_FEEDS, CUSTOMERS, STATUSES, Feed
from caselake.models.dimensions import get_latest_agents, get_latest_customers
from caselake.models.staging import stage_feed, stage_complaints, view_name
from caselake.quality.checks import (
    AcceptedValues,
    Check,
    Models,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from caselake.sources.tables import read_raw_tables
from caselake.storage.warehouse import Warehouse

_FACT = "fact_complaints"
_STAGING_COMPLAINT_VIEWS = tuple(view_name(feed) for feed in COMPLAINT_FEEDS)
_MASTER_KEYS = (
    ("stg_customers", "customer_id"),
    ("stg_agents", "agent_id"),
    ("dim_customers", "customer_id"),
    ("dim_agents", "agent_id"),
)

# The statuses that the feeds used when the strict suite was written.
_LEGACY_STATUSES = ("resolved", "pending", "unresolved")

# Run after every transform.
STANDARD_CHECKS: Sequence[Check] = (
    *[
        NotNull(model, key)
        for model in (*_STAGING_COMPLAINT_VIEWS, _FACT)
        for key in ("complaint_id", "customer_id")
    ],
    *[NotNull(model, key) for model, key in _MASTER_KEYS],
    NotNull("stg_call_logs", "agent_id"),
    Unique("dim_customers", "customer_id"),
    Unique("dim_agents", "agent_id"),
    AcceptedValues("stg_call_logs", "resolution_status", STATUSES),
    AcceptedValues(_FACT, "channel", CHANNELS),
    Relationship(_FACT, "customer_id", parent="dim_customers"),
)

# Also requires unique ids and referential integrity for agents, which append-only history does not guarantee.
STRICT_CHECKS: Sequence[Check] = (
    *[
        NotNull(model, key)
        for model in _STAGING_COMPLAINT_VIEWS
        for key in ("complaint_id", "customer_id")
    ],
    *[NotNull(model, key) for model, key in _MASTER_KEYS],
    NotNull("stg_call_logs", "agent_id"),
    NotNull(_FACT, "customer_id"),
    *[Unique(model, key) for model, key in _MASTER_KEYS],
    *[
        Unique(model, "complaint_id")
        for model in ("stg_webforms", "stg_social_media", _FACT)
    ],
    *[
        AcceptedValues(model, "resolution_status", _LEGACY_STATUSES)
        for model in ("stg_call_logs", _FACT)
    ],
    AcceptedValues(_FACT, "channel", CHANNELS),
    *[
        Relationship(model, "customer_id", parent="stg_customers")
        for model in _STAGING_COMPLAINT_VIEWS
    ],
    *[
        Relationship(model, "agent_id", parent="stg_agents")
        for model in _STAGING_COMPLAINT_VIEWS
    ],
    Relationship(_FACT, "customer_id", parent="dim_customers"),
    Relationship(_FACT, "agent_id", parent="dim_agents"),
)


def build_unmaterialized_models(raw_tables: Mapping[Feed, DataFrame]) -> Models:
    """Return all eight models as queries over the raw tables."""
    return {
        **{view_name(feed): stage_feed(feed, df) for feed, df in raw_tables.items()},
        "dim_customers": get_latest_customers(raw_tables[CUSTOMERS]),
        "dim_agents": get_latest_agents(raw_tables[AGENTS]),
        _FACT: stage_complaints(raw_tables),
    }


def run_suite(warehouse: Warehouse, models: Models, strict: bool = False) -> Outcome:
    """Run a suite, store its report and record the run as failed if any check fails."""
    suite_name, checks = (
        ("quality_suite_strict", STRICT_CHECKS)
        if strict
        else ("quality_suite", STANDARD_CHECKS)
    )
    return record_run(warehouse, suite_name, run_checks(models, checks))


def quality_suite(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the 18 standard checks and report each result."""
    return run_suite(
        Warehouse(spark, warehouse_dir),
        build_unmaterialized_models(read_raw_tables(spark, tables_dir)),
    ).report


def quality_suite_strict(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the 30 strict checks and report each result."""
    models = build_unmaterialized_models(read_raw_tables(spark, tables_dir))
    return run_suite(Warehouse(spark, warehouse_dir), models, strict=True).report
