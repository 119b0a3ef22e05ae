"""The transform workflow: publish the staging views, build the marts, then run data-quality checks on them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from caselake.control.runs import Outcome, record_run
from caselake.feeds import AGENTS, CUSTOMERS, FEEDS, Feed
from caselake.functions.expressions import named_columns
from caselake.models.dimensions import get_latest_agents, get_latest_customers
from caselake.models.fact import update_fact
from caselake.models.staging import publish_view, stage_complaints, view_name
from caselake.operators.stack import union_by_name
from caselake.plans.catalog import publish_catalog
from caselake.quality.suites import run_suite
from caselake.session import parallel_map
from caselake.sources.tables import read_raw_tables
from caselake.storage.warehouse import Warehouse

_MATERIALIZATION = (
    "CASE WHEN startswith(model, 'stg_') THEN 'view' WHEN startswith(model, 'dim_') THEN 'table'"
    " ELSE 'incremental' END"
)


def build_models(
    warehouse: Warehouse,
    raw_tables: Mapping[Feed, DataFrame] | None = None,
    full_refresh: bool = False,
) -> dict[str, DataFrame]:
    """Build the five staging views, both dimensions and the fact table, and return them by name.

    Args:
        raw_tables: Raw tables to use instead of the warehouse's own. If omitted, the models are also
            published to the catalog for use by other sessions.
        full_refresh: Rebuild the fact table instead of merging into it.
    """
    use_warehouse_tables = raw_tables is None
    raw_tables = raw_tables or {feed: warehouse.raw(feed).read() for feed in FEEDS}
    models = {
        view_name(feed): publish_view(feed, df) for feed, df in raw_tables.items()
    }
    mart_builders = {
        "dim_customers": lambda: warehouse.mart("dim_customers").replace(
            get_latest_customers(raw_tables[CUSTOMERS])
        ),
        "dim_agents": lambda: warehouse.mart("dim_agents").replace(
            get_latest_agents(raw_tables[AGENTS])
        ),
        "fact_complaints": lambda: update_fact(
            warehouse.fact, stage_complaints(raw_tables), full_refresh
        ),
    }
    models.update(
        zip(
            mart_builders,
            parallel_map(
                warehouse.spark, lambda build: build().read(), mart_builders.values()
            ),
        )
    )
    if use_warehouse_tables:
        publish_catalog(warehouse)
    return models


def run_transform(
    warehouse: Warehouse,
    raw_tables: Mapping[Feed, DataFrame] | None = None,
    full_refresh: bool = False,
) -> Outcome:
    """Run ``build_models`` and report each model's row count and check results. Nothing is rolled back on failure."""
    models = build_models(warehouse, raw_tables, full_refresh)
    suite_outcome = run_suite(warehouse, models)
    row_counts_df = (
        union_by_name(
            df.selectExpr(f"'{name}' AS model") for name, df in models.items()
        )
        .groupBy("model")
        .count()
    )
    report_df = (
        suite_outcome.report.groupBy("model")
        .agg(
            *named_columns(
                checks_run="int(count(*))", checks_failed="int(count_if(NOT passed))"
            )
        )
        .join(row_counts_df, "model", "left")
        .selectExpr(
            "model",
            f"{_MATERIALIZATION} AS materialization",
            "coalesce(count, 0) AS row_count",
            "checks_run",
            "checks_failed",
        )
    )
    return Outcome(report_df, suite_outcome.problems)


def transform_warehouse(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and check the eight models, report on each, and record the run as failed if any check fails."""
    warehouse = Warehouse(spark, warehouse_dir)
    outcome = run_transform(warehouse, read_raw_tables(spark, tables_dir))
    return record_run(warehouse, "transform_warehouse", outcome).report
