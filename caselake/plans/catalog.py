"""Publish the models under stable names for every session that shares the catalog.

Each name is a catalog view over the files of one table version. Repointing a view is an atomic catalog update, so
readers see either the previous version or the new one, never a partial build or a superseded file.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from caselake.feeds import FEEDS
from caselake.functions.expressions import literal, quoted
from caselake.models.staging import (
    key_not_null_condition,
    get_staging_columns,
    view_name,
)
from caselake.quality.profiles import profile_columns
from caselake.session import parallel_map
from caselake.sources.literals import create_literal_df
from caselake.storage.warehouse import Warehouse

STAGING, ANALYTICS = "staging", "analytics"
MARTS = ("dim_customers", "dim_agents", "fact_complaints")

_CATALOG_SCHEMA = "position int, schema_name string, model string, column_name string, column_no int, data_type string"


def publish_catalog(
    warehouse: Warehouse,
    staging_schema: str = STAGING,
    analytics_schema: str = ANALYTICS,
) -> None:
    """Make ``staging.stg_*`` and the marts in ``analytics`` show the warehouse as it is now."""
    staging_queries = {
        view_name(feed): (
            f"SELECT {', '.join(get_staging_columns(feed))} FROM ({warehouse.raw(feed).as_sql()}) WHERE {key_not_null_condition(feed)}"
        )
        for feed in FEEDS
    }
    _publish_schema(warehouse, staging_schema, staging_queries)
    _publish_schema(
        warehouse,
        analytics_schema,
        {name: warehouse.mart(name).as_sql() for name in MARTS},
    )


def describe_catalog(
    spark: SparkSession,
    staging_schema: str = STAGING,
    analytics_schema: str = ANALYTICS,
) -> DataFrame:
    """Return each published column's position, type and exact counts, reading the models by name in a new session."""
    session = spark.newSession()
    qualified_names = [
        (schema, row.tableName)
        for schema in (staging_schema, analytics_schema)
        for row in _list_tables(session, schema)
    ]
    models = dict(
        zip(
            qualified_names,
            parallel_map(
                session,
                lambda name: session.table(".".join(map(quoted, name))),
                qualified_names,
            ),
        )
    )
    columns = [
        (*name, column, ordinal, dtype)
        for name, df in models.items()
        for ordinal, (column, dtype) in enumerate(df.dtypes, 1)
    ]
    columns_df = create_literal_df(
        session,
        [(position, *column) for position, column in enumerate(columns)],
        _CATALOG_SCHEMA,
    )
    return profile_columns(columns_df, list(models.values())).drop("position")


def _list_tables(spark: SparkSession, schema: str) -> list:
    return [
        table
        for table in spark.sql(f"SHOW TABLES IN {quoted(schema)}").collect()
        if not table.isTemporary
    ]


def _publish_schema(
    warehouse: Warehouse, schema: str, queries: Mapping[str, str]
) -> None:
    spark = warehouse.spark
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {literal(f'{warehouse.root}/catalog/{schema}')}"
    )
    existing_names = {table.tableName for table in _list_tables(spark, schema)}

    def publish_view(name: str) -> None:
        spark.sql(
            f"{'ALTER' if name in existing_names else 'CREATE'} VIEW {quoted(schema)}.{name} AS {queries[name]}"
        )

    parallel_map(spark, publish_view, queries)
