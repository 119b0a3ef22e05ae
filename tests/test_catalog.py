"""Tests for the data catalog of published columns."""

from caselake.plans.catalog import describe_catalog
from caselake.sources.literals import create_literal_df
from caselake.storage.table import Table
from tests.builders import day, physical_plan
from tests.compare import assert_rows


def test_column_stats_are_exact_without_casting_to_string(spark, folder):
    records = [
        ("a", day(1), 1),
        ("A", day(1).replace(microsecond=1), 1),
        ("", day(1), None),
        (None, None, None),
    ] * 2
    df = create_literal_df(spark, records, "word string, seen timestamp_ntz, n int")
    table_sql = Table(folder / "rows").replace(df).as_sql()
    for schema, query in (
        ("filled", table_sql),
        ("unfilled", f"{table_sql} WHERE false"),
    ):
        spark.sql(f"CREATE SCHEMA {schema} LOCATION '{(folder / schema).url}'")
        spark.sql(f"CREATE VIEW {schema}.model AS {query}")
    catalog_df = describe_catalog(spark, "filled", "unfilled")
    assert "cast(seen" not in physical_plan(catalog_df)
    expected = [
        ("filled", "model", "word", 1, "string", 8, 2, 3),
        ("filled", "model", "seen", 2, "timestamp_ntz", 8, 2, 2),
        ("filled", "model", "n", 3, "int", 8, 4, 1),
    ]
    assert_rows(
        catalog_df,
        [*expected, *(("unfilled", *column[1:5], 0, 0, 0) for column in expected)],
    )
