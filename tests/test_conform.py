from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from caselake.operators import conform
from caselake.sources.literals import create_literal_df
from tests.builders import day
from tests.compare import assert_rows


def test_normalize_headers_lowercases_and_removes_given_characters(spark):
    df = (
        spark.range(1)
        .selectExpr("1", "2", "3")
        .toDF("Call ID", "Unnamed: 0", "COMPLAINT_category")
    )
    assert conform.normalize_headers(df, " :").columns == [
        "callid",
        "unnamed0",
        "complaint_category",
    ]
    with pytest.raises(ValueError, match="callid"):
        conform.normalize_headers(df.toDF("Call ID", "callid", "other"))


@pytest.mark.parametrize("field", ["Customer: ID", "Straße No", ""])
def test_header_rule_matches_in_python_and_sql(spark, field):
    rule = conform.HeaderRule(" :", {"customerid": "customer_id"})
    assert_rows(
        create_literal_df(spark, [(field,)], "field string").selectExpr(
            rule.sql("field")
        ),
        [(rule(field),)],
    )


def test_drop_required_column_raises_when_missing(spark):
    assert conform.drop_required_column(spark.range(1), "id").columns == []
    with pytest.raises(ValueError, match="column1"):
        conform.drop_required_column(spark.range(1), "column1")


def test_conform_schema_reorders_fills_and_casts(spark):
    df = create_literal_df(spark, [("x", "12")], "extra string, n string")
    assert_rows(
        conform.conform_schema(df, {"n": "int", "absent": "date"}), [(12, None)]
    )
    assert_rows(conform.conform_schema(df, {"n": "int"}, keep_extra=True), [(12, "x")])
    with pytest.raises(PySparkException):
        conform.conform_schema(df, {"extra": "int"}).collect()


def test_parse_time_columns_nulls_flags_or_raises_on_invalid_values(spark):
    column_types = {"at": "timestamp_ntz", "on": "date"}
    df = create_literal_df(
        spark,
        [
            ("2025-11-20 01:02:03.456789", "11/20/2025 23:00:00"),
            ("", None),
            (None, "junk"),
        ],
        "at string, on string",
    )
    parsed = (datetime(2025, 11, 20, 1, 2, 3, 456000), date(2025, 11, 20))
    assert_rows(
        conform.parse_time_columns(df, column_types, "null"),
        [parsed, (None, None), (None, None)],
    )
    flagged = [(*parsed, None), (None, None, None), (None, None, "unreadable on")]
    assert_rows(conform.parse_time_columns(df, column_types, "flag"), flagged)
    with pytest.raises(PySparkException, match="unreadable on: junk"):
        conform.parse_time_columns(df, column_types).collect()


def test_load_timestamp_overwrites_source_column(spark):
    df = create_literal_df(spark, [("theirs", 1)], "load_timestamp string, n int")
    assert_rows(conform.with_load_timestamp(df, day(2)), [(1, day(2))])


def test_bind_by_name_ignores_order_and_underscores(spark):
    df = create_literal_df(
        spark,
        [("a", "1", None), ("b", None, "2")],
        "agentid string, callid string, call_id string",
    )
    select_exprs = conform.bind_by_name(
        dict(df.dtypes), {"call_id": "string", "agent_id": "string", "absent": "int"}
    )
    assert_rows(df.selectExpr(*select_exprs), [("1", "a", None), ("2", "b", None)])


def test_bind_by_position_nulls_failed_casts_and_missing_columns(spark):
    df = create_literal_df(
        spark,
        [("007", "senior", day(1)), ("8", "3", day(1))],
        "`No.` string, Years string, load_timestamp timestamp_ntz",
    )
    column_types = {
        "id": "string",
        "experience": "int",
        "state": "string",
        "load_timestamp": "timestamp_ntz",
    }
    result_df = df.selectExpr(*conform.bind_by_position(dict(df.dtypes), column_types))
    assert_rows(result_df, [("007", None, None, day(1)), ("8", 3, None, day(1))])
