import pytest

from caselake.control.readiness import freshness_check, source_readiness
from caselake.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from caselake.quality.profiles import raw_column_profile
from caselake.quality.suites import STANDARD_CHECKS, STRICT_CHECKS, quality_suite
from caselake.quality.violations import fact_publish_with_quarantine
from caselake.sources.literals import create_literal_df
from tests.compare import assert_rows


@pytest.fixture
def models(spark):
    return {
        "child": create_literal_df(
            spark,
            [(key,) for key in (None, None, "a", "a", "A", "", "", "")],
            "key string",
        ),
        "parent": create_literal_df(
            spark, [("a",), ("a",), ("unused",), (None,)], "key string"
        ),
    }


def test_reported_counts_match_violations_per_check(models):
    expected = {
        NotNull("child", "key"): [(None,), (None,)],
        Unique("child", "key"): [("a", 2), ("", 3)],
        AcceptedValues("child", "key", ("a",)): [("A", 1), ("", 3)],
        Relationship("child", "key", parent="parent"): [("A",), ("",), ("",), ("",)],
        AcceptedValues("parent", "key", ("a", "unused")): [],
    }
    for check, violations in expected.items():
        assert_rows(check.violations(models), violations)
    result = run_checks(models, list(expected))
    assert len(result.problems) == 4
    assert_rows(
        result.report,
        [
            (check.model, "key", check.name, len(rows), not rows)
            for check, rows in expected.items()
        ],
    )


def test_suites_have_no_duplicate_checks():
    assert (
        (len(set(STANDARD_CHECKS)), len(set(STRICT_CHECKS)))
        == (len(STANDARD_CHECKS), len(STRICT_CHECKS))
        == (18, 30)
    )


def test_run_status_is_recorded_in_audit_metadata(
    spark, odd_tables, empty_tables, warehouse
):
    for job, tables, status in (
        (quality_suite, odd_tables, "failed"),
        (quality_suite, empty_tables, "success"),
        (source_readiness, empty_tables, "failed"),
        (source_readiness, odd_tables, "success"),
    ):
        assert job(spark, tables, warehouse.root.url).count() > 0
        assert warehouse.audit(job.__name__).notes["status"] == status


def test_reports_include_empty_tables(spark, empty_tables):
    profile_df = raw_column_profile(spark, empty_tables).drop(
        "table_name", "column_name"
    )
    assert_rows(profile_df, [(0, 0, 0, 0, None, None, 0)] * 29)
    assert_rows(
        freshness_check(spark, empty_tables).drop("table_name"), [(0, False, None)] * 5
    )


def test_publish_with_quarantine_is_idempotent(spark, odd_tables, warehouse):
    first_run_rows = fact_publish_with_quarantine(
        spark, odd_tables, warehouse.root.url
    ).collect()
    assert_rows(
        fact_publish_with_quarantine(spark, odd_tables, warehouse.root.url),
        first_run_rows,
    )
    assert warehouse.fact.read().filter("customer_id IS NULL").count() == 0
    assert (
        warehouse.audit("complaint_quarantine")
        .read()
        .filter("outcome = 'null_customer'")
        .count()
        > 0
    )
