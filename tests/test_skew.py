import pytest

from caselake.operators.skew import build_hot_key_filters, lookup_join
from caselake.session import session_settings
from tests.compare import assert_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share one key and a sixth have a null key."""
    return spark.range(0, 6_000, 1, 8).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 6_000, 2).selectExpr("id AS key", "-id AS detail")


def test_hot_key_filters_match_only_skewed_keys(rows):
    is_hot, is_hot_id = build_hot_key_filters(rows, ["key"], ["id"])
    assert_rows(rows.filter(is_hot).select("key").distinct(), [(0,), (None,)])
    assert is_hot_id is None
    assert build_hot_key_filters(rows.filter("false"), ["key"]) == [None]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(rows, table, no_broadcast, how):
    assert_rows(
        lookup_join(rows, table, ["key"], how), rows.join(table, "key", how).collect()
    )


def test_lookup_join_avoids_partition_skew(spark, rows, table, no_broadcast):
    def get_max_partition_size(joined_df) -> int:
        return max(
            row["count"]
            for row in joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_size(rows.join(table, "key", "left")) >= 2_000
        assert get_max_partition_size(lookup_join(rows, table, ["key"])) < 600
