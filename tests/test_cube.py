import random
import re

import pytest

from caselake.functions.expressions import named_columns
from caselake.operators.cube import cube_with_distinct
from caselake.sources.literals import create_literal_df
from tests.builders import physical_plan
from tests.compare import assert_rows


def test_matches_builtin_spark_cube(spark):
    rng = random.Random(1)
    records = [
        (*rng.choices([None, "", "x"], k=4), rng.choice([None, *range(20)]))
        for _ in range(300)
    ]
    df = create_literal_df(
        spark, records, "a string, b string, c string, d string, who int"
    )
    expected_df = df.cube(*"abcd").agg(
        *named_columns(id="grouping_id()", n="count(*)", people="count(DISTINCT who)")
    )
    assert_rows(cube_with_distinct(df, list("abcd"), "who"), expected_df.collect())


def test_sort_partition_count_scales_linearly_with_row_count(spark):
    def count_sort_partitions(num_rows: int) -> int:
        df = spark.range(num_rows).selectExpr("id % 3 AS a", "id % 5 AS b", "id AS who")
        plan = physical_plan(cube_with_distinct(df, ["a", "b"], "who"))
        (num_partitions,) = re.findall(
            r"hashpartitioning\(who#\w+, (\d+)\), REPARTITION_BY_NUM", plan
        )
        return int(num_partitions)

    assert count_sort_partitions(10**10) == pytest.approx(
        10 * count_sort_partitions(10**9), rel=0.01
    )
