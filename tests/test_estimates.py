"""Tests that compare sketch estimates and samples against exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from caselake.models.fact import (
    DURATION_SECONDS,
    HAS_RESOLUTION_TIME,
    read_complaints,
    read_current_complaints,
)
from caselake.quality.profiles import find_frequent_customers, heavy_hitter_customers
from caselake.reports.agents import call_review_sample
from caselake.reports.resolution import PERCENTILES, approx_resolution_quantiles
from caselake.reports.volume import approx_distinct_complainers
from caselake.session import session_settings
from tests.compare import assert_rows


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_complainers_are_within_three_percent(spark, tables):
    customers_by_group = defaultdict(set)
    complaints_df = read_complaints(spark, tables).select(
        "customer_id", "complaint_date", "channel"
    )
    for customer_id, complaint_date, channel in complaints_df.dropna().collect():
        customers_by_group[complaint_date.date(), channel].add(customer_id)
        customers_by_group[complaint_date.date(), "all"].add(customer_id)
    estimates = approx_distinct_complainers(spark, tables).collect()
    assert sorted(row[:2] for row in estimates) == sorted(customers_by_group)
    for report_date, channel, *window_estimates in estimates:
        for window_days, estimate in zip((1, 7), window_estimates):
            exact_count = len(
                set().union(
                    *(
                        customers_by_group[report_date - timedelta(lag), channel]
                        for lag in range(window_days)
                    )
                )
            )
            assert estimate == pytest.approx(exact_count, rel=0.03)


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    durations = defaultdict(list)
    resolved_df = read_current_complaints(spark, tables).filter(HAS_RESOLUTION_TIME)
    for channel, complaint_date, seconds in resolved_df.selectExpr(
        "channel", "complaint_date", DURATION_SECONDS
    ).collect():
        durations[
            channel, complaint_date.date() - timedelta(complaint_date.weekday())
        ].append(seconds)
    estimates = approx_resolution_quantiles(spark, tables).collect()
    assert {row[:2]: row.resolved for row in estimates} == {
        group: len(values) for group, values in durations.items()
    }
    for row in estimates:
        values = np.array(durations[row[:2]])
        for name, quantile in PERCENTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.005) * len(values) - 1


def assert_heavy_hitters(actual_rows, complaints_df):
    exact_counts = Counter(
        {
            row[:2]: row[2]
            for row in complaints_df.dropna(subset="customer_id")
            .groupBy("channel", "customer_id")
            .count()
            .collect()
        }
    )
    totals = Counter()
    for (channel, _), count in exact_counts.items():
        totals[channel] += count
    assert {
        key for key, count in exact_counts.items() if count >= 0.001 * totals[key[0]]
    } <= {row[:2] for row in actual_rows}
    for channel, customer_id, estimate, channel_rows in actual_rows:
        assert channel_rows == totals[channel]
        assert (
            abs(estimate - exact_counts[channel, customer_id])
            <= 0.0005 * channel_rows
            <= exact_counts[channel, customer_id]
        )


def test_heavy_hitters(spark, tables):
    assert_heavy_hitters(
        heavy_hitter_customers(spark, tables).collect(), read_complaints(spark, tables)
    )


def test_heavy_hitters_when_sketch_capacity_is_exceeded(spark):
    customer_id_expr = "CASE WHEN id % 1000 < 300 THEN id % 1000 WHEN id % 2500 = 999 THEN -1 ELSE id END"
    complaints_df = spark.range(0, 200_000, 1, 3).selectExpr(
        "'call' AS channel", f"string({customer_id_expr}) AS customer_id"
    )
    assert_heavy_hitters(
        find_frequent_customers(complaints_df).collect(), complaints_df
    )


def test_call_sample_is_complete_uniform_and_deterministic(spark, tables):
    calls_by_agent = defaultdict(list)
    assigned_df = read_current_complaints(spark, tables).filter(
        "channel = 'call' AND agent_id IS NOT NULL"
    )
    for row in assigned_df.orderBy("complaint_id").collect():
        calls_by_agent[row.agent_id].append(row.complaint_id)
    sample = call_review_sample(spark, tables).collect()
    assert len({row.complaint_id for row in sample}) == len(sample)
    assert Counter(row.agent_id for row in sample) == {
        agent: min(len(ids), 5) for agent, ids in calls_by_agent.items()
    }
    assert all(row.agent_calls == len(calls_by_agent[row.agent_id]) for row in sample)
    positions = [
        (calls_by_agent[row.agent_id].index(row.complaint_id) + 0.5) / row.agent_calls
        for row in sample
    ]
    assert abs(np.mean(positions) - 0.5) <= 1.5 / math.sqrt(len(sample))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(call_review_sample(spark, tables), sample)
