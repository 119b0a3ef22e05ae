"""Compare the range-bucketed operators with brute-force results on timelines skewed by one hot key."""

import random
from datetime import timedelta

import numpy as np
import pytest

from caselake.operators.quantiles import exact_quantiles
from caselake.operators.timeline import (
    RunningAggregateSpec,
    as_of_join,
    with_previous_row,
    with_running_aggregates,
)
from caselake.reports.staffing import hourly_concurrency
from caselake.sources.literals import create_literal_df
from tests.builders import day
from tests.compare import assert_rows

SKEWED_KEYS = ["hot"] * 40 + [f"k{i}" for i in range(60)]


@pytest.mark.parametrize(
    "slice_by",
    ["at", "at DIV 7", "0"],
    ids=["thin slices", "some crowded", "one slice"],
)
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates(spark, inclusive, slice_by):
    rng = random.Random(1)
    events = [
        (rng.choice(SKEWED_KEYS), rng.randrange(-40, 40), rng.choice([None, -3, 1, 8]))
        for _ in range(400)
    ]
    spec = RunningAggregateSpec(
        ["key"],
        "at",
        slice_by,
        sums={"total": "n"},
        maxima={"most": "n * at"},
        inclusive=inclusive,
    )

    def compute_expected_row(key, at, n):
        window_events = [
            event
            for event in events
            if event[0] == key and event[1] < at + inclusive and event[2] is not None
        ]
        return (
            key,
            at,
            n,
            sum(n for *_, n in window_events) if window_events else None,
            max((n * at for _, at, n in window_events), default=None),
        )

    result_df = with_running_aggregates(
        create_literal_df(spark, events, "key string, at bigint, n int"), spec
    )
    assert_rows(result_df, [compute_expected_row(*event) for event in events])


def test_as_of_join(spark, no_broadcast):
    rng = random.Random(2)
    timestamps = [None, *(day(1) + timedelta(minutes=25 * step) for step in range(30))]
    events = [
        (row_id, rng.choice([*SKEWED_KEYS, None]), rng.choice(timestamps))
        for row_id in range(300)
    ]
    history = [
        (rng.choice([*SKEWED_KEYS, None]), rng.choice(timestamps), rng.choice("abc"))
        for _ in range(150)
    ]

    def find_as_of_match(key, at):
        candidates = [
            (since, value)
            for history_key, since, value in history
            if key and key == history_key and at and since and since <= at
        ]
        return max(candidates, default=(None, None))

    result_df = as_of_join(
        create_literal_df(spark, events, "n int, key string, at timestamp_ntz"),
        create_literal_df(
            spark, history, "key string, since timestamp_ntz, value string"
        ),
        "key",
        time="at",
        since="since",
    )
    assert_rows(
        result_df,
        [(row_id, key, at, *find_as_of_match(key, at)) for row_id, key, at in events],
    )


def test_previous_row_is_found_across_buckets(spark):
    rng = random.Random(3)
    events = {(rng.choice(SKEWED_KEYS), rng.randrange(200)) for _ in range(300)}
    result_df = with_previous_row(
        create_literal_df(spark, events, "key string, at int"),
        ["key"],
        ["at"],
        "at DIV 10",
    )
    expected = [
        (key, at, max((t for k, t in events if k == key and t < at), default=None))
        for key, at in events
    ]
    assert_rows(result_df.select("key", "at", "previous.at"), expected)


def test_exact_quantiles(spark):
    rng = random.Random(4)
    groups = {
        None: [
            rng.lognormvariate(0, 3) * rng.choice([-1, 0, 1, 1]) for _ in range(500)
        ],
        "close": [1000 + rng.randrange(9) / 8 for _ in range(100)],
        "single": [7.0],
    }
    probabilities = {"least": 0.0, "median": 0.5, "tail": 0.99, "most": 1.0}
    df = create_literal_df(
        spark,
        [(key, x) for key, values in groups.items() for x in [*values, None]],
        "key string, x double",
    )
    expected = [
        (
            key,
            len(values),
            float(np.mean(values)),
            *np.quantile(values, list(probabilities.values())).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_rows(exact_quantiles(df, ["key"], "x", probabilities), expected)


def test_concurrency_across_hour_and_year_boundaries(spark):
    rng = random.Random(5)
    quarter_hour = timedelta(minutes=15)
    intervals = [
        (start, start + rng.choice([-1, 0, 1, 2, 4, 19]))
        for start in rng.choices(range(-80, 80), k=30)
    ]
    intervals += [(-3, 0), (-30, 30), (200, 204), (204, 220)]
    expected = []
    for hour in range(-25, 60):
        active_counts = [
            sum(start <= step < end for start, end in intervals)
            for step in range(4 * hour, 4 * hour + 4)
        ]
        if any(active_counts):
            expected.append(
                (
                    day(1) + 4 * hour * quarter_hour,
                    max(active_counts),
                    sum(active_counts) * quarter_hour.total_seconds(),
                )
            )
    calls_df = create_literal_df(
        spark,
        [
            (day(1) + start * quarter_hour, day(1) + end * quarter_hour)
            for start, end in intervals
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert_rows(hourly_concurrency(calls_df, "a", "b"), expected)
