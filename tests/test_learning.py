"""Test fitted models against closed-form solutions and against simple baselines on held-out days."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr

from caselake.defaults import PERIOD_START
from caselake.feeds import STATUSES
from caselake.learning.agent_effects import (
    AGENT_PENALTY,
    agent_adjusted_call_time,
    agent_effects,
)
from caselake.learning.forecast import forecast_daily_volume, forecast_series
from caselake.learning.predictions import (
    predict_resolution_time,
    predict_unresolved_calls,
)
from caselake.learning.segments import (
    FEATURE_EXPRESSIONS,
    customer_segments,
    fit_centroids,
)
from caselake.models.fact import DURATION_SECONDS, read_current_complaints
from caselake.sources.literals import create_literal_df
from tests.compare import assert_rows


def current(spark, tables) -> pd.DataFrame:
    return (
        read_current_complaints(spark, tables)
        .selectExpr("*", f"{DURATION_SECONDS} AS seconds")
        .toArrow()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def complaints(spark, medium_tables):
    return current(spark, medium_tables)


def solve_ridge_effects(calls: pd.DataFrame) -> pd.Series:
    """Compute agent effects by solving the ridge normal equations for the full design matrix."""
    agent_dummies = pd.get_dummies(calls.agent_id)
    design_matrix = np.hstack([agent_dummies, pd.get_dummies(calls.category)]).astype(
        float
    )
    penalty = AGENT_PENALTY * (
        np.arange(design_matrix.shape[1]) < agent_dummies.shape[1]
    )
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + np.diag(penalty), design_matrix.T @ calls.y
    )
    return pd.Series(effects[: agent_dummies.shape[1]], agent_dummies.columns)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_time_factors_match_ridge_solution(spark, request, tables):
    tables = request.getfixturevalue(tables)
    calls = (
        current(spark, tables)
        .query("channel == 'call' and seconds > 0")
        .dropna(subset=["agent_id", "complaint_category"])
    )
    effects = solve_ridge_effects(
        calls.assign(category=calls.complaint_category, y=np.log(calls.seconds))
    )
    call_counts = calls.agent_id.value_counts()
    expected = [
        (agent, int(call_counts[agent]), float(np.exp(effect)))
        for agent, effect in effects.items()
    ]
    assert_rows(agent_adjusted_call_time(spark, tables), expected)


def test_high_cardinality_solver_matches_ridge_solution(spark):
    rng = np.random.default_rng(1)
    calls = [
        (f"a{rng.integers(9)}", f"c{rng.integers(3)}", float(rng.normal(6)))
        for _ in range(200)
    ]
    calls += [("specialist", "rare", 9.0)] * 500
    result_df = agent_effects(
        create_literal_df(spark, calls, "agent_id string, category string, y double"),
        direct_up_to=0,
    )
    assert_rows(
        result_df.drop("calls"),
        solve_ridge_effects(
            pd.DataFrame(calls, columns=["agent_id", "category", "y"])
        ).items(),
    )


def test_call_risk_model_beats_category_rate_baseline(
    spark, medium_tables, complaints, tmp_path
):
    calls = complaints[
        (complaints.channel == "call") & complaints.resolution_status.isin(STATUSES)
    ]
    calls = calls.assign(label=calls.resolution_status != "Resolved")
    train = calls[calls.complaint_date < PERIOD_START]
    holdout = calls[calls.complaint_date >= PERIOD_START]
    predictions = predict_unresolved_calls(
        spark, medium_tables, f"{tmp_path}/model"
    ).toPandas()
    assert len(predictions) == len(holdout)
    holdout = holdout.merge(predictions, on="complaint_id")
    base_rates = holdout.complaint_category.map(
        train.groupby("complaint_category").label.mean()
    ).fillna(train.label.mean())
    assert holdout.unresolved.equals(holdout.label)
    assert ((holdout.risk - holdout.label) ** 2).mean() < (
        (base_rates - holdout.label) ** 2
    ).mean()
    assert len(PipelineModel.load(f"{tmp_path}/model").stages) == 2


def test_resolution_time_model_beats_category_median_baseline(
    spark, medium_tables, complaints
):
    resolved = complaints.query(
        "channel != 'call' and resolution_status == 'Resolved' and seconds >= 0"
    )
    train, holdout = (
        resolved[resolved.resolution_date < PERIOD_START],
        resolved[resolved.complaint_date >= PERIOD_START],
    )
    predictions = predict_resolution_time(spark, medium_tables).toPandas()
    assert len(predictions) == len(holdout)
    medians = (
        train.groupby(["channel", "complaint_category"])
        .seconds.median()
        .rename("usual")
        .reset_index()
    )
    holdout = (
        holdout.merge(predictions)
        .merge(medians, how="left")
        .fillna({"usual": train.seconds.median()})
    )

    def mean_abs_log_error(hours: pd.Series) -> float:
        return (np.log1p(hours) - np.log1p(holdout.seconds / 3600)).abs().mean()

    assert mean_abs_log_error(holdout.actual_hours) < 1e-12
    assert mean_abs_log_error(holdout.predicted_hours) < mean_abs_log_error(
        holdout.usual / 3600
    )


def test_predictions_are_in_range_for_edge_cases(spark, odd_tables):
    risks = predict_unresolved_calls(spark, odd_tables).toPandas().risk
    hours = predict_resolution_time(spark, odd_tables).toPandas().predicted_hours
    forecasts = forecast_daily_volume(spark, odd_tables).toPandas().forecast
    for values, upper_bound in ((risks, 1), (hours, 1e6), (forecasts, 1e3)):
        assert len(values) and values.between(0, upper_bound).all()


def test_forecast_beats_four_week_mean_baseline(spark, medium_tables, complaints):
    series_keys = ["channel", "complaint_category"]
    valid = complaints.dropna(subset=["complaint_category", "complaint_date"])
    day_offsets = (valid.complaint_date - PERIOD_START).dt.days
    result = forecast_daily_volume(spark, medium_tables).toPandas()
    assert len(result) == 14 * valid[day_offsets < 0].groupby(series_keys).ngroups
    assert result.actual.sum() == len(
        valid[day_offsets.between(0, 13)].merge(result[series_keys].drop_duplicates())
    )
    means = (
        (valid[day_offsets.between(-28, -1)].groupby(series_keys).size() / 28)
        .rename("usual")
        .reset_index()
    )
    result = result.merge(means, how="left").fillna({"usual": 0})
    assert (result.forecast - result.actual).abs().sum() < (
        result.usual - result.actual
    ).abs().sum()


def test_forecast_ignores_outliers_and_future_data(spark):
    count_expr = "CASE WHEN id = -9 OR id >= 0 THEN 5000 WHEN weekday(day) >= 5 THEN 70 ELSE 140 END AS count"
    daily_df = spark.range(-28, 14).selectExpr(
        "'call' AS channel",
        "'Outage' AS complaint_category",
        "DATE '2026-01-01' + int(id) AS day",
        count_expr,
    )
    forecasts_df = forecast_series(daily_df, PERIOD_START.date()).selectExpr(
        "weekday(forecast_day) >= 5", "forecast"
    )
    assert_rows(forecasts_df.distinct(), [(True, 70.0), (False, 140.0)])


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_segments_converge_with_cost_comparable_to_spark_ml_kmeans(
    spark, request, tables, warehouse
):
    segments_df = customer_segments(
        spark, request.getfixturevalue(tables), warehouse.root.url
    )
    rows = np.array(
        segments_df.selectExpr(*FEATURE_EXPRESSIONS.values(), "segment").collect()
    )
    points = rows[:, :-1]
    labels = rows[:, -1].astype(int)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert np.allclose(
        np.array(sorted(warehouse.mart("segment_means").read().collect()))[:, 1:],
        centroids,
        atol=1e-3,
    )
    features_df = segments_df.select(
        array_to_vector(
            expr(f"array({', '.join(FEATURE_EXPRESSIONS.values())})")
        ).alias("features")
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 1.02 * KMeans(k=5, seed=1).fit(features_df).summary.trainingCost
    )


def test_points_in_same_grid_cell_can_form_separate_segments(spark):
    schema = "calls long, webforms long, social_posts long, open_share double"
    profiles_df = create_literal_df(
        spark,
        [(0, 0, 0, share) for share in (0.0, 0.0, 0.0, 0.1, 0.1, 0.9, 1.0)],
        schema,
    )
    assert sorted(fit_centroids(profiles_df, count=2)[:, -1]) == pytest.approx(
        [0.04, 0.95]
    )
    assert sorted(fit_centroids(profiles_df, count=5)[:, -1]) == pytest.approx(
        [0.0, 0.1, 0.9, 1.0]
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        fit_centroids(profiles_df, count=5, max_iterations=1)
