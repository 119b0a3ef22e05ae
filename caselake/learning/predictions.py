"""Predicting the outcome and the duration of complaints with Spark ML.

Features are hashed, so there is no vocabulary to collect and null or unseen values need no special handling.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from caselake.defaults import PERIOD_START
from caselake.feeds import CALL_LOGS, SOCIAL_MEDIA, STATUSES, WEBFORMS
from caselake.functions.expressions import literal, named_columns, is_in
from caselake.models.dimensions import read_agents
from caselake.models.fact import (
    DURATION_SECONDS,
    HAS_RESOLUTION_TIME,
    IS_OPEN,
    read_current_complaints,
)
from caselake.operators.skew import lookup_join
from caselake.storage.scratch import materialize, materialized, scratch_folder

HASHED_FEATURES = 2**13
_FIT_PARAMS = {"weightCol": "weight", "regParam": 1e-3, "maxIter": 40, "tol": 1e-5}
_AGENT_FEATURES = ("log_experience", "experience_unknown")


def _quantize_log(log_expr: str) -> str:
    """Round a log value to the nearest 1/8, well below the noise level, so that more examples are identical."""
    return f"rint(8 * {log_expr}) / 8"


def with_agent_features(complaints: DataFrame, agents: DataFrame) -> DataFrame:
    """Add the agent's experience on a log scale, since the first years matter most."""
    experience = agents.selectExpr(
        "agent_id", "ln(1 + greatest(double(experience_type), 0)) AS log_experience"
    )
    enriched = lookup_join(
        complaints, experience.filter("experience_type IS NOT NULL"), ["agent_id"]
    )
    return enriched.selectExpr(
        "*", "double(log_experience IS NULL) AS experience_unknown"
    ).fillna(0, ["log_experience"])


def fit_and_save(
    training: DataFrame,
    features: Sequence[str],
    estimator: Estimator,
    model_dir: str | None,
) -> str:
    """Fit a pipeline of feature hashing and the estimator to ``label``, save it to a new directory and return the path.

    Examples with identical features and label are first aggregated into one weighted example. That is the only
    pass over the full training set, regardless of how many iterations the estimator needs.
    """
    path = model_dir or scratch_folder(training.sparkSession, "model").url
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    with materialized(
        training.groupBy(*features, "label").agg(*named_columns(weight="count(*)"))
    ) as weighted:
        Pipeline(stages=[hasher, estimator]).fit(weighted).save(path)
    return path


def predict_unresolved_calls(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    since: datetime = PERIOD_START,
) -> DataFrame:
    """Predict the risk that each call on or after ``since`` stays unresolved, to prioritize follow-ups.

    A logistic regression on category, call duration and agent experience is trained on earlier calls,
    saved, and reloaded for scoring. If there are no earlier calls, the risk defaults to 0.5.
    """
    calls = read_current_complaints(spark, tables_dir, [CALL_LOGS]).filter(
        f"complaint_date IS NOT NULL AND {is_in('resolution_status', STATUSES)}"
    )
    examples = materialize(
        with_agent_features(calls, read_agents(spark, tables_dir)).selectExpr(
            "complaint_id",
            f"complaint_date < {literal(since)} AS is_history",
            f"{IS_OPEN} AS unresolved",
            "complaint_category",
            f"{_quantize_log(f'ln(1 + greatest({DURATION_SECONDS}, 0))')} AS log_length",
            "double((resolution_date > complaint_date) IS NOT TRUE) AS length_unknown",
            *_AGENT_FEATURES,
        )
    )
    training = examples.filter("is_history").selectExpr(
        "*", "double(unresolved) AS label"
    )
    to_score = examples.filter("NOT is_history")
    if training.isEmpty():
        return to_score.selectExpr("complaint_id", "unresolved", "0.5D AS risk")
    features = ("complaint_category", "log_length", "length_unknown", *_AGENT_FEATURES)
    model_path = fit_and_save(
        training,
        features,
        LogisticRegression(family="binomial", **_FIT_PARAMS),
        model_dir,
    )
    scored = PipelineModel.load(model_path).transform(to_score)
    return scored.select(
        "complaint_id", "unresolved", vector_to_array("probability")[1].alias("risk")
    )


def predict_resolution_time(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    since: datetime = PERIOD_START,
) -> DataFrame:
    """Predict the resolution time in hours for each web-form or social complaint on or after ``since``.

    A regression of log duration on channel, category and agent experience is trained on previously resolved
    complaints, saved, and reloaded for scoring. The log scale makes each prediction a typical duration that
    a few very slow cases do not inflate. If there is no training data, the prediction defaults to 24 hours.
    """
    resolved = read_current_complaints(
        spark, tables_dir, [WEBFORMS, SOCIAL_MEDIA]
    ).filter(HAS_RESOLUTION_TIME)
    examples = materialize(
        with_agent_features(resolved, read_agents(spark, tables_dir)).selectExpr(
            "channel",
            "complaint_id",
            f"resolution_date < {literal(since)} AS is_history",
            f"complaint_date >= {literal(since)} AS is_new",
            f"{DURATION_SECONDS} / 3600 AS actual_hours",
            "complaint_category",
            "concat(channel, ' ', complaint_category) AS channel_category",
            *_AGENT_FEATURES,
        )
    )
    training = examples.filter("is_history").selectExpr(
        "*", f"{_quantize_log('log1p(actual_hours)')} AS label"
    )
    to_score = examples.filter("is_new")
    output_columns = ("channel", "complaint_id", "actual_hours")
    if training.isEmpty():
        return to_score.selectExpr(*output_columns, "24D AS predicted_hours")
    features = ("channel", "complaint_category", "channel_category", *_AGENT_FEATURES)
    model_path = fit_and_save(
        training, features, LinearRegression(**_FIT_PARAMS), model_dir
    )
    scored = PipelineModel.load(model_path).transform(to_score)
    return scored.selectExpr(
        *output_columns, "greatest(expm1(prediction), 0) AS predicted_hours"
    )
