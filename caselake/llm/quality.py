"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces to one fixed-size
linear system whose terms are summed over partitions. The terms are accumulated per fold, which yields the
cross-validation models without another pass. Isotonic calibration is then fitted to their out-of-fold scores.
All labelled rows are used, with no sampling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from caselake.executors import Batches, prepare_executors
from caselake.functions.expressions import named_columns, quoted
from caselake.llm.arrays import list_array
from caselake.llm.corpus import DOC_ID, tree_sum, apply_text_udf
from caselake.llm.text_statistics import STATISTICS, compute_text_statistics
from caselake.operators.key_filter import keep_bloom_matches
from caselake.storage.scratch import workspace

NUM_FOLDS = 5
EXAMPLES_PER_TASK = 20_000
ROWS_PER_STEP = 2048
# Ridge scores are fitted to 0/1 labels; calibration uses a histogram with equal-width bins over this range.
SCORE_RANGE = (-0.5, 1.5)
SCORE_BINS = 2048
# Weight of the raw ridge score in the final score. Breaks ties where the calibration curve is flat.
TIE_BREAK = 1e-3


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel on standardized statistics."""

    low: np.ndarray
    high: np.ndarray
    frequencies: np.ndarray

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return cosine, sine and intercept features. Statistics are clipped to the range seen in training."""
        angles = (
            np.clip(statistics, self.low, self.high) - self.low
        ) @ self.frequencies
        sinusoids = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            max(angles.shape[1], 1)
        )
        return np.hstack([sinusoids, np.ones((len(sinusoids), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a monotonic calibration curve (``knots``, ``rates``) that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    rates: np.ndarray

    @classmethod
    def accepting_all(cls) -> QualityModel:
        zeros = np.zeros(len(STATISTICS))
        return cls(
            FourierFeatures(zeros, zeros, np.zeros((len(STATISTICS), 0))),
            *np.ones((3, 1)),
        )

    def score(self, statistics: np.ndarray) -> np.ndarray:
        chunks = np.array_split(statistics, len(statistics) // ROWS_PER_STEP + 1)
        raw_scores = np.concatenate(
            [self.features(chunk) @ self.weights for chunk in chunks]
        )
        return (1 - TIE_BREAK) * np.interp(
            raw_scores, self.knots, self.rates
        ) + TIE_BREAK * np.clip(raw_scores, 0, 1)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, the array of text statistics that is the classifier's only input."""

    def compute_statistics(texts: list[bytes]) -> pa.Array:
        return list_array(
            compute_text_statistics(texts).ravel(), [len(STATISTICS)] * len(texts)
        )

    return docs.withColumn(
        "statistics", apply_text_udf(docs, compute_statistics, "array<float>")
    )


def compute_labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for all rows whose id is in ``labels``, plus a few false positives.

    Labels cover a small part of a large corpus, so a Bloom filter skips unlabelled rows without shuffling any text.
    Training ignores the false positives.
    """
    labelled_ids_df = labels.selectExpr(f"{DOC_ID} AS doc_id")
    candidates_df = keep_bloom_matches(
        docs.selectExpr(f"{DOC_ID} AS doc_id", "text"),
        labelled_ids_df,
        ["doc_id"],
        labelled_ids_df.count(),
    )
    return with_statistics(candidates_df).drop("text")


def fit_quality_model(
    statistics_df: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    num_frequencies: int = 192,
    ridge: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts the ``label`` column (0 or 1) of ``labels`` from ``statistics``, joined on ``doc_id``.

    Null ids and null labels are ignored, and multiple labels for one id are averaged. With no training examples,
    the model scores every text 1; with only one class, every score is close to that class's value.

    Args:
        num_frequencies: Number of random frequency vectors; each produces two features.
        ridge: L2 regularization strength.
    """
    valid_labels_df = labels.selectExpr(
        f"{DOC_ID} AS doc_id", f"double({quoted(label)}) AS label"
    ).dropna()
    with workspace(statistics_df.sparkSession) as materialize:
        mean_labels_df = materialize(
            valid_labels_df.groupBy("doc_id").agg(*named_columns(label="avg(label)"))
        )
        joined_df = statistics_df.selectExpr(f"{DOC_ID} AS doc_id", "statistics").join(
            mean_labels_df, "doc_id"
        )
        # Assign folds by hashing the statistics so that duplicate texts cannot leak across folds.
        examples_df = materialize(
            joined_df.selectExpr(
                "statistics",
                "label",
                f"pmod(xxhash64(statistics), {NUM_FOLDS}) AS fold",
            )
        )
        num_examples, low, high, stddev = _summarize_statistics(examples_df)
        if not num_examples:
            return QualityModel.accepting_all()
        # The kernel bandwidth is the typical distance of a standardized example from the mean.
        scale = np.where(stddev > 0, stddev, 1) * math.sqrt(len(STATISTICS))
        directions = np.random.default_rng(seed).standard_normal(
            (len(STATISTICS), num_frequencies)
        )
        features = FourierFeatures(low, high, directions / scale[:, None])
        examples_df = examples_df.coalesce(math.ceil(num_examples / EXAMPLES_PER_TASK))
        fold_terms = _normal_equations(examples_df, features)
        total_terms = fold_terms.sum(0)
        cv_weights = np.array(
            [_solve(total_terms - terms, ridge) for terms in fold_terms]
        )
        return QualityModel(
            features,
            _solve(total_terms, ridge),
            *_calibrate(examples_df, features, cv_weights),
        )


def score_statistics(statistics_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the estimated probability (0 to 1) of label 1 given the row's ``statistics``."""

    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.score(_to_matrix(statistics)))

    prepare_executors(statistics_df.sparkSession)
    return statistics_df.withColumn("score", arrow_udf(score, "double")("statistics"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. Scoring runs map-side, with no shuffle."""
    score = apply_text_udf(
        docs,
        lambda texts: pa.array(model.score(compute_text_statistics(texts))),
        "double",
    )
    return docs.filter(score >= threshold)


def fit_isotonic_regression(
    weights: np.ndarray, scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on per-bin sums in score order. Returns each pool's mean score and label."""
    pools = []
    for pool in np.column_stack([weights, scores, labels])[weights > 0]:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    weights, scores, labels = np.array(pools).T
    return scores / weights, np.clip(labels / weights, 0, 1)


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _summarize_statistics(
    examples_df: DataFrame,
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of examples and each statistic's minimum, maximum and standard deviation."""
    agg_exprs = [
        f"array({', '.join(f'{agg_func}(statistics[{index}])' for index in range(len(STATISTICS)))})"
        for agg_func in ("min", "max", "stddev_pop")
    ]
    num_examples, *summaries = examples_df.selectExpr("count(*)", *agg_exprs).first()
    return num_examples, *np.array(summaries, np.float64)


def _iter_fold_batches(
    batches: Batches, features: FourierFeatures
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield mini-batches of examples as (fold, feature matrix, labels)."""
    for batch in batches:
        statistics = _to_matrix(batch["statistics"])
        labels = batch["label"].to_numpy()
        folds = batch["fold"].to_numpy()
        for fold in range(NUM_FOLDS):
            fold_indices = np.flatnonzero(folds == fold)
            for indices in np.array_split(
                fold_indices, len(fold_indices) // ROWS_PER_STEP + 1
            ):
                yield fold, features(statistics[indices]), labels[indices]


def _normal_equations(examples_df: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return the augmented matrix [Z^T Z | Z^T y] for each fold's features Z and labels y."""
    shape = (NUM_FOLDS, features.size, features.size + 1)

    def compute_partition_terms(batches: Batches) -> np.ndarray:
        terms = np.zeros(shape)
        for fold, feature_matrix, labels in _iter_fold_batches(batches, features):
            terms[fold] += feature_matrix.T @ np.column_stack([feature_matrix, labels])
        return terms

    return tree_sum(examples_df, compute_partition_terms).reshape(shape)


def _solve(terms: np.ndarray, ridge: float) -> np.ndarray:
    """Solve for the ridge weights. The intercept is barely regularized, so outlier texts score near the base rate."""
    penalty = np.append(np.full(len(terms) - 1, ridge), 1e-6)
    return np.linalg.solve(terms[:, :-1] + np.diag(penalty), terms[:, -1])


def _calibrate(
    examples_df: DataFrame, features: FourierFeatures, cv_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    bin_edges = np.linspace(*SCORE_RANGE, SCORE_BINS - 1)

    def compute_partition_histogram(batches: Batches) -> np.ndarray:
        sums = np.zeros((3, SCORE_BINS))
        for fold, feature_matrix, labels in _iter_fold_batches(batches, features):
            scores = feature_matrix @ cv_weights[fold]
            bins = np.searchsorted(bin_edges, scores)
            sums += [
                np.bincount(bins, values, SCORE_BINS)
                for values in (None, scores, labels)
            ]
        return sums

    return fit_isotonic_regression(
        *tree_sum(examples_df, compute_partition_histogram).reshape(3, SCORE_BINS)
    )
