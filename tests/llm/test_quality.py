import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caselake.llm import quality
from caselake.llm.jobs import quality_scores
from caselake.llm.text_statistics import compute_text_statistics
from caselake.sources.literals import create_literal_df
from caselake.sources.tables import read_table
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic examples: odd IDs are sentences, even IDs are all-caps navigation menus.
EXAMPLES = [
    (doc_id, f"{text}." if doc_id % 2 else text.upper().replace(" ", "!! | "))
    for doc_id in range(200)
    if (text := generate_text(doc_id, 20 + doc_id, vocabulary=500))
]
LABELS = [(doc_id, doc_id % 2) for doc_id in range(160)]


def fit(spark, documents, labels, **options) -> quality.QualityModel:
    labels_df = with_conflicting_columns(
        create_literal_df(spark, labels, "doc_id bigint, quality int")
    )
    return quality.fit_quality_model(
        quality.with_statistics(make_corpus(spark, documents)), labels_df, **options
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.uniform(0, 2, (20, 3))
    features = quality.FourierFeatures(
        np.zeros(3), np.full(3, 2), rng.standard_normal((3, 5000))
    )(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.05


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1), min_size=1, max_size=20))
def test_isotonic_regression_finds_optimal_monotonic_fit(labels):
    indices = range(len(labels))
    expected = [
        max(
            min(np.mean(labels[a : b + 1]) for b in indices[i:])
            for a in indices[: i + 1]
        )
        for i in indices
    ]
    knots, rates = quality.fit_isotonic_regression(
        np.ones(len(labels)), np.arange(len(labels)), np.array(labels)
    )
    assert (np.diff(knots) > 0).all() and (np.diff(rates) >= 0).all()
    assert (
        np.unique(rates.round(9)).tolist() == np.unique(np.round(expected, 9)).tolist()
    )


def test_distributed_ridge_fit_matches_local_solution(spark, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_TASK", 10)
    model = fit(spark, EXAMPLES, LABELS, ridge=0.5)
    features = model.features(
        compute_text_statistics([text.encode() for _, text in EXAMPLES[:160]])
    )
    penalty = np.sqrt(0.5) * np.eye(model.features.size)[:-1]
    targets = [*(label for _, label in LABELS), *[0] * len(penalty)]
    assert model.weights == pytest.approx(
        np.linalg.lstsq(np.vstack([features, penalty]), targets)[0], abs=1e-5
    )


def test_scoring_and_filtering_handle_edge_case_rows_and_labels(spark):
    rows = [*EXAMPLES, *make_edge_case_documents()]
    model = fit(
        spark,
        rows,
        [
            *LABELS,
            (None, 1),
            (170, None),
            (1, 1),
            (900, 0),
            (903, 0),
            (903, 1),
            (55_555, 0),
        ],
    )
    docs_df = make_corpus(spark, rows)
    scores = (
        quality.score_statistics(quality.with_statistics(docs_df), model)
        .select("doc_id", "score")
        .collect()
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[900] == dict(scores)[901]
    filtered_df = quality.filter_by_quality(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        row.doc_id for row in filtered_df.filter("doc_id BETWEEN 160 AND 199").collect()
    ) == list(range(161, 200, 2))


def test_labelled_statistics_cover_all_labelled_rows_and_skip_most_others(spark):
    docs_df = make_corpus(spark, [*EXAMPLES, *make_edge_case_documents()])
    labelled_ids = [*range(0, 200, 10), 10, 900, 903, 55_555]
    labels_df = with_conflicting_columns(
        create_literal_df(
            spark, [(doc_id,) for doc_id in [*labelled_ids, None]], "doc_id int"
        )
    )
    labelled_stats = quality.compute_labelled_statistics(docs_df, labels_df).collect()
    all_stats = (
        quality.with_statistics(docs_df).select("doc_id", "statistics").collect()
    )
    actual, expected = (
        sorted(row for row in rows if row.doc_id in labelled_ids)
        for rows in (labelled_stats, all_stats)
    )
    assert actual == expected and len(actual) == 24
    assert len(labelled_stats) < 35
    assert (
        quality.compute_labelled_statistics(
            docs_df, labels_df.filter("false")
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "labels, expected", [([], 1), ([(1, 1)], 1), ([(2, 0), (4, 0)], 0)]
)
def test_too_few_labels_produce_constant_score(spark, labels, expected):
    scores = fit(spark, EXAMPLES, labels).score(
        compute_text_statistics([b"", b"Any text."])
    )
    assert scores == pytest.approx([expected] * 2, abs=0.01)


def test_held_out_accuracy_and_brier_score_meet_thresholds(spark, medium_tables):
    scored_df = quality_scores(spark, medium_tables).join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    metrics = ("avg(int(predicted = quality))", "avg(pow(score - quality, 2))")
    accuracy, brier_score = scored_df.filter("held_out").selectExpr(*metrics).first()
    assert accuracy > 0.97 and brier_score < 0.02
