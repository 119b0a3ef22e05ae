import random
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from caselake.llm.crf import ForwardBackward
from caselake.llm.jobs import document_languages
from caselake.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    label_words,
    likelihood_gradient,
)
from caselake.llm.word_features import WordFeatures, extract_alphabetic_words
from caselake.sources.literals import create_literal_df
from caselake.sources.tables import read_table
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    with_conflicting_columns,
)

# Synthetic languages. All three share the word "no".
SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu"],
    "bb": ["sch", "ung", "ei", "ör"],
    "cc": ["да", "ни", "ко", "ль"],
}


def generate_language_text(lang, seed, num_words):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join("no" if rng.random() < 0.2 else word for word in words)


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(lang, seed, 60), lang)
        for seed, lang in enumerate(list(SYLLABLES) * 30)
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, "123", "zz"),
        (2, "unlabelled", None),
        rows[0],
        (None, "kari", "aa"),
    ]
    return fit_language_model(
        make_labelled_df(spark, rows + edge_cases), max_documents=60
    )


def score_all_paths(scores, transitions):
    paths = list(product(range(len(transitions)), repeat=len(scores)))
    return paths, np.array(
        [
            scores[range(len(path)), path].sum()
            + sum(transitions[step] for step in pairwise(path))
            for path in paths
        ]
    )


def test_forward_backward_matches_summing_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5])
    scores = rng.normal(0, 2, (13, 3))
    transitions = rng.normal(0, 1, (3, 3))
    marginals = np.zeros((13, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([0, 2, 7, 8, 13]):
        paths, path_scores = score_all_paths(scores[start:end], transitions)
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[range(start, end), path] += probability
            for step in pairwise(path):
                transition_counts[step] += probability
    posterior = ForwardBackward(scores, np.arange(13), lengths, transitions)
    assert posterior.marginals() == pytest.approx(marginals, abs=1e-5)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts, abs=1e-5
    )


def test_likelihood_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    features = WordFeatures((pa.array(["ab"]), pa.array(["c"])))
    initial_params, direction = rng.normal(0, 0.1, (2, 2, features.size + 2))
    model = LanguageModel(("x", "y"), features, initial_params)
    words = extract_alphabetic_words([b"Ab c, 7 ab abc"])
    labels = (0, 1, 1, 0)

    def log_likelihood(parameters):
        scores = features.scores(words.distinct, parameters)[words.ids].astype(float)
        paths, path_scores = score_all_paths(
            scores, replace(model, parameters=parameters).transitions
        )
        return path_scores[paths.index(labels)] - np.log(np.exp(path_scores).sum())

    slope = (
        log_likelihood(initial_params + 0.01 * direction)
        - log_likelihood(initial_params - 0.01 * direction)
    ) / 0.02
    assert (
        likelihood_gradient(model, words, np.array(labels)) * direction
    ).sum() == pytest.approx(slope, abs=1e-3)


def test_labels_code_switched_text_per_word(spark, model):
    text = "Kari no mutoka. Schung no eiör ungei! 42 Дани no кольда"
    (words,) = (
        label_words(make_corpus(spark, [(1, text)]), model).select("words").first()
    )
    assert [word.lang for word in words] == ["aa"] * 3 + ["bb"] * 4 + ["cc"] * 3
    assert words[-3].word == "дани"
    assert (model.transitions.argmax(1) == [0, 1, 2]).all()


def test_predicts_known_language_or_undetermined_on_edge_cases(spark, model):
    mixed_text = f"{generate_language_text('aa', 0, 10_000)} {generate_language_text('bb', 0, 30_000)}"
    rows = [*make_edge_case_documents(), (1, "12 ½ ² _ ... \u0301"), (2, mixed_text)]
    predictions = identify_languages(make_corpus(spark, rows), model).collect()
    assert len(predictions) == len(rows) and model.languages == tuple(SYLLABLES)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    assert [
        (row.lang_pred, round(row.score, 2)) for row in predictions if row.doc_id == 2
    ] == [("bb", 0.75)]
    assert identify_languages(make_corpus(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "word", "aa")], ("aa", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    predictions_df = identify_languages(
        make_corpus(spark, [(1, "some text")]),
        fit_language_model(make_labelled_df(spark, rows)),
    )
    assert predictions_df.select("lang_pred", "score").collect() == [expected]


def test_held_out_accuracy_exceeds_threshold(spark, medium_tables):
    predictions_df = document_languages(spark, medium_tables).join(
        read_table(spark, medium_tables, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.98
    )


def test_training_sample_is_deduplicated(spark):
    # Two synthetic languages. The second has a single row, duplicated until it dominates the table.
    rows = [
        *((doc_id, f"kala mika {'ka' * doc_id}", "ka") for doc_id in range(9)),
        (None, "zorr zurr zorr", "zo"),
    ]
    unique_df = create_literal_df(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    duplicated_df = unique_df.selectExpr(
        "*", "explode(sequence(1, if(lang = 'zo', 50000, 1)))"
    )
    expected, model = (
        fit_language_model(df, max_documents=8, epochs=1)
        for df in (unique_df, duplicated_df)
    )
    assert np.allclose(model.parameters, expected.parameters)
    assert (
        identify_languages(unique_df, model).filter("lang_pred != lang").collect() == []
    )
