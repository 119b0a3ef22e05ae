"""Word-level language identification with a linear-chain conditional random field (CRF).

Labels are only available per document, so code-switched training text is synthesized by concatenating word spans from
different documents. Feature and transition weights are fitted by maximizing conditional likelihood. Each task trains
on its own partition and the weights are averaged after each epoch (iterative parameter mixing: McDonald, Hall and
Mann, 2010). Forward-backward then computes language probabilities for each word, and a document is assigned the
language with the highest expected word count. Prediction processes whole texts within each partition, with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, expr

from caselake.executors import Batches, map_batches
from caselake.llm.arrays import (
    Words,
    bounded_runs,
    expand_ranges,
    list_array,
    lengths_to_offsets,
)
from caselake.llm.corpus import (
    TEXT_BYTES,
    temp_column_name,
    tree_sum,
    iter_text_batches,
    apply_text_udf,
)
from caselake.llm.crf import ForwardBackward
from caselake.llm.word_features import WordFeatures, extract_alphabetic_words
from caselake.sources.literals import create_literal_df
from caselake.storage.scratch import materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LEXICON_WORDS = 500
DOCUMENTS_PER_TASK = 400
MEAN_RUN_WORDS = 16
SEQUENCE_WORDS = 48
WORDS_PER_STEP = 6144
MIN_STEPS = 20
LEARNING_RATE = 0.15
# Inference batch size limit, measured as bytes of text times the number of languages.
CELLS_PER_STEP = 12 << 20


@dataclass(frozen=True)
class LanguageModel:
    """CRF language classifier. ``parameters`` has one row per language: feature weights, then transition weights."""

    languages: tuple[str, ...]
    features: WordFeatures
    parameters: np.ndarray

    @property
    def transitions(self) -> np.ndarray:
        return self.parameters[:, self.features.size :]

    def posterior(self, words: Words) -> ForwardBackward:
        scores = self.features.scores(words.distinct, self.parameters)
        return ForwardBackward(scores, words.ids, words.counts, self.transitions)

    def label(self, texts: Sequence[bytes]) -> Iterator[tuple[Words, np.ndarray]]:
        """Split the texts into batches and yield each batch's words and their language probabilities."""
        for batch_slice in bounded_runs(
            [len(text) for text in texts], CELLS_PER_STEP // len(self.languages)
        ):
            words = extract_alphabetic_words(texts[batch_slice])
            yield words, self.posterior(words).marginals()


def fit_language_model(
    docs: DataFrame, max_documents: int = 2400, epochs: int = 2, seed: int = 0
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null ``lang`` or no letters.

    If no rows remain, the model only predicts ``und``. Rows are deduplicated by id, text and language.

    Args:
        max_documents: Maximum number of whole documents sampled for training, within one per language for rounding.
            Each language's quota is proportional to the square root of its document count, favouring rare languages.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` languages. This limit bounds the model size.
    """
    labelled = docs.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    labelled = labelled.selectExpr(
        "string(lang) AS lang", f"{TEXT_BYTES} AS text", "xxhash64(doc_id, text) AS row"
    )
    doc_counts = dict(
        sorted(
            labelled.groupBy("lang").agg(count_distinct("row")).take(MAX_LANGUAGES + 1)
        )
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return _init_model((UNDETERMINED,), WordFeatures(()))
    with materialized(
        _sample_per_language(labelled, doc_counts, max_documents, seed)
    ) as sample:
        model = _init_model(
            tuple(doc_counts), WordFeatures(_build_lexicons(sample, len(doc_counts)))
        )
        num_partitions = math.ceil(
            min(max_documents, sum(doc_counts.values())) / DOCUMENTS_PER_TASK
        )
        train_docs = sample.repartitionById(
            num_partitions, expr("place + label")
        ).sortWithinPartitions("share", "label")
        for epoch in range(epochs):
            model = _train_epoch(model, train_docs, (seed, epoch))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the expected fraction of the text's words in the predicted language.

    Null texts and texts with no letters get ``und`` with score 0. Ties go to the language that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction_col = temp_column_name()

    def predict_languages(texts: list[bytes]) -> pa.Array:
        mean_probs = np.vstack(
            [_mean_per_text(*batch) for batch in broadcast_model.value.label(texts)]
        )
        languages = np.where(
            mean_probs.any(1),
            np.array(broadcast_model.value.languages, object)[mean_probs.argmax(1)],
            UNDETERMINED,
        )
        scores = np.where(
            languages == UNDETERMINED, 0, np.minimum(mean_probs.max(1), 1)
        )
        return pa.record_batch(
            {"lang_pred": pa.array(languages, pa.string()), "score": scores}
        ).to_struct_array()

    predictions = docs.withColumn(
        prediction_col,
        apply_text_udf(
            docs, predict_languages, "struct<lang_pred: string, score: double>"
        ),
    )
    return predictions.withColumns(
        {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``words`` array with each ``word``, its most likely ``lang`` and that language's ``probability``.

    Only words that contain a letter are included, in text order.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def build_word_arrays(words: Words, marginals: np.ndarray) -> pa.Array:
        fields = {
            "word": words.distinct.take(words.ids),
            "lang": pa.array(broadcast_model.value.languages).take(marginals.argmax(1)),
            "probability": marginals.max(1),
        }
        return list_array(pa.record_batch(fields).to_struct_array(), words.counts)

    def predict_word_labels(texts: list[bytes]) -> pa.Array:
        return pa.concat_arrays(
            [build_word_arrays(*batch) for batch in broadcast_model.value.label(texts)]
        )

    return_type = "array<struct<word: string, lang: string, probability: float>>"
    return docs.withColumn(
        "words", apply_text_udf(docs, predict_word_labels, return_type)
    )


def _mean_per_text(words: Words, marginals: np.ndarray) -> np.ndarray:
    means = np.zeros((len(words.counts), marginals.shape[1]))
    has_words = words.counts > 0
    sums = np.add.reduceat(
        marginals, lengths_to_offsets(words.counts)[:-1][has_words], dtype=np.float64
    )
    means[has_words] = sums / words.counts[has_words, None]
    return means


def _init_model(languages: tuple[str, ...], features: WordFeatures) -> LanguageModel:
    return LanguageModel(
        languages, features, np.zeros((len(languages), features.size + len(languages)))
    )


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], max_documents: int, seed: int
) -> DataFrame:
    """Sample documents, stratified by language.

    Returns ``label``, ``text``, ``place`` (rank within the language) and ``share`` (rank divided by the quota).
    A hash filter keeps about twice the quota, and duplicate rows are removed map-side. This keeps the input to the
    ranking window small even when the data is skewed towards one language or row.
    """
    total_weight = sum(map(math.sqrt, doc_counts.values()))
    quotas = [
        (
            lang,
            label,
            count,
            min(count, math.ceil(max_documents * math.sqrt(count) / total_weight)),
        )
        for label, (lang, count) in enumerate(doc_counts.items())
    ]
    quotas = create_literal_df(
        labelled.sparkSession,
        quotas,
        "lang string, label int, size bigint, quota bigint",
    )
    candidates = labelled.join(broadcast(quotas), "lang").withColumn(
        "draw", expr(f"pmod(xxhash64({seed}, row), size)")
    )
    rank_expr = "row_number() OVER (PARTITION BY label ORDER BY draw, row)"
    ranked = (
        candidates.filter("draw < 2 * quota + 20")
        .distinct()
        .withColumn("place", expr(rank_expr))
        .filter("place <= quota")
    )
    return ranked.selectExpr("label", "text", "place", "place / quota AS share")


def _build_lexicons(sample: DataFrame, num_languages: int) -> tuple[pa.Array, ...]:
    """Return the most frequent words for each language."""

    def count_words(batches: Batches) -> Batches:
        for batch, texts in iter_text_batches(batches):
            words = extract_alphabetic_words(texts)
            labels = np.repeat(batch["label"].to_numpy(), words.counts)
            pair_keys, counts = np.unique(
                words.ids.astype(np.int64) * num_languages + labels, return_counts=True
            )
            word_id, label = np.divmod(pair_keys, num_languages)
            yield pa.record_batch(
                {"label": label, "word": words.distinct.take(word_id), "uses": counts}
            )

    partial_counts = map_batches(
        sample, count_words, "label bigint, word string, uses bigint"
    )
    word_counts = (
        partial_counts.groupBy("label", "word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    ranked = word_counts.withColumn(
        "place", expr("row_number() OVER (PARTITION BY label ORDER BY uses DESC, word)")
    )
    top_words = ranked.filter(f"place <= {LEXICON_WORDS}").toArrow()
    return tuple(
        top_words.filter(pc.field("label") == label)["word"].combine_chunks()
        for label in range(num_languages)
    )


def _train_epoch(
    model: LanguageModel, train_docs: DataFrame, seed: tuple[int, ...]
) -> LanguageModel:
    """Train a copy of the model on each partition with AdaGrad, then average the parameters."""
    broadcast_model = train_docs.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Batches) -> np.ndarray:
        parameters = broadcast_model.value.parameters.copy()
        rng = np.random.default_rng(seed)
        local_model = replace(broadcast_model.value, parameters=parameters)
        squared_grad_sum = np.ones_like(parameters)
        trained = False
        for batch, texts in iter_text_batches(batches):
            for words, labels in _iter_code_switched_batches(
                extract_alphabetic_words(texts), batch["label"].to_numpy(), rng
            ):
                gradient = likelihood_gradient(local_model, words, labels)
                squared_grad_sum += gradient**2
                parameters += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
                trained = True
        return np.append(parameters, 1) * trained

    total = tree_sum(train_docs, train_partition)
    broadcast_model.destroy()
    return replace(
        model,
        parameters=(total[:-1] / max(total[-1], 1)).reshape(model.parameters.shape),
    )


def _iter_code_switched_batches(
    words: Words, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield mini-batches of sequences built by splitting the texts into spans, then shuffling and concatenating them.

    Small inputs are reshuffled and reused to produce at least ``MIN_STEPS`` batches.
    """
    num_words = len(words.ids)
    labels = np.repeat(labels, words.counts)
    for _ in range(
        math.ceil(MIN_STEPS / math.ceil(num_words / WORDS_PER_STEP)) if num_words else 0
    ):
        boundaries = np.union1d(
            lengths_to_offsets(words.counts),
            rng.integers(num_words, size=num_words // MEAN_RUN_WORDS),
        )
        span_order = rng.permutation(len(boundaries) - 1)
        shuffled_positions = expand_ranges(
            boundaries[span_order], np.diff(boundaries)[span_order]
        )
        for batch_positions in np.array_split(
            shuffled_positions, math.ceil(num_words / WORDS_PER_STEP)
        ):
            distinct, ids = np.unique(words.ids[batch_positions], return_inverse=True)
            lengths = np.diff(
                [*range(0, len(batch_positions), SEQUENCE_WORDS), len(batch_positions)]
            )
            yield Words(ids, words.distinct.take(distinct), lengths), labels[
                batch_positions
            ]


def likelihood_gradient(
    model: LanguageModel, words: Words, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the labels' log-likelihood: observed minus expected feature and transition counts."""
    posterior = model.posterior(words)
    num_features = model.features.size
    residuals = np.eye(len(model.languages))[labels] - posterior.marginals()
    word_ids, feature_ids = map(np.concatenate, zip(*model.features.of(words.distinct)))
    gradient = np.zeros_like(model.parameters)
    for label, label_residuals in enumerate(residuals.T):
        gradient[label, :num_features] = np.bincount(
            feature_ids, np.bincount(words.ids, label_residuals)[word_ids], num_features
        )
    successor_positions = np.setdiff1d(
        np.arange(len(labels)), lengths_to_offsets(words.counts)
    )
    np.add.at(
        gradient,
        (labels[successor_positions - 1], num_features + labels[successor_positions]),
        1,
    )
    gradient[:, num_features:] -= posterior.expected_transitions()
    return gradient
