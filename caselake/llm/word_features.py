"""Word features for the language model: hashed affixes and character n-grams, and lexicon membership."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caselake.llm.arrays import Words, lengths_to_offsets, split_words

HASH_BITS = 16
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NGRAM, _PREFIX, _SUFFIX = map(np.uint64, range(3))


def extract_alphabetic_words(texts: Sequence[bytes]) -> Words:
    """Extract lowercased words, keeping only letters and combining marks. Words without a letter are dropped."""
    tokens = split_words(texts)
    letters = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct.cast(pa.string())), r"^\PL+|[^\pL\pM]+", ""
    )
    encoded = pc.if_else(pc.equal(letters, ""), None, letters).dictionary_encode()
    ids = encoded.indices.fill_null(-1).to_numpy()[tokens.ids]
    valid = ids >= 0
    return Words(
        ids[valid],
        encoded.dictionary,
        np.diff(lengths_to_offsets(valid)[lengths_to_offsets(tokens.counts)]),
    )


@dataclass(frozen=True)
class WordFeatures:
    """The feature space: hashed character features, followed by one feature per language lexicon."""

    lexicons: tuple[pa.Array, ...]

    @property
    def size(self) -> int:
        return (1 << HASH_BITS) + len(self.lexicons)

    def of(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of word indices and feature indices, one feature type at a time."""
        # Pad each word with spaces so that n-grams capture word boundaries.
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
        code_points = np.frombuffer(
            "".join(f" {word} " for word in words.to_pylist()).encode("utf-32-le"),
            "<u4",
        )
        word_indices = np.repeat(np.arange(len(words)), lengths)
        offsets = lengths_to_offsets(lengths)
        hashes = np.ones(len(code_points) + 1, np.uint64)
        for size in range(1, MAX_AFFIX_LENGTH + 2):
            hashes = (hashes[:-1] ^ code_points[size - 1 :]) * _HASH_MULTIPLIER
            if size <= MAX_NGRAM_LENGTH:
                ngram_starts = np.flatnonzero(
                    word_indices[: len(hashes)] == word_indices[size - 1 :]
                )
                yield word_indices[ngram_starts], _feature_index(
                    hashes[ngram_starts], _NGRAM
                )
            if size > 1:
                long_enough = np.flatnonzero(lengths >= size)
                yield long_enough, _feature_index(hashes[offsets[long_enough]], _PREFIX)
                yield long_enough, _feature_index(
                    hashes[offsets[long_enough + 1] - size], _SUFFIX
                )
        for lexicon_index, lexicon in enumerate(self.lexicons):
            matches = np.flatnonzero(pc.is_in(words, lexicon))
            yield matches, np.full(len(matches), (1 << HASH_BITS) + lexicon_index)

    def scores(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return each word's score for each label, given ``weights`` with one row per label."""
        scores = np.zeros((len(weights), len(words)))
        for word_indices, features in self.of(words):
            for label, label_weights in enumerate(weights):
                scores[label] += np.bincount(
                    word_indices, label_weights[features], len(words)
                )
        return np.ascontiguousarray(scores.T, np.float32)


def _feature_index(hashes: np.ndarray, feature_type: np.uint64) -> np.ndarray:
    return (
        (hashes + feature_type) * _HASH_MULTIPLIER >> np.uint64(64 - HASH_BITS)
    ).view(np.int64)
