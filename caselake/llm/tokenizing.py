"""Encode texts as token ids using a ``tokenizers`` file.

Most of a corpus consists of the same few hundred thousand words. Texts are therefore split into chunks at
boundaries where the tokenizer would also split them, and the library encodes only the chunks missing from the
worker's cache. The ids are identical to those from encoding each text whole.
"""

import json
import os
import string
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from caselake.llm.arrays import (
    binary_array,
    bounded_runs,
    expand_ranges,
    lengths_to_offsets,
)

CACHE_BYTES = 48 << 20
BYTES_PER_CALL = 2048

# Normalizers and initial pre-tokenizers that never depend on context across a chunk boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_UNKNOWN, _SPACE, _BREAK, _VISIBLE, _LETTER, _PUNCTUATION = range(6)


class Encoder:
    """Per-worker tokenizer with a chunk cache limited to ``cache_bytes``."""

    def __init__(
        self,
        definition: str,
        special_as_text: bool = False,
        cache_bytes: int = CACHE_BYTES,
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._classes = _byte_classes(json.loads(definition))
        self._cache_bytes = cache_bytes
        self._chunks = pa.array([], pa.binary())
        self._ids = np.empty(0, "<u4")
        self._lengths = np.empty(0, np.int32)
        self._uses = np.empty(0, np.int32)

    @property
    def cached_chunks(self) -> int:
        return len(self._chunks)

    def encode(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with ``end_id`` after each text, and per-text token counts that include it."""
        buffer = b"".join(texts)
        byte_offsets = lengths_to_offsets([len(text) for text in texts])
        chunk_offsets = self._cuts(buffer, byte_offsets)
        chunks = binary_array(
            np.frombuffer(buffer, np.uint8), chunk_offsets
        ).dictionary_encode()
        entries = self._entries(chunks.dictionary)
        indices = chunks.indices.to_numpy()
        starts = lengths_to_offsets(self._lengths)[entries][indices]
        lengths = self._lengths[entries][indices]
        ids = self._ids[expand_ranges(starts, lengths)]
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(chunk_offsets, byte_offsets)
        ]
        self._evict()
        return np.insert(ids, token_offsets[1:], end_id), np.diff(token_offsets) + 1

    def _cuts(self, buffer: bytes, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the chunk boundaries.

        Splits before the last whitespace character preceding a word, also after it unless it is a space, and
        before punctuation that follows a letter.
        """
        classes = np.frombuffer(buffer.translate(self._classes), np.uint8)
        before_word = np.zeros(len(classes) + 1, bool)
        before_word[: len(classes[1:])] = classes[1:] >= _VISIBLE
        before_word[byte_offsets - 1] = False
        break_before_word = (classes == _BREAK) & before_word[:-1]
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[:-1] = break_before_word | ((classes == _SPACE) & before_word[:-1])
        is_boundary[1:] |= break_before_word
        is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _PUNCTUATION)
        is_boundary[byte_offsets] = True
        return np.flatnonzero(is_boundary)

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and adding any cache misses."""
        chunk_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(chunk_indices >= 0)
        self._uses[hits] += 1
        entries = np.full(len(chunks), -1)
        entries[chunk_indices[hits]] = hits
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self._chunks) + np.arange(len(misses))
        self._add(chunks.take(misses))
        return entries

    def _add(self, chunks: pa.Array) -> None:
        ids, lengths = [self._ids], [self._lengths]
        for batch_slice in bounded_runs(
            pc.binary_length(chunks).to_numpy(), BYTES_PER_CALL
        ):
            texts = chunks[batch_slice].cast(pa.string()).to_pylist()
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(texts))
            )
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(
            lengths, dtype=np.int32
        )
        self._uses = np.concatenate([self._uses, np.ones(len(chunks), np.int32)])

    def _evict(self) -> None:
        """When the cache is full, evict least frequently used entries down to half capacity and decay use counts."""
        if (
            sum(
                array.nbytes
                for array in (self._chunks, self._ids, self._lengths, self._uses)
            )
            <= self._cache_bytes
        ):
            return
        sizes = pc.binary_length(self._chunks).to_numpy() + 4 * (self._lengths + 3)
        by_frequency = np.argsort(-self._uses, kind="stable")
        keep = by_frequency[np.cumsum(sizes[by_frequency]) <= self._cache_bytes // 2]
        self._ids = self._ids[
            expand_ranges(lengths_to_offsets(self._lengths)[keep], self._lengths[keep])
        ]
        self._chunks, self._lengths, self._uses = (
            self._chunks.take(keep),
            self._lengths[keep],
            self._uses[keep] // 2,
        )


class SharedTokenizer:
    """A tokenizer loaded from a file on the driver and broadcast to the executors once.

    Args:
        end_id: Token id appended to every document.
        special_as_text: Whether to encode special token strings found in a document as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Path,
        end_id: int,
        special_as_text: bool = False,
    ):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._special_as_text = special_as_text
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return little-endian 32-bit token ids, with the end id after each text, and per-text token counts."""
        return _get_worker_encoder(
            self._definition.value, self._special_as_text
        ).encode(texts, self.end_id)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, special_as_text: bool) -> Encoder:
    # Each task has one core; the library would otherwise start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, special_as_text)


def _byte_classes(definition: dict) -> bytes:
    """Build the byte-to-class lookup table used for chunking.

    For unsupported tokenizers every byte is ``_UNKNOWN``, so texts are not split.
    """
    classes = np.full(256, _UNKNOWN, np.uint8)
    if _supports_per_word_encoding(definition):
        classes[0x21:0x7F] = classes[0xC2:] = _VISIBLE
        classes[list(string.ascii_letters.encode())] = _LETTER
        classes[list(string.punctuation.encode())] = _PUNCTUATION
        classes[list(b"\t\n\r")] = _BREAK
        classes[ord(" ")] = _SPACE
        classes[list(_UNICODE_SPACE_LEAD_BYTES)] = _UNKNOWN
        for token in definition["added_tokens"]:
            first, *rest = token["content"].encode()
            classes[[first, *(byte for byte in rest if classes[byte] != _LETTER)]] = (
                _UNKNOWN
            )
    return classes.tobytes()


def _supports_per_word_encoding(definition: dict) -> bool:
    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            definition[section].get(sequence_key, [definition[section]])
            if definition.get(section)
            else []
        )

    def matches_any(step: dict, supported: Sequence[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in settings.items())
            for settings in supported
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    context_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        any(matches_any(step, _WORD_SPLITTERS) for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            token.get(flag)
            for token in definition["added_tokens"]
            for flag in context_flags
        )
        and not definition["model"].get("dropout")
    )
