"""NumPy and Arrow helpers for ragged arrays: many short sequences stored contiguously."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Translation table for bytes.translate that maps all ASCII whitespace to spaces.
WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts: each word's index in ``distinct``, and the word count per text."""

    ids: np.ndarray
    distinct: pa.Array
    counts: np.ndarray


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def equal_runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal keys."""
    return (
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(run_starts(keys)).tolist(), len(keys)])
    )


def bounded_runs(sizes: Sequence[int], max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size, excluding the last item, is below ``max_size``."""
    return equal_runs(lengths_to_offsets(sizes)[:-1] // max_size)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges, and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values`` split at ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def list_array(values: pa.Array | np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_words(
    texts: Sequence[bytes], translation_table: bytes = WHITESPACE_TO_SPACES
) -> Words:
    """Apply ``translation_table`` to the texts and split them on spaces."""
    joined = b" ".join([b"", *texts, b""]).translate(translation_table)
    is_word_byte = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = np.frombuffer(joined.translate(None, b" "), np.uint8)
    words = binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    counts = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )
    return Words(words.indices.to_numpy(), words.dictionary, counts)
