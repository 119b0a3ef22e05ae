"""Relative Lempel-Ziv parsing of one document against blocks of reference words (Kuruppu, Puglisi and Zobel, 2010).

The greedy parse takes the longest run of words found in any block and resumes after it. Matches shorter than a
window are left as literals, so the blocks are indexed by the hashes of their windows. A hash match only gives a
candidate position: every factor is verified word by word.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import xxhash

Span = tuple[int, int]


@cache
def _hash_multipliers(window: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", pos) | 1 for pos in range(window)], np.uint64
    )


def window_hashes(words: Sequence[bytes], window: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``window`` words, deterministic across processes."""
    if len(words) < window:
        return np.empty(0, np.uint64)
    return np.correlate(
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)),
        _hash_multipliers(window),
    )


class RelativeParse:
    """Finds matches of at least ``window`` words between a document and blocks of space-separated words."""

    def __init__(self, words: list[bytes], blocks: Sequence[bytes], window: int):
        self._words, self._window = words, window
        # Separate blocks with an empty word, a sentinel that never occurs in a document.
        self._reference = b"  ".join(blocks).split(b" ")
        ref_hashes = window_hashes(self._reference, window)
        doc_hashes = window_hashes(words, window)
        self._places = np.argsort(ref_hashes)
        self._low, self._high = (
            np.searchsorted(ref_hashes[self._places], doc_hashes, side)
            for side in ("left", "right")
        )
        self._proposed = np.flatnonzero(self._low < self._high).tolist()

    def factors(self) -> Iterator[Span]:
        """Yield the start and end of each factor of the greedy parse that is at least one window long."""
        candidate_index = 0
        while candidate_index < len(self._proposed):
            start = self._proposed[candidate_index]
            length = max(
                (self._extend(start, ref_start) for ref_start in self._sources(start)),
                default=0,
            )
            if length:
                yield start, start + length
            candidate_index = bisect_left(
                self._proposed, start + length, candidate_index + 1
            )

    def duplicate_spans(self) -> list[Span]:
        """Return the maximal spans of words covered by windows that also occur in a reference block.

        A matching window either starts a factor, lies within one, or starts inside one and extends past its end. The
        greedy parse misses the third case, so each factor is extended by the last matching window that crosses its end.
        """
        spans = []
        for start, end in self.factors():
            low, high = (
                bisect_left(self._proposed, pos)
                for pos in (end - self._window + 1, end)
            )
            boundary_candidates = self._proposed[low:high]
            end = next(
                (
                    pos + self._window
                    for pos in reversed(boundary_candidates)
                    if self._sources(pos)
                ),
                end,
            )
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end))
        return spans

    def _sources(self, start: int) -> list[int]:
        """Return the reference positions that exactly match the document window at ``start``."""
        window_words = self._words[start : start + self._window]
        candidates = self._places[self._low[start] : self._high[start]].tolist()
        return [
            pos
            for pos in candidates
            if self._reference[pos : pos + self._window] == window_words
        ]

    def _extend(self, start: int, ref_start: int) -> int:
        """Return the length of the match that begins with a verified window, using galloping search."""
        length, stride = self._window, self._window
        max_length = min(len(self._words) - start, len(self._reference) - ref_start)
        while stride := min(stride, max_length - length):
            doc_pos = start + length
            ref_pos = ref_start + length
            if (
                self._words[doc_pos : doc_pos + stride]
                == self._reference[ref_pos : ref_pos + stride]
            ):
                length, stride = length + stride, 2 * stride
            else:
                stride //= 2
        return length
