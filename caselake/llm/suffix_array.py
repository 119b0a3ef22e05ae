"""A word-level suffix array over one shard of documents, with vectorized search.

Indexed symbols are non-negative, and every document ends with a unique sentinel so matches never cross documents.
Queries end with a negative sentinel, which also represents any word missing from the shard's vocabulary.
"""

import numpy as np

from caselake.llm.arrays import run_starts

SYMBOLS_PER_STEP = 1 << 20
_UNLIMITED = np.iinfo(np.int64).max


class SuffixArray:
    """Suffix array over ``symbols``. ``order`` holds the start positions of the lexicographically sorted suffixes."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)
        self._first_symbols = symbols[self.order]

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one position of the longest prefix match for each suffix of ``query`` at ``starts``."""
        insert_idx = self._search(query, starts, _UNLIMITED, past_equal=False)
        prev_pos = self.order.take(insert_idx - 1, mode="clip")
        next_pos = self.order.take(insert_idx, mode="clip")
        prev_lcp, next_lcp = (
            common_prefix_lengths(query, starts, self.symbols, pos)
            for pos in (prev_pos, next_pos)
        )
        return np.maximum(prev_lcp, next_lcp), np.where(
            prev_lcp > next_lcp, prev_pos, next_pos
        )

    def occurrences(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` containing all occurrences of each given substring of ``query``."""
        return tuple(
            self._search(query, starts, lengths, past_equal)
            for past_equal in (False, True)
        )

    def _search(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        limit: np.ndarray | int,
        past_equal: bool,
    ) -> np.ndarray:
        """Binary search ``order`` for each suffix's insertion point, comparing at most ``limit`` symbols."""
        limit = np.broadcast_to(limit, starts.shape)
        low, high = (
            np.searchsorted(self._first_symbols, query[starts], side)
            for side in ("left", "right")
        )
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            query_pos = starts[active]
            suffix_pos = self.order[middle]
            lcp = common_prefix_lengths(
                query, query_pos, self.symbols, suffix_pos, limit[active]
            )
            go_right = np.where(
                lcp == limit[active],
                past_equal,
                query[query_pos + lcp] > self.symbols[suffix_pos + lcp],
            )
            low[active[go_right]] = middle[go_right] + 1
            high[active[~go_right]] = middle[~go_right]
            active = active[low[active] < high[active]]
        return low


def common_prefix_lengths(
    a: np.ndarray,
    a_starts: np.ndarray,
    b: np.ndarray,
    b_starts: np.ndarray,
    limit: np.ndarray | int = _UNLIMITED,
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of start positions, capped at ``limit``.

    ``a`` must end with a sentinel that matches nothing. Pairs with the same offset lie on the same diagonal. Each
    pair is compared only up to the next pair on its diagonal and reuses that pair's match end if it gets that far.
    This avoids rescanning a long duplicate passage for each of its suffixes.
    """
    order = np.lexsort([a_starts, b_starts - a_starts])
    a_pos, b_pos = a_starts[order], b_starts[order]
    gap = np.where(
        np.roll(run_starts(b_pos - a_pos), -1), _UNLIMITED, np.roll(a_pos, -1) - a_pos
    )
    partial_lcp = _compare_blocks(
        a, a_pos, b, b_pos, np.minimum(gap, np.max(limit, initial=0))
    )
    run_ends = np.flatnonzero(partial_lcp < gap)
    lengths = np.empty_like(partial_lcp)
    lengths[order] = (a_pos + partial_lcp)[
        run_ends[np.searchsorted(run_ends, np.arange(len(order)))]
    ] - a_pos
    return np.minimum(lengths, limit)


def _compare_blocks(
    a: np.ndarray,
    a_pos: np.ndarray,
    b: np.ndarray,
    b_pos: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """Compute LCP lengths block by block, doubling the block size while pairs still match."""
    lcp = np.zeros(len(a_pos), np.int64)
    active = np.arange(len(a_pos))
    block_size = 2
    while len(active):
        offsets = lcp[active, None] + np.arange(block_size)
        is_equal = a.take(a_pos[active, None] + offsets, mode="clip") == b.take(
            b_pos[active, None] + offsets, mode="clip"
        )
        all_equal = is_equal.all(1)
        lcp[active] += np.where(all_equal, block_size, is_equal.argmin(1))
        active = active[all_equal & (lcp[active] < limit[active])]
        block_size = min(2 * block_size, SYMBOLS_PER_STEP // (len(active) + 1) + 1)
    return np.minimum(lcp, limit)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied (Larsson and Sadakane, 2007)."""
    order = np.argsort(symbols)
    keys = symbols[order]
    tied = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    prefix_length = 1
    while len(tied):
        is_run_start = run_starts(keys)
        rank[order[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        starts = order[tied]
        keys = rank[starts] * len(symbols) + rank[starts + prefix_length]
        key_order = np.argsort(keys)
        order[tied], keys, prefix_length = (
            starts[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order
