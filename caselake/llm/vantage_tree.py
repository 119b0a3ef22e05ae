"""A vantage-point tree over 64-bit fingerprints, with batched search.

A node splits its points by Hamming distance to a vantage point. By the triangle inequality, a query at distance d
from that point is at least ``d - radius`` from everything inside, and ``radius + 1 - d`` from everything outside.

Over all 64 bits these bounds are weak: distances concentrate around 32, so half of all queries would take both
branches at every level. Each node therefore splits on one byte. Hamming distance is the sum over bytes, so the bounds
of different bytes add up along a path, and a branch is pruned once their sum exceeds the maximum search distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FINGERPRINT_BYTES = 8
SPLIT_SAMPLE_SIZE = 512
# A split is considered balanced if its smaller side has at least this fraction of the points.
MIN_SPLIT_FRACTION = 0.3
_BYTE_DISTANCES = np.bitwise_count(np.bitwise_xor.outer(np.arange(256), np.arange(256)))
# Membership matrix: one row per Hamming ball (radius, vantage point), one column per byte value.
_HAMMING_BALLS = (
    (_BYTE_DISTANCES <= np.arange(4)[:, None, None]).reshape(-1, 256).astype(np.float32)
)


@dataclass(frozen=True)
class Split:
    """A node's split rule: a point is inside if its ``byte`` is within ``radius`` bits of ``vantage``."""

    byte: int
    vantage: int
    radius: int

    def distances(self, points: np.ndarray) -> np.ndarray:
        return np.bitwise_count(_extract_byte(points, self.byte) ^ self.vantage).view(
            np.int8
        )

    def gaps(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's minimum distance in this byte to the inside and outside branches (<= 0 for its own)."""
        signed_distance = self.distances(points) - self.radius
        return signed_distance, 1 - signed_distance


@dataclass(frozen=True)
class Queries:
    """Traversal state: query fingerprints, their per-byte distance lower ``bounds``, and the sum in ``spent``."""

    points: np.ndarray
    bounds: np.ndarray
    spent: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Queries:
        return cls(
            points,
            np.zeros((len(points), FINGERPRINT_BYTES), np.int8),
            np.zeros(len(points), np.int8),
        )

    def within(
        self,
        max_distance: int,
        byte: int,
        gap: np.ndarray,
        mask: np.ndarray | bool = True,
    ) -> Queries:
        """Return the queries that may have a neighbour in a branch at distance ``gap`` in ``byte``."""
        increase = np.maximum(gap - self.bounds[:, byte], 0)
        total_bound = self.spent + increase
        active = np.flatnonzero((total_bound <= max_distance) & mask)
        bounds = self.bounds.take(active, axis=0)
        bounds[:, byte] += increase[active]
        return Queries(self.points[active], bounds, total_bound[active])


class VantageTree:
    """A tree over distinct points. Node 1 is the root, and node n has children 2n (inside) and 2n + 1 (outside)."""

    def __init__(self, points: np.ndarray, leaf_size: int, first_byte: int = 0):
        self.splits: dict[int, Split] = {}
        self.leaves: dict[int, np.ndarray] = {}
        stack = [(1, points, first_byte)]
        while stack:
            node, points, byte = stack.pop()
            if len(points) <= leaf_size:
                self.leaves[node] = points
                continue
            split = self.splits[node] = _choose_split(points, byte)
            inside = split.distances(points) <= split.radius
            stack += [
                (2 * node + 1, points[~inside], split.byte + 1),
                (2 * node, points[inside], split.byte + 1),
            ]

    def visit(
        self, queries: Queries, max_distance: int, forward_only: bool = False
    ) -> Iterator[tuple[int, Queries]]:
        """Yield each leaf with the queries that may have a neighbour in it within ``max_distance`` bits.

        A query's total lower bound (``spent``) is zero in its own leaf and nowhere else. With ``forward_only`` it
        skips earlier leaves: in a self-join, those pairs are found from the other side.
        """
        stack = [(1, queries)]
        while stack:
            node, queries = stack.pop()
            if not len(queries.points):
                continue
            if node not in self.splits:
                yield node, queries
                continue
            split = self.splits[node]
            inside_gap, outside_gap = split.gaps(queries.points)
            mask = (inside_gap <= 0) | (queries.spent > 0) if forward_only else True
            stack.append(
                (2 * node + 1, queries.within(max_distance, split.byte, outside_gap))
            )
            stack.append(
                (2 * node, queries.within(max_distance, split.byte, inside_gap, mask))
            )

    def arrive(self, leaf: int, points: np.ndarray, max_distance: int) -> Queries:
        """Return the traversal state of ``points`` at ``leaf``, with bounds accumulated along the path to it."""
        queries = Queries.of(points)
        for shift in reversed(range(leaf.bit_length() - 1)):
            split = self.splits[leaf >> shift + 1]
            queries = queries.within(
                max_distance, split.byte, split.gaps(queries.points)[leaf >> shift & 1]
            )
        return queries


def _extract_byte(points: np.ndarray, byte: int) -> np.ndarray:
    return points.view(np.uint8)[byte::FINGERPRINT_BYTES]


def _choose_split(points: np.ndarray, first_byte: int) -> Split:
    """Return the most balanced split, scanning bytes from ``first_byte`` until one meets ``MIN_SPLIT_FRACTION``."""
    sample = points[:: max(1, len(points) // SPLIT_SAMPLE_SIZE)].copy()
    best_split, best_size = None, 0
    for byte in (
        np.arange(first_byte, first_byte + FINGERPRINT_BYTES) % FINGERPRINT_BYTES
    ):
        inside_counts = _HAMMING_BALLS @ np.bincount(
            _extract_byte(sample, byte), minlength=256
        ).astype(np.float32)
        smaller_side = np.minimum(inside_counts, len(sample) - inside_counts)
        if smaller_side.max() > best_size:
            radius, vantage = divmod(int(smaller_side.argmax()), 256)
            best_split = Split(int(byte), vantage, radius)
            best_size = smaller_side.max()
        if best_size >= MIN_SPLIT_FRACTION * len(sample):
            break
    return best_split
