"""A cuckoo filter for 128-bit digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

Provides approximate membership tests in about two bytes per key and, unlike a Bloom filter, supports deletion.
Each key is stored as a 16-bit fingerprint in one of two candidate buckets. The alternate bucket can be computed
from either bucket and the fingerprint.
"""

from __future__ import annotations

import random

import numpy as np

# Digest layout: disjoint fields determine the shard, the primary bucket and the fingerprint ("mark").
DIGEST = np.dtype([("shard", ">u4"), ("bucket", ">u4"), ("mark", ">u8")])
SLOTS_PER_BUCKET = 4
MAX_LOAD_FACTOR = 0.9
MAX_KICKS = 500
_HASH_MULTIPLIER = 0x5BD1E995


class FilterFullError(Exception):
    """Raised when an insert finds no free slot. The filter has lost a key and must be rebuilt."""


class CuckooFilter:
    """Cuckoo filter backed by a 2D array of fingerprints.

    ``buckets`` has a power-of-two number of rows and ``SLOTS_PER_BUCKET`` columns. Empty slots are 0.
    """

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @classmethod
    def from_bytes(cls, content: bytes) -> CuckooFilter:
        return cls(np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    @classmethod
    def of(cls, digests: np.ndarray) -> CuckooFilter:
        """Build the smallest filter that fits the digests."""
        num_buckets = (
            1 << int(len(digests) / (SLOTS_PER_BUCKET * MAX_LOAD_FACTOR)).bit_length()
        )
        while True:
            cuckoo_filter = cls(np.zeros((num_buckets, SLOTS_PER_BUCKET), "<u2"))
            try:
                cuckoo_filter.insert(digests)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def may_contain(self, digests: np.ndarray) -> np.ndarray:
        """Test each key for membership, with no false negatives and a false positive rate of about 1 in 10,000."""
        fingerprints, primary, alternate = self._places(digests)
        return (
            (self.buckets[primary] == fingerprints[:, None])
            | (self.buckets[alternate] == fingerprints[:, None])
        ).any(1)

    def insert(self, digests: np.ndarray) -> None:
        """Insert keys that are not yet in the filter.

        If both candidate buckets are full, existing fingerprints are evicted to their alternate buckets.
        """
        rng = random.Random(0)
        for fingerprint, primary, bucket in np.column_stack(
            self._places(digests)
        ).tolist():
            if self._swap(primary, 0, fingerprint):
                continue
            for _ in range(MAX_KICKS):
                if self._swap(bucket, 0, fingerprint):
                    break
                slot = rng.randrange(SLOTS_PER_BUCKET)
                self.buckets[bucket, slot], fingerprint = fingerprint, int(
                    self.buckets[bucket, slot]
                )
                bucket = self._other_bucket(bucket, fingerprint)
            else:
                raise FilterFullError

    def delete(self, digests: np.ndarray) -> None:
        """Delete keys that are known to be in the filter. Keys with colliding fingerprints occupy separate slots."""
        for fingerprint, primary, alternate in np.column_stack(
            self._places(digests)
        ).tolist():
            if not (
                self._swap(primary, fingerprint, 0)
                or self._swap(alternate, fingerprint, 0)
            ):
                raise KeyError("the key is not in the filter")

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fingerprints = (digests["mark"] % 0xFFFF + 1).astype(np.int64)
        primary = digests["bucket"].astype(np.int64) % len(self.buckets)
        return fingerprints, primary, self._other_bucket(primary, fingerprints)

    def _other_bucket(
        self, bucket: np.ndarray | int, fingerprint: np.ndarray | int
    ) -> np.ndarray | int:
        return (bucket ^ (fingerprint * _HASH_MULTIPLIER >> 8)) % len(self.buckets)

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self.buckets[bucket].tolist()
        if old in fingerprints:
            self.buckets[bucket, fingerprints.index(old)] = new
        return old in fingerprints
