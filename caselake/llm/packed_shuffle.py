"""Multi-hop shuffle that moves billions of small integer records as packed arrays instead of one row per record.

Packing is only efficient when a task has many records per destination, so records are routed in hops: a bucket id is
treated as a base-``fan_out`` number, and each hop sets one digit. This limits a task to ``max_fan_out`` destinations,
and up to that many buckets need only one hop. Co-located records can be reduced between hops.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caselake.executors import Batches, map_batches
from caselake.llm.arrays import equal_runs

PACKED_SCHEMA = "bucket bigint, kind bigint, records binary"
MAX_FAN_OUT = 1024
MAX_TASKS = 100_000
# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing plan for shuffling records into ``fan_out ** hops`` buckets.

    Records are the columns of an int64 matrix whose first row is the shuffle key. ``widths`` gives the number of
    matrix rows for each kind of record.
    """

    fan_out: int
    hops: int
    widths: Sequence[int]

    @classmethod
    def to(
        cls, num_buckets: int, widths: Sequence[int], max_fan_out: int = MAX_FAN_OUT
    ) -> ShuffleRoute:
        hops = max(1, math.ceil(math.log(num_buckets, max_fan_out)))
        return cls(math.ceil(num_buckets ** (1 / hops)), hops, widths)

    @property
    def buckets(self) -> int:
        return self.fan_out**self.hops

    def parcels(
        self, source_bucket: int, hop: int, kind: int, records: np.ndarray
    ) -> Batches:
        """Pack records from ``source_bucket`` into ``PACKED_SCHEMA`` rows, one per destination of this hop."""
        place_value = self.fan_out ** (hop % self.hops)
        source_bucket = source_bucket % self.buckets
        digits = (
            (records[0].view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(20))
            // place_value
            % self.fan_out
        ).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        base_bucket = (
            source_bucket - source_bucket // place_value % self.fan_out * place_value
        )
        groups = [order[run] for run in equal_runs(digits[order])]
        if groups:
            buckets = [
                base_bucket + int(digits[indices[0]]) * place_value
                for indices in groups
            ]
            packed = [_pack(records.take(indices, axis=1)) for indices in groups]
            yield pa.record_batch(
                {"bucket": buckets, "kind": [kind] * len(groups), "records": packed}
            )

    def deliver(
        self, packed_df: DataFrame, process_bucket: Callable[..., Batches], schema: str
    ) -> DataFrame:
        """Shuffle packed rows and call ``process_bucket`` with each bucket's id and one record matrix per kind."""

        def unpack_buckets(batches: Batches) -> Batches:
            for bucket, rows in groupby(_iter_rows(batches), lambda row: row["bucket"]):
                records_by_kind = [
                    [np.empty((width, 0), np.int64)] for width in self.widths
                ]
                for row in rows:
                    records_by_kind[row["kind"]].append(
                        _unpack(row["records"], self.widths[row["kind"]])
                    )
                records_by_kind = list(map(np.hstack, records_by_kind))
                yield from process_bucket(bucket, *records_by_kind)

        num_partitions = min(self.buckets, MAX_TASKS)
        partitioned_df = packed_df.repartitionById(
            num_partitions, expr(f"int(bucket % {num_partitions})")
        )
        return map_batches(
            partitioned_df.sortWithinPartitions("bucket"), unpack_buckets, schema
        )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _pack(records: np.ndarray) -> bytes:
    """Delta-encode the records, split them into byte planes and compress them with Zstandard."""
    deltas = np.diff(records, prepend=0).astype("<i8", order="C")
    return zstandard.compress(
        deltas.view(np.uint8).reshape(len(records), -1, 8).swapaxes(1, 2).tobytes(), 1
    )


def _unpack(packed: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(width, 8, -1)
    return (
        np.frombuffer(planes.swapaxes(1, 2).tobytes(), "<i8")
        .reshape(width, -1)
        .cumsum(1)
    )
