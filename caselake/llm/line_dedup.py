"""Line-level deduplication across documents, backed by an incremental index that supports inserts and deletes.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased; keys are compared by
their 128-bit digests. The index maintains three tables:

- ``counts``: exact reference counts, stored append-only as one run of signed deltas per update;
- ``frequent``: the keys whose count has reached the threshold;
- ``filters``: one cuckoo filter of frequent keys per shard. An update inserts the keys that reach the threshold and
  deletes those that fall below it. Deletion is safe because the exact counts determine which keys are present.

Cleaning probes the filters map-side and verifies only the candidate lines against the exact table: locally if the
table is small enough to broadcast, and with a join otherwise. The index never modifies the source texts, so deleting
documents and cleaning the originals again restores every line that is no longer frequent.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, collect_set, expr, length, lit, split

from caselake.executors import Batches, map_batches
from caselake.functions.expressions import named_columns
from caselake.llm.arrays import equal_runs, list_array
from caselake.llm.corpus import (
    ROW_KEY_TYPE,
    select_id_and_text,
    select_key_and_text,
    temp_column_name,
    iter_text_batches,
    apply_text_udf,
    join_on_row_key,
)
from caselake.llm.cuckoo import DIGEST, CuckooFilter, FilterFullError
from caselake.operators.skew import lookup_join
from caselake.sources.literals import create_literal_df
from caselake.storage.location import Location
from caselake.storage.scratch import materialize, materialized, scratch_folder

DOCUMENTS_PER_SHARD = 1_000_000
MIN_SHARDS = 16
MAX_BROADCAST_BYTES = 64 << 20
_SCHEMAS = {
    "counts": "digest binary, documents bigint",
    "frequent": "digest binary",
    "filters": "shard bigint, buckets binary",
}
_DIGEST_BYTES_DTYPE = f"S{DIGEST.itemsize}"

# Keyed by shard. None means the filter was not broadcast, so every line in that shard is a candidate.
Filters = dict[int, CuckooFilter | None]


@dataclass(frozen=True)
class IndexState:
    """Manifest of one index version: its settings, its count run folders, and the folder of its other two tables."""

    min_documents: int
    min_length: int
    shards: int
    version: int = 0
    runs: list[str] = field(default_factory=list)
    current: str | None = None


class LineIndex:
    """An incremental index of line counts, stored in a folder. Supports a single writer at a time.

    Updates are atomic: each writes new tables and then commits a small manifest that references them.
    Every row counts as a document, including duplicate rows.
    """

    def __init__(self, folder: Location):
        """Open the latest version of an existing index."""
        versions = [
            name for name in (folder / "versions").names() if name.endswith(".json")
        ]
        if not versions:
            raise FileNotFoundError(f"{folder} holds no line index")
        self.folder = folder
        self.state = IndexState(
            **json.loads((folder / "versions" / versions[-1]).read_bytes())
        )

    @classmethod
    def create(
        cls,
        folder: Location,
        min_documents: int,
        min_length: int = 1,
        shards: int = MIN_SHARDS,
    ) -> LineIndex:
        """Create an empty index.

        A key is frequent if it has at least ``min_length`` code points and occurs in at least ``min_documents``
        documents.
        """
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        _publish(folder, IndexState(min_documents, min_length, shards))
        return cls(folder)

    def insert(self, docs: DataFrame) -> None:
        """Add documents, incrementing each key's count once per document that contains it."""
        self._update(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Remove documents, whose texts must match those inserted. Fails if a count would become negative."""
        self._update(docs, -1)

    def counts(self) -> DataFrame:
        """Return each key's ``digest`` and the number of ``documents`` that contain it."""
        return _sum_document_counts(self._read("counts", self.state.runs)).filter(
            "documents != 0"
        )

    def compact(self) -> None:
        """Merge all runs into one so that later updates read less. Old folders are left to the retention policy."""
        run_id = uuid.uuid4().hex
        self._write(self.counts(), run_id, "counts")
        self._advance(runs=[run_id])

    def clean(
        self,
        docs: DataFrame,
        with_counts: bool = True,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Drop all lines with a frequent key from ``text``.

        Texts are split on line feeds. A null or empty text counts as one empty line, and a null text stays null. If
        all lines are dropped, the row is kept with an empty text.

        Args:
            with_counts: Whether to add ``n_lines``, counted before dropping, and ``n_dropped``.
            max_broadcast_bytes: Maximum size of the index data to broadcast. Affects performance, not the result.
                If the frequent keys fit in half of this budget, no text is shuffled. Lines in shards whose filters
                do not fit are checked directly against the exact table.
        """
        dropped_col = temp_column_name()
        lines_col = temp_column_name()
        key_bytes = self._current("frequent").count() * DIGEST.itemsize
        if 2 * key_bytes <= max_broadcast_bytes:
            flagged_df = docs.withColumn(
                dropped_col, self._lines_in_place(docs, max_broadcast_bytes - key_bytes)
            )
        else:
            flagged_df = join_on_row_key(
                docs,
                self._lines_by_join(docs, max_broadcast_bytes, dropped_col),
                dropped_col,
            )
        split_df = flagged_df.withColumn(
            lines_col, split(coalesce("text", lit("")), "\n")
        )
        retained_sql = f"transform(array_except(sequence(0, size({lines_col}) - 1), {dropped_col}), line -> {lines_col}[line])"
        cleaned_text = expr(
            f"if(array_size({dropped_col}) > 0 AND text IS NOT NULL, array_join({retained_sql}, '\\n'), text)"
        )
        count_cols = {
            "n_lines": expr(f"bigint(size({lines_col}))"),
            "n_dropped": expr(f"bigint(coalesce(array_size({dropped_col}), 0))"),
        }
        return split_df.withColumns(
            {"text": cleaned_text} | (count_cols if with_counts else {})
        ).drop(dropped_col, lines_col)

    def _update(self, docs: DataFrame, sign: int) -> None:
        run_id, state = uuid.uuid4().hex, self.state
        references_df = _distinct_document_digests(docs, state.min_length).withColumn(
            "documents", lit(sign)
        )
        deltas_df = self._write(_sum_document_counts(references_df), run_id, "counts")
        previous_df = _sum_document_counts(
            self._read("counts", state.runs).join(deltas_df, "digest", "left_semi")
        )
        affected_df = deltas_df.join(
            previous_df.withColumnRenamed("documents", "before"), "digest", "left"
        ).fillna(0, "before")
        change_sql = f"""CASE WHEN before + documents < 0 THEN raise_error('a deleted document is not in the line index')
            ELSE int(before + documents >= {state.min_documents}) - int(before >= {state.min_documents}) END"""
        with materialized(
            affected_df.selectExpr("digest", f"{change_sql} AS change").filter(
                "change != 0"
            )
        ) as changed_df:
            unchanged_df = self._current("frequent").join(
                changed_df, "digest", "left_anti"
            )
            keys_df = unchanged_df.withColumn("change", lit(0)).union(changed_df)
            self._write(
                keys_df.filter("change >= 0").select("digest"), run_id, "frequent"
            )
            # Derive the shard from the same bytes as the shard field of DIGEST.
            keys_df = keys_df.withColumn(
                "shard",
                expr(f"bigint(conv(left(hex(digest), 8), 16, 10)) % {state.shards}"),
            )
            by_shard = keys_df.groupBy("shard").cogroup(
                self._current("filters").groupBy("shard")
            )
            self._write(
                by_shard.applyInArrow(_update_filter, _SCHEMAS["filters"]),
                run_id,
                "filters",
            )
        self._advance(runs=[*state.runs, run_id], current=run_id)

    def _lines_in_place(self, docs: DataFrame, max_filter_bytes: int) -> Column:
        """Return the indices of each text's frequent lines, verified against a broadcast copy of the frequent keys."""
        state = self.state
        broadcast = docs.sparkSession.sparkContext.broadcast
        filters = broadcast(self._filters_within(max_filter_bytes))
        frequent_keys = broadcast(
            np.sort(
                _digest_array(
                    self._current("frequent").toArrow()["digest"], _DIGEST_BYTES_DTYPE
                )
            )
        )

        def find_frequent_lines(texts: list[bytes]) -> pa.Array:
            candidates = _find_candidate_lines(texts, filters.value, state)
            digests = _digest_array(candidates["digest"], _DIGEST_BYTES_DTYPE)
            matches = candidates.filter(
                frequent_keys.value.searchsorted(digests)
                < frequent_keys.value.searchsorted(digests, "right")
            )
            return list_array(
                matches["line"],
                np.bincount(matches["row"].to_numpy(), minlength=len(texts)),
            )

        return apply_text_udf(docs, find_frequent_lines, "array<int>")

    def _lines_by_join(
        self, docs: DataFrame, max_filter_bytes: int, output_col: str
    ) -> DataFrame:
        """Return the indices of the frequent lines of each ``row_key`` in ``output_col``, verified with a join."""
        state = self.state
        filters = docs.sparkSession.sparkContext.broadcast(
            self._filters_within(max_filter_bytes)
        )

        def probe_filters(batches: Batches) -> Batches:
            for batch, texts in iter_text_batches(batches):
                candidates = _find_candidate_lines(texts, filters.value, state)
                yield candidates.set_column(
                    0, "row_key", batch["row_key"].take(candidates["row"])
                )

        probed_df = map_batches(
            select_key_and_text(docs),
            probe_filters,
            f"row_key {ROW_KEY_TYPE}, line int, digest binary",
        )
        with materialized(probed_df) as candidates_df:
            verified_df = lookup_join(
                candidates_df, self._current("frequent"), ["digest"], "left_semi"
            )
            return materialize(
                verified_df.groupBy("row_key").agg(
                    collect_set("line").alias(output_col)
                ),
                "lines",
            )

    def _filters_within(self, max_bytes: int) -> Filters:
        """Load as many filters as fit in ``max_bytes``, keyed by shard. Shards whose filter is skipped map to None."""
        filters_df = self._current("filters")
        shards, sizes = (
            np.array(
                sorted(filters_df.select("shard", length("buckets")).collect()), int
            )
            .reshape(-1, 2)
            .T
        )
        last_shard = shards[np.cumsum(sizes) <= max_bytes].max(initial=-1)
        filter_rows = filters_df.filter(f"shard <= {last_shard}").collect()
        return dict.fromkeys(shards.tolist()) | {
            shard: CuckooFilter.from_bytes(buckets) for shard, buckets in filter_rows
        }

    def _current(self, table: str) -> DataFrame:
        return self._read(table, [self.state.current] if self.state.current else [])

    def _read(self, table: str, run_ids: list[str]) -> DataFrame:
        spark = self.folder.spark
        paths = [(self.folder / run_id / table).exact for run_id in run_ids]
        return (
            spark.read.schema(_SCHEMAS[table]).parquet(*paths)
            if paths
            else create_literal_df(spark, [], _SCHEMAS[table])
        )

    def _write(self, df: DataFrame, run_id: str, table: str) -> DataFrame:
        df.write.parquet((self.folder / run_id / table).url)
        return self._read(table, [run_id])

    def _advance(self, **changes: object) -> None:
        state = replace(self.state, version=self.state.version + 1, **changes)
        _publish(self.folder, state)
        self.state = state


def drop_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    with_counts: bool = True,
) -> DataFrame:
    """Build a temporary index in scratch space and drop the corpus's frequent lines. See ``LineIndex.clean``."""
    shards = max(MIN_SHARDS, math.ceil(docs.count() / DOCUMENTS_PER_SHARD))
    with scratch_folder(docs.sparkSession, "line-index").staging() as folder:
        index = LineIndex.create(folder, min_documents, min_length, shards)
        index.insert(docs)
        return index.clean(docs, with_counts)


def _publish(folder: Location, state: IndexState) -> None:
    (folder / f"versions/{state.version:010}.json").create(json.dumps(asdict(state)))


def _sum_document_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("digest").agg(*named_columns(documents="sum(documents)"))


def _line_digests(text: bytes, min_length: int) -> Iterator[tuple[int, bytes]]:
    """Yield the index and digest of each line whose key has at least ``min_length`` code points.

    A code point takes at most four bytes, so long keys do not need to be decoded.
    """
    for line_index, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
        if len(key) >= 4 * min_length or len(key.decode()) >= min_length:
            yield line_index, xxhash.xxh3_128_digest(key)


def _distinct_document_digests(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one ``digest`` row for each distinct key in each document."""

    def extract_distinct_digests(batches: Batches) -> Batches:
        for _, texts in iter_text_batches(batches):
            digest_sets = (
                {digest for _, digest in _line_digests(text, min_length)}
                for text in texts
            )
            yield pa.record_batch(
                {
                    "digest": pa.array(
                        [key for keys in digest_sets for key in keys], pa.binary()
                    )
                }
            )

    return map_batches(
        select_id_and_text(docs), extract_distinct_digests, "digest binary"
    )


def _update_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply key changes to a shard's filter, building it from the exact keys if it is missing or overflows."""
    digests = _digest_array(keys["digest"])
    changes = keys["change"].to_numpy()
    shard_filter = None
    if len(stored):
        shard_filter = CuckooFilter.from_bytes(stored["buckets"][0].as_py())
        shard_filter.delete(digests[changes < 0])
        try:
            shard_filter.insert(digests[changes > 0])
        except FilterFullError:
            shard_filter = None
    shard_filter = shard_filter or CuckooFilter.of(digests[changes >= 0])
    return pa.table(
        {
            "shard": (stored if len(stored) else keys)["shard"][:1],
            "buckets": [shard_filter.to_bytes()],
        }
    )


def _digest_array(
    digests: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = DIGEST
) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), dtype)


def _find_candidate_lines(
    texts: list[bytes], filters: Filters, state: IndexState
) -> pa.RecordBatch:
    """Return ``row``, ``line`` and ``digest`` for the lines that may be frequent, in input order."""
    entries = [
        (row, *line)
        for row, text in enumerate(texts)
        for line in _line_digests(text, state.min_length)
    ]
    rows, lines, digests = zip(*entries) if entries else ((), (), ())
    columns = [
        pa.array(rows, pa.int32()),
        pa.array(lines, pa.int32()),
        pa.array(digests, pa.binary()),
    ]
    is_candidate = _may_be_frequent(
        np.frombuffer(b"".join(digests), DIGEST), filters, state.shards
    )
    return pa.record_batch(columns, ["row", "line", "digest"]).filter(is_candidate)


def _may_be_frequent(digests: np.ndarray, filters: Filters, shards: int) -> np.ndarray:
    is_candidate = np.zeros(len(digests), bool)
    shard_ids = digests["shard"] % shards
    order = np.argsort(shard_ids)
    for run in equal_runs(shard_ids[order]):
        indices = order[run]
        if (shard := int(shard_ids[indices[0]])) in filters:
            is_candidate[indices] = filters[shard] is None or filters[
                shard
            ].may_contain(digests[indices])
    return is_candidate
