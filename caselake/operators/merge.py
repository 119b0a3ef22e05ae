"""Merge and upsert incremental data into target tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from caselake.functions.expressions import column_list, literal, named_columns, quoted
from caselake.operators.key_filter import (
    count_matching,
    keep_bloom_matches,
    drop_bloom_matches,
)
from caselake.operators.latest import latest_per_key
from caselake.operators.skew import fits_broadcast, lookup_join
from caselake.operators.stack import union_by_name
from caselake.storage.scratch import materialized
from caselake.storage.table import DATA_FILE_PATH_SQL, TableMetadata, Table


class MergeCounts(NamedTuple):
    """The number of rows updated and inserted by a merge."""

    updated: int
    inserted: int


def filter_above_high_water_mark(
    df: DataFrame, target_df: DataFrame, time_column: str
) -> DataFrame:
    """Return the rows strictly newer than the maximum ``time_column`` in ``target_df``, or all rows if it has none.

    The high-water mark is collected once and inlined as a literal, so scans of ``df`` can skip older row groups.
    """
    high_water_mark = target_df.selectExpr(f"max({quoted(time_column)})").collect()[0][
        0
    ]
    return (
        df
        if high_water_mark is None
        else df.filter(f"{quoted(time_column)} > {literal(high_water_mark)}")
    )


def merge_into(
    table: Table,
    delta: DataFrame,
    keys: Sequence[str],
    latest_by: str | None = None,
    notes: TableMetadata | Callable[[MergeCounts], TableMetadata] | None = None,
) -> int:
    """Upsert ``delta`` into ``table`` like a SQL ``MERGE``: update matched rows, insert the rest and never delete.

    Every target row with a matched key is updated, including duplicates, and all delta rows for a new key are
    inserted. Multiple delta rows for an existing key raise an error, unless ``latest_by`` names a time column to
    deduplicate by. The first merge creates the table. Returns the number of rows updated.

    Args:
        notes: Metadata to commit with the rows, or a function that builds it from the merge counts.
    """

    def resolve_metadata(
        num_updated: int, count_inserted: Callable[[], int]
    ) -> TableMetadata | None:
        return (
            notes(MergeCounts(num_updated, count_inserted()))
            if callable(notes)
            else notes
        )

    with _find_overlap(table, delta, keys) as overlap:
        if overlap is None:
            if notes or not table.exists() or not delta.isEmpty():
                table.append(delta, resolve_metadata(0, delta.count))
            return 0
        if latest_by:
            updates_df = latest_per_key(overlap.candidates(delta), keys, latest_by)
        else:
            updates_df = _require_single_row_per_key(overlap.inside(delta), keys)
        upserts_df = overlap.outside(delta).unionByName(
            overlap.per_stored_row(updates_df)
        )
        overlap.replace_by(
            upserts_df,
            resolve_metadata(overlap.size, lambda: overlap.count_outside(delta)),
        )
        return overlap.size


def upsert_latest(
    table: Table, df: DataFrame, keys: Sequence[str], time_column: str
) -> None:
    """Upsert ``df`` into ``table``, keeping the latest row per key. Keys must not be null.

    An older row never replaces a newer one, so calls are idempotent and order-independent.
    """
    with _find_overlap(table, df, keys) as overlap:
        if overlap is None:
            table.append(latest_per_key(df, keys, time_column))
        else:
            overlap.replace_by(
                latest_per_key(
                    df.unionByName(overlap.inside(overlap.file_rows)), keys, time_column
                )
            )


def _require_single_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_columns = column_list(name for name in df.columns if name not in keys)
    error_expr = f"raise_error(concat('several delta rows match ', to_json(struct({column_list(keys)}))))"
    agg_columns = named_columns(
        _row=f"if(count(*) > 1, {error_expr}, first(struct({value_columns})))"
    )
    return df.groupBy(*keys).agg(*agg_columns).selectExpr(*keys, "_row.*")


@dataclass(frozen=True)
class _Overlap:
    """The target rows whose keys appear in a delta.

    They are found with one filtered scan of the key columns; later steps read only the affected files. If the
    matched keys are too large to broadcast, only rows that pass a Bloom filter are shuffled for the exact join.

    Attributes:
        counts: The matched keys with their row ``count``, one row per key and file.
        rows_per_file: The number of matched rows in each affected file, by file name.
    """

    table: Table
    keys: list[str]
    counts: DataFrame
    rows_per_file: dict[str, int]

    @property
    def size(self) -> int:
        return sum(self.rows_per_file.values())

    @cached_property
    def matched(self) -> DataFrame:
        return self.counts.select(*self.keys)

    @cached_property
    def file_rows(self) -> DataFrame:
        return self.table.read(self.rows_per_file)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows of ``df`` with a matched key, plus any Bloom filter false positives."""
        if fits_broadcast(self.matched):
            return df.join(self.matched, self.keys, "left_semi")
        return keep_bloom_matches(df, self.matched, self.keys, self.size)

    def inside(self, df: DataFrame) -> DataFrame:
        candidates = self.candidates(df)
        return (
            candidates
            if fits_broadcast(self.matched)
            else lookup_join(candidates, self.matched, self.keys, "left_semi")
        )

    def outside(self, df: DataFrame) -> DataFrame:
        return union_by_name(self._parts_outside(df))

    def count_outside(self, df: DataFrame) -> int:
        counts_df = self.candidates(df.select(*self.keys)).groupBy(*self.keys).count()
        (num_matched,) = (
            counts_df.join(self.matched, self.keys, "left_semi")
            .selectExpr("sum(count)")
            .collect()[0]
        )
        return df.count() - (num_matched or 0)

    def per_stored_row(self, df: DataFrame) -> DataFrame:
        """Replicate each row of ``df`` once per matching target row. Keys in ``df`` must be unique."""
        joined_df = self.counts.select(
            *self.keys, *named_columns(_copies="int(count)")
        ).join(df, self.keys)
        return joined_df.selectExpr(
            "*", "explode(array_repeat(true, _copies)) AS _copy"
        ).drop("_copies", "_copy")

    def replace_by(self, df: DataFrame, notes: TableMetadata | None = None) -> None:
        """Rewrite the affected files, replacing the matched rows with ``df``."""
        unshuffled_df, *shuffled_dfs = self._parts_outside(self.file_rows)
        self.table.rewrite(
            self.rows_per_file,
            union_by_name([*shuffled_dfs, df]),
            notes,
            carried=unshuffled_df,
        )

    def _parts_outside(self, df: DataFrame) -> list[DataFrame]:
        """Return the unmatched rows in parts: those found without a shuffle, then any Bloom filter false positives."""
        if fits_broadcast(self.matched):
            return [df.join(self.matched, self.keys, "left_anti")]
        false_positives_df = lookup_join(
            self.candidates(df), self.matched, self.keys, "left_anti"
        )
        return [
            drop_bloom_matches(df, self.matched, self.keys, self.size),
            false_positives_df,
        ]


@contextmanager
def _find_overlap(
    table: Table, delta: DataFrame, keys: Sequence[str]
) -> Iterator[_Overlap | None]:
    if not table.was_written():
        yield None
        return
    target_df = table.read().selectExpr(*keys, f"{DATA_FILE_PATH_SQL} AS _file")
    with materialized(count_matching(target_df, delta, keys)) as matched_df:
        rows_per_file = dict(matched_df.groupBy("_file").sum("count").collect())
        yield (
            _Overlap(table, list(keys), matched_df, rows_per_file)
            if rows_per_file
            else None
        )
