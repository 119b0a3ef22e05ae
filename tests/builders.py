"""Helpers for building synthetic test rows and files."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from caselake.feeds import Feed
from caselake.functions.expressions import to_ddl
from caselake.sources.listing import StoredFile, list_files, to_stored_files
from caselake.sources.literals import create_literal_df
from caselake.storage.location import Location

# Disable automatic broadcast joins to get the same plans as for large tables.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def day(day_of_month: int, hour: int = 0) -> datetime:
    """Return a timestamp in January 2026."""
    return datetime(2026, 1, day_of_month, hour)


def make_raw_df(spark: SparkSession, feed: Feed, *records: Mapping) -> DataFrame:
    """Build a DataFrame with the feed's raw schema, filling missing columns with null."""
    return create_literal_df(
        spark,
        [map(record.get, feed.raw_columns) for record in records],
        to_ddl(feed.raw_columns),
    )


def write_files(root: Path, files: Mapping[str, str]) -> Path:
    for key, text in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(text.encode())
    return root


def write_and_list_files(
    spark: SparkSession, root: Path, files: Mapping[str, str]
) -> list[StoredFile]:
    return to_stored_files(
        list_files(Location(spark, write_files(root, files))).collect()
    )


def snapshot_mtimes(root: Path) -> dict[Path, int]:
    """Return the modification time of every file under root, for asserting that nothing was written."""
    return {file: file.stat().st_mtime_ns for file in root.rglob("*") if file.is_file()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_writes() -> Iterator[ContextVar]:
    """Record the physical plan of each Parquet write. Set the yielded ContextVar to a list to collect the plans."""
    plans = ContextVar("plans")
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args) -> None:
        plans.get([]).append(physical_plan(writer._df))
        original_write(writer, *args)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans
