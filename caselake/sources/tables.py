"""Read input tables for jobs that take a ``tables_dir``.

``tables_dir`` is a folder of exported tables, each stored as ``<name>.parquet``. Jobs that read only the raw tables
and the ledger also accept a warehouse folder.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from caselake.feeds import FEEDS, Feed
from caselake.functions.expressions import to_ddl
from caselake.storage.location import Location
from caselake.storage.table import Table

MANIFEST_ENTRIES_TYPE = "array<struct<url: string, mandatory: boolean, meta: struct<content_length: bigint>>>"

TABLE_COLUMNS = {
    **{
        f"raw_{feed.name}": {**feed.raw_columns, "source_stem": "string"}
        for feed in FEEDS
    },
    "source_lines": {"file_key": "string", "line_no": "bigint", "content": "string"},
    "source_times": {
        "input_name": "string",
        "column_name": "string",
        "row_no": "bigint",
        "raw_text": "string",
    },
    "agent_sheet": {"row_no": "bigint", "cells": "array<string>"},
    "lake_objects": {
        "object_key": "string",
        "file_size": "bigint",
        "last_modified": "timestamp_ntz",
        "file_etag": "string",
    },
    "file_ledger": {
        "table_name": "string",
        "file_path": "string",
        "file_etag": "string",
        "file_size": "bigint",
        "last_modified": "timestamp_ntz",
        "processed_at": "timestamp_ntz",
        "rows_loaded": "bigint",
    },
    "load_manifests": {"manifest_key": "string", "entries": MANIFEST_ENTRIES_TYPE},
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from ``tables_dir``, using its declared schema, if any, to avoid a schema inference job."""
    folder = Location(spark, tables_dir)
    export_location = folder / f"{name}.parquet"
    if (
        not export_location.exists()
        and (
            warehouse_table := Table(folder / "raw" / name.removeprefix("raw_"))
        ).exists()
    ):
        return warehouse_table.read().select(*TABLE_COLUMNS[name])
    reader = (
        spark.read.schema(to_ddl(TABLE_COLUMNS[name]))
        if name in TABLE_COLUMNS
        else spark.read
    )
    return reader.parquet(export_location.exact)


def read_raw(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw table."""
    return read_table(spark, tables_dir, f"raw_{feed.name}")


def read_raw_tables(
    spark: SparkSession, tables_dir: str, feeds: Iterable[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Read the raw table for each of the given feeds."""
    return {feed: read_raw(spark, tables_dir, feed) for feed in feeds}
