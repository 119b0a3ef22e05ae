"""The file ledger, which tracks the version of each landed file loaded into each raw table."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caselake.defaults import LAKE_URL, REPORT_TIME
from caselake.feeds import FEEDS, Feed
from caselake.functions.expressions import literal, named_columns
from caselake.functions.paths import file_stem, has_suffix, landed_key, unquote_etag
from caselake.functions.times import truncate_to_seconds
from caselake.operators.merge import merge_into
from caselake.operators.skew import lookup_join
from caselake.operators.stack import union_by_name
from caselake.sources.tables import TABLE_COLUMNS, read_raw_tables, read_table
from caselake.storage.scratch import materialize, temporary_results
from caselake.storage.table import TableMetadata, Table
from caselake.storage.warehouse import Warehouse

LEDGER_COLUMNS = TABLE_COLUMNS["file_ledger"]
LEDGER_KEY = ["table_name", "file_path"]

_SAME_CONTENT = (
    "coalesce(file_etag = entry.file_etag AND file_size = entry.file_size, false)"
)


def get_landed_files(
    objects_df: DataFrame, lake_url: str = LAKE_URL, feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Return the Parquet objects in the feeds' landing folders, with their target ``table_name`` and URL."""
    when_clauses = " ".join(
        f"WHEN startswith(object_key, {literal(feed.prefix)}) THEN '{feed.name}'"
        for feed in feeds
    )
    return objects_df.selectExpr(
        f"CASE {when_clauses} END AS table_name",
        f"concat({literal(lake_url)}, object_key) AS file_path",
        *[
            f"{unquote_etag(name)} AS {name}" if name == "file_etag" else name
            for name in objects_df.columns
        ],
    ).filter(f"table_name IS NOT NULL AND {has_suffix('object_key', '.parquet')}")


def get_loaded_files(ledger_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the ledger entries for one feed's raw table."""
    return ledger_df.filter(f"table_name = {literal(feed.name)}")


def _join_ledger_entries(
    files_df: DataFrame, ledger_df: DataFrame, how: str
) -> DataFrame:
    entries_df = ledger_df.selectExpr(
        *LEDGER_KEY, "struct(file_etag, file_size, last_modified) AS entry"
    )
    return files_df.join(entries_df, LEDGER_KEY, how)


def find_pending_files(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return landed files that are ``new``, or whose ETag or size has ``changed`` since they were loaded."""
    reason_expr = "if(entry IS NULL, 'new', 'changed') AS reason"
    pending_df = _join_ledger_entries(files_df, ledger_df, "left").filter(
        f"NOT {_SAME_CONTENT}"
    )
    return pending_df.selectExpr(
        *LEDGER_KEY, "file_etag", "file_size", "last_modified", reason_expr
    )


def find_modified_files(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return landed files that need hashing: those with no recorded ETag, or a different size or modified time."""
    is_unchanged = f"file_size = entry.file_size AND {truncate_to_seconds('last_modified')} = entry.last_modified"
    joined_df = _join_ledger_entries(files_df, ledger_df, "left")
    return joined_df.filter(
        f"entry.file_etag IS NULL OR ({is_unchanged}) IS NOT TRUE"
    ).drop("entry")


def update_modified_times(ledger: Table, files_df: DataFrame) -> None:
    """Update ``last_modified`` in the ledger for files whose non-null ETag and size still match their entry."""
    join_keys = [*LEDGER_KEY, "file_etag", "file_size"]
    mtimes_df = files_df.selectExpr(
        *join_keys, f"{truncate_to_seconds('last_modified')} AS new_time"
    )
    stale_df = (
        ledger.read()
        .join(mtimes_df, join_keys)
        .filter("NOT last_modified <=> new_time")
    )
    merge_into(
        ledger,
        stale_df.drop("last_modified").withColumnRenamed("new_time", "last_modified"),
        LEDGER_KEY,
    )


def reconcile(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Count files and bytes by table and state: ``new``, ``changed``, ``current`` or ``gone`` (deleted after load)."""
    state_expr = (
        "CASE WHEN entry IS NULL THEN 'new' WHEN object_key IS NULL THEN 'gone'"
        f" WHEN {_SAME_CONTENT} THEN 'current' ELSE 'changed' END"
    )
    return (
        _join_ledger_entries(files_df, ledger_df, "full")
        .groupBy("table_name", *named_columns(file_state=state_expr))
        .agg(
            *named_columns(
                files="count(*)",
                total_bytes="sum(coalesce(file_size, entry.file_size, 0))",
            )
        )
    )


def record_files(
    ledger: Table,
    files_df: DataFrame,
    clock: datetime,
    metadata: TableMetadata | None = None,
) -> None:
    """Upsert one ledger entry per file, including its ``rows_loaded``, in a single commit."""
    entries_df = files_df.selectExpr(
        *LEDGER_KEY,
        "file_etag",
        "file_size",
        f"{truncate_to_seconds('last_modified')} AS last_modified",
        f"{literal(clock)} AS processed_at",
        "coalesce(rows_loaded, 0L) AS rows_loaded",
    )
    merge_into(ledger, entries_df, LEDGER_KEY, notes=metadata)


def count_rows_per_file(raw_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the rows in each raw table by source file."""
    stems_df = union_by_name(
        df.selectExpr(f"'{feed.name}' AS table_name", "source_stem")
        for feed, df in raw_dfs.items()
    )
    return stems_df.groupBy("table_name", "source_stem").agg(
        *named_columns(rows_loaded="count(*)")
    )


def changed_files(
    spark: SparkSession, tables_dir: str, lake_url: str = LAKE_URL
) -> DataFrame:
    """Find the landed files that are new or have changed since they were loaded."""
    files_df = get_landed_files(read_table(spark, tables_dir, "lake_objects"), lake_url)
    return find_pending_files(files_df, read_table(spark, tables_dir, "file_ledger"))


def ledger_reconciliation(
    spark: SparkSession, tables_dir: str, lake_url: str = LAKE_URL
) -> DataFrame:
    """Reconcile the lake with the ledger, including loaded files that no longer exist."""
    files_df = get_landed_files(read_table(spark, tables_dir, "lake_objects"), lake_url)
    return reconcile(files_df, read_table(spark, tables_dir, "file_ledger"))


def ledger_upsert(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    clock: datetime = REPORT_TIME,
) -> DataFrame:
    """Upsert the pending files with their actual row counts and return the full ledger.

    If the warehouse has no ledger, it is initialized from the exported one.
    """
    ledger = Warehouse(spark, warehouse_dir).ledger
    if not ledger.exists():
        ledger.replace(read_table(spark, tables_dir, "file_ledger"))
    pending_df = changed_files(spark, tables_dir).selectExpr(
        "*", f"{file_stem('file_path')} AS source_stem"
    )
    with temporary_results(spark):
        counts_df = materialize(count_rows_per_file(read_raw_tables(spark, tables_dir)))
        record_files(
            ledger,
            materialize(
                lookup_join(pending_df, counts_df, ["table_name", "source_stem"])
            ),
            clock,
        )
    return ledger.read()


def load_row_counts(
    spark: SparkSession, tables_dir: str, lake_url: str = LAKE_URL
) -> DataFrame:
    """Count each file's rows in the raw tables and check the row count of its latest load against the ledger."""
    agg_cols = named_columns(
        versions="count(*)",
        rows_in_table="sum(count)",
        rows_last_loaded="max_by(count, struct(load_timestamp IS NULL, load_timestamp))",
    )
    ledger_df = read_table(spark, tables_dir, "file_ledger")
    return union_by_name(
        raw_df.groupBy("source_stem", "load_timestamp")
        .count()
        .groupBy(
            "source_stem",
            *named_columns(file_path=landed_key(lake_url + feed.prefix, "source_stem")),
        )
        .agg(*agg_cols)
        .join(get_loaded_files(ledger_df, feed), "file_path", "left")
        .selectExpr(
            f"'{feed.name}' AS table_name",
            "source_stem",
            "versions",
            "rows_in_table",
            "rows_last_loaded",
            "rows_loaded AS rows_recorded",
            "rows_loaded <=> rows_last_loaded AS agrees",
        )
        for feed, raw_df in read_raw_tables(spark, tables_dir).items()
    )
