"""Streaming ingestion and deduplication of call logs."""

import json
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caselake.operators.conform import LOAD_TIME_COLUMN, with_load_timestamp
from caselake.sources.feed_sources import CallLogFiles
from caselake.sources.listing import (
    FILES_PER_BATCH,
    INPUT_COLUMN,
    StoredFile,
    iter_batches,
)
from caselake.storage.location import Location
from caselake.storage.scratch import temporary_results
from caselake.storage.table import TableMetadata, Table
from caselake.streaming.runner import Runner, read_file_stream

_NOTIFICATION_SCHEMA = "file_key string, file_size bigint, file_url string"

# Deduplication key for call records, independent of the source file or load.
CALL_RECORD_COLUMNS = (
    "call_id",
    "customer_id",
    "complaint_category",
    "agent_id",
    "call_start_time",
    "call_end_time",
    "resolution_status",
)


def ingest_call_logs(
    source: CallLogFiles,
    landing: Table,
    runner: Runner,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Conform each new call log file to the feed schema and append it to ``landing`` exactly once.

    The query streams file notifications because Spark's file source requires the same header in every file
    and skips some file names. The files in each notification are then read the same way as in the daily extract.
    """
    landing.create(
        {
            **source.feed.landed_columns,
            LOAD_TIME_COLUMN: "timestamp_ntz",
            "file_key": "string",
        }
    )
    notification_dir = landing.location / "notices"
    _write_file_notifications(source, notification_dir, files_per_batch)
    stream = read_file_stream(
        notification_dir, "json", _NOTIFICATION_SCHEMA, files_per_batch=1
    )
    if runner.interval:
        # Emit a heartbeat row on every trigger so the source is polled even when no notifications are pending.
        heartbeats = (
            source.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        stream = stream.unionByName(
            heartbeats.selectExpr("string(NULL) AS file_key"), allowMissingColumns=True
        )

    def process_batch(batch_df: DataFrame, commit_marker: TableMetadata) -> None:
        new_files = batch_df.dropna().collect()
        if new_files and not landing.has(commit_marker):
            with temporary_results(source.spark):
                calls = with_load_timestamp(
                    source.read(new_files), datetime.now(UTC).replace(tzinfo=None)
                )
                landing.append(
                    calls.withColumnRenamed(INPUT_COLUMN, "file_key"), commit_marker
                )
        if runner.interval:
            _write_file_notifications(source, notification_dir, files_per_batch)

    return runner.for_each_batch(stream, process_batch)


def _write_file_notifications(
    source: CallLogFiles, notification_dir: Location, files_per_batch: int
) -> None:
    """Write notifications for source files that do not have one yet. Each notification is written atomically."""
    with temporary_results(source.spark):
        files = source.inputs().select(*StoredFile._fields)
        if notification_dir.exists():
            files = files.join(
                source.spark.read.json(notification_dir.exact, _NOTIFICATION_SCHEMA),
                "file_key",
                "left_anti",
            )
        for batch in iter_batches(files, files_per_batch):
            (notification_dir / f"{uuid.uuid4().hex}.json").create(
                "\n".join(json.dumps(file.asDict()) for file in batch)
            )


def deduplicate_calls(
    calls: DataFrame, output_dir: object, runner: Runner
) -> StreamingQuery:
    """Append deduplicated call records to a Parquet directory. A status change counts as a new record."""
    deduped_df = (
        calls.filter("call_id IS NOT NULL")
        .select(*CALL_RECORD_COLUMNS)
        .dropDuplicates()
    )
    return runner.start(
        calls.sparkSession,
        deduped_df.writeStream.format("parquet").option("path", str(output_dir)),
    )
