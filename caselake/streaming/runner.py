"""Helpers for reading file streams and running checkpointed streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from caselake.feeds import Feed
from caselake.functions.expressions import to_ddl
from caselake.session import session_settings
from caselake.sources.listing import FILES_PER_BATCH
from caselake.storage.location import Location
from caselake.storage.table import TableMetadata

# Arbitrarily late rows are accepted, so state never expires. RocksDB keeps it on disk rather than on the heap, and
# changelog checkpointing saves only each batch's changes. Row count tracking is off because it costs a read per write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    source_dir: Location, file_format: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream files recursively from a directory, regardless of their modification time."""
    # Use a glob pattern so the directory does not have to exist before the first file arrives.
    parent, _, name = source_dir.exact.rpartition("/")
    pattern = parent + "/{" + name.replace(",", "\\,") + "}"
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    return source_dir.spark.readStream.load(pattern, file_format, schema, **options)


def read_raw_stream(
    spark: SparkSession,
    feed: Feed,
    source_dir: object,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a feed's raw rows from the Parquet files arriving in a directory."""
    return read_file_stream(
        Location(spark, source_dir),
        "parquet",
        to_ddl(feed.raw_columns),
        files_per_batch,
    )


@dataclass(frozen=True)
class Runner:
    """Runs a streaming query with the given checkpoint, trigger and state settings.

    Attributes:
        checkpoint_dir: Shared checkpoint directory. Restarting with the same directory resumes the query.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If set, the query runs in the
            background. Otherwise, the call blocks until all available data has been processed.
        partitions: Number of state partitions. Defaults to the session's shuffle partition count and is fixed
            when the query first starts.
    """

    checkpoint_dir: object
    interval: str | None = None
    partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with session_settings(spark, {**STATE_SETTINGS, **shuffle_conf}):
            query = (
                writer.option("checkpointLocation", str(self.checkpoint_dir))
                .trigger(**trigger)
                .start()
            )
        if not self.interval:
            query.awaitTermination()
        return query

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, TableMetadata], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each micro-batch and its commit marker. The last batch may be replayed on restart.

        To make a write idempotent, check for the marker with ``Table.has`` first, then commit it as table metadata.
        """
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so it is stable across restarts.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch_fn(batch_df, {f"last batch of {query_id}": batch_id})

        return self.start(
            spark,
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )
