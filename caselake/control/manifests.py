"""Load manifests: JSON documents ``{"entries": [{"url", "mandatory", "meta"}]}`` that list the files in a load."""

import hashlib
import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from caselake.control.ledger import changed_files
from caselake.defaults import LAKE_URL, REPORT_TIME
from caselake.executors import Batches, map_batches
from caselake.functions.expressions import literal, named_columns
from caselake.functions.paths import strip_prefix, url_bucket
from caselake.functions.times import whole_days_between
from caselake.operators.skew import lookup_join
from caselake.sources.literals import create_literal_df, with_mapped_column
from caselake.sources.tables import read_table
from caselake.storage.lake import Lake
from caselake.storage.location import Location
from caselake.storage.scratch import Materializer, materialize, workspace

MANIFEST_PREFIX = "temp_manifests_folder/"
RETENTION = timedelta(days=7)
ENTRIES_PER_CHUNK = 10_000


def write_batch_manifest(root: Location, name: str, files: Iterable[Row]) -> Location:
    """Write the manifest for a batch of pending files, unless an interrupted run already wrote it.

    The manifest includes each file's ETag and modified time, so the ledger update can be completed from it alone.
    """
    entries = [
        {
            "url": file.file_path,
            "mandatory": True,
            "meta": {
                "content_length": file.file_size,
                "etag": file.file_etag,
                "last_modified": file.last_modified.isoformat(),
            },
        }
        for file in sorted(files, key=lambda file: file.file_path)
    ]
    manifest_json = json.dumps({"entries": entries})
    fingerprint = hashlib.md5(manifest_json.encode(), usedforsecurity=False).hexdigest()
    manifest = root / f"{MANIFEST_PREFIX}manifest_{name}_{fingerprint}.json"
    if not manifest.exists():
        manifest.create(manifest_json)
    return manifest


def read_manifest(manifest: Location) -> list[dict]:
    """Read a manifest and return its entries."""
    return json.loads(manifest.read_bytes()).get("entries") or []


def write_manifests(
    pending_df: DataFrame, root: Location, entries_per_chunk: int = ENTRIES_PER_CHUNK
) -> DataFrame:
    """Write one manifest per table for any number of pending files, and return the entries with their manifest key.

    Entries are sorted, numbered and serialized in parallel. Each manifest is a single document named by a hash of
    its ordered URLs, so the final step needs one task per table. Only the serialized chunks stream through that task.
    """
    entry_json = "to_json(struct(url, mandatory, struct(content_length) AS meta))"
    sorted_entries = (
        f"sort_array(collect_list(struct(entry_no, url, {entry_json} AS entry)))"
    )
    is_first = "min(entry_no) = 1"
    is_last = "bool_or(is_last)"
    agg_cols = named_columns(
        urls=rf"concat(if({is_first}, '[\'', ', \''), array_join({sorted_entries}.url, '\', \''), if({is_last}, '\']', '\''))",
        entries=f"""concat(
            if({is_first}, '{{"entries": [', ''), array_join({sorted_entries}.entry, ','), if({is_last}, ']}}', ','))""",
    )
    with workspace(
        pending_df.sparkSession
    ) as materializer, root.staging() as staging_dir:
        entries_df = materialize(_number_entries(pending_df, materializer), "entries")
        chunks_df = materializer(
            entries_df.groupBy(
                "table_name", *named_columns(chunk=f"entry_no DIV {entries_per_chunk}")
            ).agg(*agg_cols)
        )
        sorted_df = chunks_df.repartition("table_name").sortWithinPartitions(
            "table_name", "chunk"
        )
        digests_df = map_batches(
            sorted_df.select("table_name", "urls"),
            _compute_fingerprints,
            "table_name string, digest string",
        )
        manifest_keys = {
            table: f"{MANIFEST_PREFIX}manifest_{digest[:8]}.json"
            for table, digest in digests_df.collect()
        }
        writer = sorted_df.select("table_name", "entries").write.options(
            maxRecordsPerFile=0, compression="none"
        )
        writer.partitionBy("table_name").text(staging_dir.url)
        for table, key in manifest_keys.items():
            partition_dir = staging_dir / f"table_name={table}"
            (part_file,) = partition_dir.names()
            (root / key).set_aside(root)
            (partition_dir / part_file).move_to(root / key)
    return with_mapped_column(
        entries_df.drop("is_last"),
        "table_name",
        manifest_keys,
        "manifest_key",
        "string",
    )


def _number_entries(pending_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Number each table's entries in URL order, using row numbers per range partition plus cumulative offsets."""
    files_df = pending_df.select(
        "table_name", "file_path", "file_size"
    ).repartitionByRange("table_name", "file_path")
    partitioned_df = materializer(
        files_df.selectExpr("*", "spark_partition_id() AS part")
    )
    offsets, totals = [], Counter()
    for table, partition_id, count in sorted(
        partitioned_df.groupBy("table_name", "part").count().collect()
    ):
        offsets.append((table, partition_id, totals[table]))
        totals[table] += count
    schema = "table_name string, part int, start bigint, total bigint"
    offsets_df = create_literal_df(
        pending_df.sparkSession, [(*row, totals[row[0]]) for row in offsets], schema
    )
    numbered_df = partitioned_df.join(offsets_df, ["table_name", "part"]).selectExpr(
        "*",
        "start + row_number() OVER (PARTITION BY table_name, part ORDER BY file_path) AS entry_no",
    )
    entry_exprs = (
        "file_path AS url",
        "true AS mandatory",
        "file_size AS content_length",
    )
    return numbered_df.selectExpr(
        "table_name", "entry_no", *entry_exprs, "entry_no = total AS is_last"
    )


def _compute_fingerprints(batches: Batches) -> Batches:
    """Compute the MD5 of each table's ``['url1', 'url2']`` string. Input must be sorted by table and chunk."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for table, table_chunks in groupby(chunks, lambda chunk: chunk["table_name"]):
        digest = hashlib.md5(usedforsecurity=False)
        for chunk in table_chunks:
            digest.update(chunk["urls"].encode())
        yield pa.record_batch({"table_name": [table], "digest": [digest.hexdigest()]})


def explode_manifest_entries(manifests_df: DataFrame) -> DataFrame:
    """Explode manifests into one row per entry, numbered from 1. ``mandatory`` defaults to false."""
    return manifests_df.selectExpr(
        "manifest_key", "posexplode(entries) AS (position, entry)"
    ).selectExpr(
        "manifest_key",
        "position + 1 AS entry_no",
        "entry.url AS url",
        "coalesce(entry.mandatory, false) AS mandatory",
    )


def verify_urls(
    df: DataFrame, objects_df: DataFrame, lake_url: str = LAKE_URL
) -> DataFrame:
    """Validate each ``url``, adding a ``verdict`` and the size of the referenced object.

    The verdict is the first match among ``bad_scheme``, ``wrong_bucket``, ``missing`` and ``ok``.
    """
    scheme, _, bucket_path = lake_url.partition("://")
    verdict_expr = (
        f"CASE WHEN startswith(url, {literal(scheme + '://')}) IS NOT TRUE THEN 'bad_scheme'"
        f" WHEN {url_bucket('url')} != {literal(bucket_path.partition('/')[0])} THEN 'wrong_bucket'"
        " WHEN is_listed THEN 'ok' ELSE 'missing' END"
    )
    keyed_df = df.selectExpr("*", f"{strip_prefix('url', lake_url)} AS object_key")
    lookup_df = objects_df.selectExpr("object_key", "true AS is_listed", "file_size")
    return lookup_join(keyed_df, lookup_df, ["object_key"]).selectExpr(
        *df.columns, f"{verdict_expr} AS verdict", "file_size"
    )


def find_expired_manifests(
    objects_df: DataFrame, clock: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Return the manifests in an object listing that were last modified more than ``retention`` before ``clock``."""
    manifests_df = objects_df.filter(
        f"startswith(object_key, {literal(MANIFEST_PREFIX)})"
    )
    expired_df = manifests_df.filter(f"last_modified < {literal(clock - retention)}")
    age_expr = whole_days_between("last_modified", literal(clock))
    return expired_df.selectExpr(
        "object_key", "file_size", "last_modified", f"{age_expr} AS age_days"
    )


def manifest_build(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write one load manifest per table for its pending files, named by a fingerprint of their URLs."""
    return write_manifests(changed_files(spark, tables_dir), Lake(spark, lake_dir).root)


def verify_manifest_urls(
    spark: SparkSession, tables_dir: str, lake_url: str = LAKE_URL
) -> DataFrame:
    """Check that every URL in the stored manifests points to an existing object in the lake."""
    entries_df = explode_manifest_entries(
        read_table(spark, tables_dir, "load_manifests")
    ).drop("mandatory")
    return verify_urls(
        entries_df, read_table(spark, tables_dir, "lake_objects"), lake_url
    )


def expired_manifests(
    spark: SparkSession, tables_dir: str, clock: datetime = REPORT_TIME
) -> DataFrame:
    """List the manifests that are past their retention period, without deleting them."""
    return find_expired_manifests(read_table(spark, tables_dir, "lake_objects"), clock)
