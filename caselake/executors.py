"""Helpers for running this package's Python code on executors."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caselake.storage.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts = weakref.WeakSet()
_prepare_lock = Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it does not need to be installed there.

    Unless the session sets a limit, Arrow batches are capped at 4 MB to bound worker memory usage on long strings.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            scratch_dir = scratch_folder(spark, "code")
            archive = scratch_dir / f"{scratch_dir.url.rpartition('/')[2]}.zip"
            archive.create(_zip_package())
            spark.sparkContext.addPyFile(archive.url)
            _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` after making this package importable on the executors."""
    prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def _zip_package() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
