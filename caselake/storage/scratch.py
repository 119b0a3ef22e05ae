"""Shared scratch space, which outlives any executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caselake.sources.literals import create_literal_df
from caselake.storage.location import Location

Materializer = Callable[[DataFrame], DataFrame]

ROWS_PER_PAGE = 20_000

_temporary_folder: ContextVar[Location | None] = ContextVar(
    "temporary_folder", default=None
)


@cache
def _local_scratch_root() -> tempfile.TemporaryDirectory:
    """A folder of this process's own, which goes when the process ends."""
    return tempfile.TemporaryDirectory(prefix="caselake-", ignore_cleanup_errors=True)


def _shared_root(spark: SparkSession) -> Location:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{_local_scratch_root().name}"
    return Location(spark, root)


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """A path that nobody has used yet, below the shared folder that ``spark.checkpoint.dir`` names."""
    return _shared_root(spark) / f"{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Compute ``rows`` once into scratch Parquet and read them back.

    This cuts the lineage, survives the loss of executors and tells the optimizer how large the rows are.
    """
    return _write_and_read_back(rows, _result_folder(rows.sparkSession, label))


def spool_rows(
    spark: SparkSession, rows: Iterable[Iterable], schema: str | StructType
) -> DataFrame:
    """Rows that the program produces, such as a listing. More than a page go to scratch space, a page at a time."""
    pages = batched(rows, ROWS_PER_PAGE)
    first = next(pages, ())
    if len(first) < ROWS_PER_PAGE:
        return create_literal_df(spark, first, schema)
    folder = _result_folder(spark, "pages")
    for page in chain([first], pages):
        create_literal_df(spark, page, schema).coalesce(1).write.mode("append").parquet(
            folder.url
        )
    return spark.read.schema(schema).parquet(folder.exact)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Release whatever is materialized within a block, also by the functions that it calls, when the block ends."""
    with _shared_root(spark).staging() as folder:
        outer = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(outer)


def self_contained(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame store its result, and release all the tables that it needed on the way."""

    @wraps(function)
    def stored(rows: DataFrame, *arguments: object, **options: object) -> DataFrame:
        folder = _result_folder(rows.sparkSession, function.__name__.strip("_"))
        with temporary_results(rows.sparkSession):
            return _write_and_read_back(function(rows, *arguments, **options), folder)

    return stored


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """A function like ``materialize`` for the steps of one computation. Its tables go when the block ends."""
    with _shared_root(spark).staging() as folder:
        yield lambda rows: _write_and_read_back(rows, folder / uuid.uuid4().hex)


@contextmanager
def materialized(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but only for the length of a block, so that a job that never ends leaves nothing.

    Args:
        partition_by: A column whose values get files of their own, so that a filter on it reads only those.
    """
    with _shared_root(rows.sparkSession).staging() as folder:
        yield _write_and_read_back(rows, folder / "rows", partition_by)


def _result_folder(spark: SparkSession, label: str) -> Location:
    return (
        _temporary_folder.get() or _shared_root(spark)
    ) / f"{label}-{uuid.uuid4().hex}"


def _write_and_read_back(
    rows: DataFrame, folder: Location, partition_by: str | None = None
) -> DataFrame:
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(folder.url)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.exact)
