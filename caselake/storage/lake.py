"""The landing lake: one Parquet output per extracted input.

An output has the key ``raw_datas/<folder>/<stem>.parquet``. This module writes outputs as folders of part files, so
that multiple tasks can write one large input. Single files written by other tools also count as outputs.
"""

import io
import json
import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caselake.feeds import Feed
from caselake.functions.expressions import to_ddl, named_columns, quoted
from caselake.functions.paths import has_suffix
from caselake.operators.conform import ERROR_COLUMN, LOAD_TIME_COLUMN
from caselake.operators.stack import union_by_name
from caselake.session import parallel_map
from caselake.sources.content_tags import with_etags
from caselake.sources.listing import (
    FILE_URL,
    INPUT_COLUMN,
    iter_batches,
    list_files,
    load_files,
)
from caselake.sources.literals import create_literal_df, with_mapped_column
from caselake.storage.location import UNFINISHED, Location
from caselake.storage.scratch import scratch_folder

_SUFFIX = ".parquet"
_STEMS_FILE = "_stems.json"
_HEADER_FILE = "_header.json"
# Paths that are not landed data: in-progress writes, and marker and metadata files inside an output.
_INTERNAL_PATH_PATTERN = re.compile(rf"(?:^|/)(?:{UNFINISHED})\Z|(?i:\.parquet)/[_.]")
_PARQUET_GLOB = "*.[pP][aA][rR][qQ][uU][eE][tT]"
_OBJECT_KEY = r"regexp_replace(file_key, r'(?is)(?<=\.parquet)/.*', '') AS object_key"


class LandingResult(NamedTuple):
    """The result of landing one input: its row count, or the error that caused it to be rejected."""

    rows: int
    fault: str | None = None


class Lake:
    """A landing lake at ``root``. Defaults to a new, empty lake in scratch space."""

    def __init__(self, spark: SparkSession, root: object | None = None):
        self.spark = spark
        self.root = (
            scratch_folder(spark, "lake") if root is None else Location(spark, root)
        )
        self.url = self.root.url + "/"

    def output(self, feed: Feed, stem: str) -> Location:
        return self.root / f"{feed.prefix}{stem}{_SUFFIX}"

    def files(self, prefixes: Iterable[str], store_tags: bool = False) -> DataFrame:
        """List the files under the prefixes, each with the ``object_key`` of the output it belongs to."""
        return list_files(
            self.root, prefixes, _INTERNAL_PATH_PATTERN.search, store_tags
        ).selectExpr("*", _OBJECT_KEY)

    def objects(self, prefixes: Iterable[str]) -> DataFrame:
        """List the objects under the prefixes, treating an output's part files as one object."""
        return aggregate_objects(self.files(prefixes))

    def land(
        self,
        feed: Feed,
        rows: DataFrame,
        stems: Mapping[str, str],
        refresh: bool = False,
        headers: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, LandingResult]:
        """Write a batch of inputs in a single job and publish the valid ones.

        All rows are written to a hidden staging folder, then each output is moved into place as a whole. This way
        each input is parsed only once, and neither an error nor an interruption leaves a partial output.

        Args:
            rows: The records, with the input name in ``INPUT_COLUMN``. A non-null ``ERROR_COLUMN`` rejects that input.
            stems: The output stem of every input, including those without records.
            refresh: Move an existing output to ``superseded/`` instead of failing.
            headers: Per-input column names, later returned by ``read_source_header``. ``rows`` has the batch's columns.
        """
        input_indices = {name: index for index, name in enumerate(stems)}
        with (self.root / feed.prefix).staging() as staging:
            write_results = _write_inputs(
                with_mapped_column(
                    rows, INPUT_COLUMN, input_indices, "input no", "int"
                ).drop(INPUT_COLUMN),
                staging,
            )
            (staging / _STEMS_FILE).create(json.dumps(list(stems.values())))

            def publish(input_name: str) -> LandingResult:
                result = write_results.get(input_indices[input_name], LandingResult(0))
                if result.fault:
                    return LandingResult(0, result.fault)
                staged = _get_staged_location(staging, input_indices[input_name])
                output = self.output(feed, stems[input_name])
                if not result.rows:
                    (staged / f"part-empty{_SUFFIX}").create(
                        _empty_parquet(rows.drop(INPUT_COLUMN, ERROR_COLUMN).schema)
                    )
                if headers:
                    (staged / _HEADER_FILE).create(json.dumps(headers[input_name]))
                if refresh:
                    output.set_aside(self.root)
                self._move(staged, output)
                return result

            return dict(zip(stems, parallel_map(self.spark, publish, stems)))

    def _move(self, staged: Location, output: Location) -> None:
        try:
            staged.move_to(output)
        except FileExistsError:
            raise
        except Exception:
            output.set_aside(self.root)
            raise

    def recover(self, feed: Feed) -> None:
        """Archive outputs that a killed run only partially moved, so that they are landed again.

        This can happen on object stores, which move a folder one file at a time.
        """
        for staging in (self.root / feed.prefix).abandoned_staging():
            if (staging / _STEMS_FILE).exists():
                for input_index, stem in enumerate(
                    json.loads((staging / _STEMS_FILE).read_bytes())
                ):
                    if _get_staged_location(staging, input_index).exists():
                        self.output(feed, stem).set_aside(self.root)
                (staging / _STEMS_FILE).move_to(staging / "_recovered")

    def read(self, feed: Feed, schema: Mapping[str, str] | None = None) -> DataFrame:
        """Read all landed data for a feed, using ``schema`` or the feed's columns, with each row's ``source_stem``."""
        schema = schema or feed.landed_columns
        columns = {**schema, LOAD_TIME_COLUMN: "timestamp_ntz"}
        outputs_df = self.objects([feed.prefix]).where(
            f"file_size > 0 AND {has_suffix('object_key', _SUFFIX)}"
        )
        url_batches = (
            [self.url + output.object_key for output in batch]
            for batch in iter_batches(outputs_df)
        )
        batch_dfs = [
            read_outputs(self.spark, urls, columns if schema else None)
            for urls in url_batches
        ]
        if not batch_dfs:
            return create_literal_df(
                self.spark, [], to_ddl({**columns, "source_stem": "string"})
            )
        return union_by_name(batch_dfs, fill_missing=True).drop("source_file")


def aggregate_objects(files_df: DataFrame, **extra_aggregations: str) -> DataFrame:
    """Aggregate a lake's file listing to one row per ``object_key``, with optional extra aggregations."""
    aggregations = named_columns(
        file_size="sum(file_size)",
        last_modified="max(last_modified)",
        **extra_aggregations,
    )
    return files_df.groupBy("object_key").agg(*aggregations)


def aggregate_objects_with_etags(files_df: DataFrame) -> DataFrame:
    """Aggregate like ``aggregate_objects``, adding a content ETag that is independent of part file names."""
    etag_expr = "if(count(*) = 1, min(file_etag), md5(array_join(sort_array(collect_list(file_etag)), '')))"
    return aggregate_objects(with_etags(files_df), file_etag=etag_expr)


def read_source_header(output: Location) -> tuple[str, ...]:
    """Return an output's source column names in their original order, falling back to the output's own columns."""
    if (output / _HEADER_FILE).exists():
        return tuple(json.loads((output / _HEADER_FILE).read_bytes()))
    return tuple(
        read_outputs(output.spark, [output.url])
        .drop("source_stem", "source_file")
        .columns
    )


def _write_inputs(rows: DataFrame, staging: Location) -> dict[int, LandingResult]:
    """Write rows partitioned by ``input no`` and error, and get the row counts from the Parquet footers."""
    error_expr = (
        f"coalesce({quoted(ERROR_COLUMN)}, 'none')"
        if ERROR_COLUMN in rows.columns
        else "'none'"
    )
    output_df = rows.selectExpr("*", f"{error_expr} AS `input fault`").drop(
        ERROR_COLUMN
    )
    output_df.write.partitionBy("input no", "input fault").parquet(staging.url)
    staged_df = rows.sparkSession.read.schema(output_df.schema).parquet(staging.exact)
    aggregations = named_columns(
        rows="count(*)", fault="min(nullif(`input fault`, 'none'))"
    )
    return {
        row[0]: LandingResult(*row[1:])
        for row in staged_df.groupBy("input no").agg(*aggregations).collect()
    }


def _get_staged_location(staging: Location, input_index: int) -> Location:
    """Return the partition folder where ``_write_inputs`` writes an input's valid rows."""
    return staging / f"input no={input_index}/input fault=none"


def _empty_parquet(schema: StructType) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
    return buffer.getvalue()


def read_outputs(
    spark: SparkSession, urls: Sequence[str], columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the given outputs in a single scan.

    Each row includes its output's stem in ``source_stem`` and URL in ``source_file``. If ``columns`` is omitted, the
    schemas of all files are merged. A missing file fails the read.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=_PARQUET_GLOB, ignoreMissingFiles=False
    )
    reader = (
        reader.schema(to_ddl(columns))
        if columns
        else reader.option("mergeSchema", True)
    )
    df = load_files(spark, reader.format("parquet"), urls)
    folder_expr = "left(`file url`, length(`file url`) - length(substring_index(`file url`, '/', -1)) - 1)"
    output_url_expr = f"if(lower(right({folder_expr}, {len(_SUFFIX)})) = '{_SUFFIX}', {folder_expr}, `file url`)"
    output_name_expr = "substring_index(`output url`, '/', -1)"
    with_url_df = df.selectExpr("*", f"{FILE_URL} AS `file url`")
    return with_url_df.selectExpr("*", f"{output_url_expr} AS `output url`").selectExpr(
        *[
            quoted(column)
            for column in df.columns
            if column not in ("source_stem", "source_file")
        ],
        f"left({output_name_expr}, length({output_name_expr}) - {len(_SUFFIX)}) AS source_stem",
        "`output url` AS source_file",
    )
