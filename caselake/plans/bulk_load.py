"""Append landed files to raw tables without a ledger: by prefix, by manifest, or by replaying many manifests.

These loads are not idempotent: they track no state, so a second call appends the same rows again.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from caselake.control.ledger import get_landed_files
from caselake.control.manifests import explode_manifest_entries, read_manifest
from caselake.feeds import Feed
from caselake.functions.expressions import to_ddl, literal, named_columns, quoted
from caselake.functions.paths import file_stem
from caselake.functions.times import parse_date, parse_timestamp
from caselake.operators.conform import (
    LOAD_TIME_COLUMN,
    TIME_TYPES,
    bind_by_name,
    bind_by_position,
    conform_schema,
    normalize_name,
    deduplicate_column_names,
)
from caselake.operators.skew import lookup_join
from caselake.operators.stack import union_by_name
from caselake.operators.time_formats import parse_detected_timestamps
from caselake.session import parallel_map
from caselake.sources.listing import FILE_URL, iter_batches, load_files
from caselake.storage.lake import Lake, read_outputs, read_source_header
from caselake.storage.location import Location
from caselake.storage.scratch import materialize, self_contained, temporary_results
from caselake.storage.table import Table
from caselake.storage.warehouse import Warehouse

FileFormat = Literal["parquet", "json"]

# Row-level lineage: the source file's stem and URL, and the manifest that listed the file, if any.
LINEAGE_COLUMNS = {
    "source_stem": "string",
    "source_file": "string",
    "manifest": "string",
}


def ensure_raw_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the feed's typed raw table, creating it if it does not exist."""
    return warehouse.raw(feed).create({**feed.raw_columns, **LINEAGE_COLUMNS})


def conform_to_raw_schema(
    feed: Feed, df: DataFrame, keep_extra: bool = False
) -> DataFrame:
    """Conform rows that already use the raw table's column names to its schema; missing lineage columns are null."""
    return conform_schema(df, {**feed.raw_columns, **LINEAGE_COLUMNS}, keep_extra)


def read_parquet_files(
    spark: SparkSession, feed: Feed, urls: Sequence[str], by_position: bool = False
) -> DataFrame:
    """Read landed Parquet outputs using the raw table's column names and types.

    Landed files order their columns differently from the table, so columns are mapped by name. If ``by_position``
    is set or the feed declares no landed columns, they are mapped by position, one file at a time.
    """
    by_position = by_position or not feed.landed_columns

    def bind_columns(df: DataFrame) -> DataFrame:
        source_schema = {
            name: dtype for name, dtype in df.dtypes if name not in LINEAGE_COLUMNS
        }
        bind = bind_by_position if by_position else bind_by_name
        return df.selectExpr(
            *bind(source_schema, feed.raw_columns), "source_stem", "source_file"
        )

    url_groups = [[url] for url in urls] if by_position else [urls]
    return union_by_name(
        bind_columns(read_outputs(spark, url_group)) for url_group in url_groups
    )


def read_with_new_columns(
    spark: SparkSession, feed: Feed, urls: Sequence[str]
) -> DataFrame:
    """Read landed outputs, mapping each by its source header and keeping undeclared columns as strings.

    Names are matched to the raw table's ignoring underscores; if several map to the same column, the first is used.
    Unnamed columns are dropped, and a name that collides with a lineage column gets the suffix ``_in_source``.
    """
    declared_names = {
        normalize_name(name, "_"): name
        for name in feed.raw_columns
        if name != LOAD_TIME_COLUMN
    }
    parsers = {
        ("string", "date"): parse_date,
        ("string", "timestamp_ntz"): parse_timestamp,
    }

    def bind_columns(header: Sequence[str], df: DataFrame) -> DataFrame:
        source_schema = dict(df.dtypes)
        select_exprs = {
            name: name
            for name in (LOAD_TIME_COLUMN, "source_stem", "source_file")
            if name in source_schema
        }
        for header_name, landed_name in zip(header, deduplicate_column_names(header)):
            if header_name and landed_name not in (
                LOAD_TIME_COLUMN,
                "source_stem",
                "source_file",
            ):
                name = declared_names.get(
                    normalize_name(header_name, "_"),
                    header_name + "_in_source" * (header_name in LINEAGE_COLUMNS),
                )
                dtype = feed.raw_columns.get(name, "string")
                select_exprs.setdefault(
                    name,
                    f"CAST({parsers.get((source_schema[landed_name], dtype), str)(quoted(landed_name))} AS {dtype})",
                )
        return df.selectExpr(
            *[f"{expr} AS {quoted(name)}" for name, expr in select_exprs.items()]
        )

    urls_by_header = defaultdict(list)
    for url, header in zip(
        urls,
        parallel_map(spark, lambda url: read_source_header(Location(spark, url)), urls),
    ):
        urls_by_header[header].append(url)
    return union_by_name(
        (
            bind_columns(header, read_outputs(spark, url_group))
            for header, url_group in urls_by_header.items()
        ),
        fill_missing=True,
    )


def read_json_lines(spark: SparkSession, feed: Feed, urls: Sequence[str]) -> DataFrame:
    """Read JSON Lines files, matching fields by name and detecting timestamp formats automatically."""
    reader = spark.read.schema(to_ddl(dict.fromkeys(feed.raw_columns, "string")))
    json_df = load_files(
        spark,
        reader.format("json").options(mode="FAILFAST", ignoreMissingFiles=False),
        urls,
    )
    df = json_df.selectExpr(
        "*", f"{FILE_URL} AS source_file", f"{file_stem('source_file')} AS source_stem"
    )
    return parse_detected_timestamps(
        df, [name for name, dtype in feed.raw_columns.items() if dtype in TIME_TYPES]
    )


def read_manifest_files(
    manifest: Location,
    feed: Feed,
    file_format: FileFormat = "parquet",
    new_columns: bool = False,
) -> DataFrame:
    """Read exactly the files listed in a manifest, each file once.

    A missing file raises an error if its entry is mandatory and is skipped otherwise. Empty files yield no rows.

    Args:
        new_columns: Keep the undeclared columns of Parquet files that are mapped by name.
    """
    spark = manifest.spark
    entries = [entry for entry in read_manifest(manifest) if entry]
    urls = sorted({entry["url"] for entry in entries if entry.get("url")})
    files_by_url = dict(
        zip(urls, parallel_map(spark, lambda url: Location(spark, url).entry(), urls))
    )
    for entry in entries:
        if entry.get("mandatory") and not files_by_url.get(entry.get("url")):
            raise FileNotFoundError(
                f"{manifest} lists the mandatory file {entry.get('url')}, which does not exist"
            )
    non_empty_urls = [
        url
        for url, file in files_by_url.items()
        if file and (file.is_folder or file.size)
    ]
    if not non_empty_urls:
        return conform_to_raw_schema(feed, spark.range(0))
    read_parquet = (
        read_with_new_columns
        if new_columns and feed.landed_columns
        else read_parquet_files
    )
    df = {"parquet": read_parquet, "json": read_json_lines}[file_format](
        spark, feed, non_empty_urls
    )
    return conform_to_raw_schema(
        feed,
        df.selectExpr("*", f"{literal(manifest.url)} AS manifest"),
        keep_extra=True,
    )


def load_manifest(
    manifest: Location,
    warehouse: Warehouse,
    feed: Feed,
    file_format: FileFormat = "parquet",
) -> Table:
    """Atomically append the files listed in one manifest to the feed's raw table."""
    with temporary_results(manifest.spark):
        return ensure_raw_table(warehouse, feed).append(
            read_manifest_files(manifest, feed, file_format), widen=True
        )


def load_prefix(
    lake: Lake, warehouse: Warehouse, feed: Feed, by_position: bool = False
) -> Table:
    """Atomically append every Parquet file in the feed's landing folder to its raw table."""
    urls_df = (
        get_landed_files(lake.objects([feed.prefix]), lake.url, [feed])
        .filter("file_size > 0")
        .select("file_path")
    )
    return ensure_raw_table(warehouse, feed).append(
        _read_files(feed, urls_df, by_position), widen=True
    )


@self_contained
def replay_manifests(
    manifests: DataFrame, lake: Lake, warehouse: Warehouse, feed: Feed, lake_url: str
) -> DataFrame:
    """Load every manifest in ``manifests`` that lists any of the feed's files, and return a summary row for each.

    A manifest with a missing mandatory file is marked ``failed`` and appends nothing. All others are loaded in a
    single job, which reads each file once regardless of how many manifests list it.

    Args:
        lake_url: The lake's base URL as it appears in the manifests.
    """
    files_df = get_landed_files(
        lake.objects([feed.prefix]), lake_url, [feed]
    ).selectExpr(
        "file_path AS url",
        "file_size",
        f"concat({literal(lake.url)}, object_key) AS source_file",
    )
    entries_df = materialize(
        lookup_join(explode_manifest_entries(manifests), files_df, ["url"])
        .groupBy("manifest_key", "source_file", "file_size")
        .agg(*named_columns(entries="count(*)", mandatory="bool_or(mandatory)"))
    )
    failed_df = entries_df.filter("source_file IS NULL AND mandatory").selectExpr(
        "manifest_key", "'failed' AS status"
    )
    status_df = lookup_join(entries_df, failed_df, ["manifest_key"]).fillna(
        "success", ["status"]
    )
    loadable_df = status_df.filter("status = 'success' AND file_size > 0")
    file_manifests_df = materialize(
        loadable_df.groupBy("source_file").agg(
            *named_columns(manifests="collect_list(manifest_key)")
        )
    )

    df = lookup_join(
        _read_files(feed, file_manifests_df.select("source_file")).drop("manifest"),
        file_manifests_df,
        ["source_file"],
        "inner",
    )
    df = conform_to_raw_schema(
        feed, df.selectExpr("*", "explode(manifests) AS manifest")
    )
    table = ensure_raw_table(warehouse, feed).append(df, widen=True)
    row_counts_df = (
        table.last_written().groupBy(*named_columns(manifest_key="manifest")).count()
    )
    summary_aggs = named_columns(
        missing_entries="sum(if(source_file IS NULL, entries, 0))",
        files="count(source_file)",
    )
    return (
        status_df.groupBy("manifest_key", "status")
        .agg(*summary_aggs)
        .filter("files > 0")
        .join(row_counts_df, "manifest_key", "left")
        .selectExpr(
            "manifest_key",
            "status",
            "missing_entries",
            "if(status = 'success', files, 0) AS files_loaded",
            "coalesce(count, 0) AS rows_loaded",
        )
    )


def _read_files(feed: Feed, urls: DataFrame, by_position: bool = False) -> DataFrame:
    """Read the outputs listed in the single-column DataFrame ``urls`` and conform them to the raw table's schema."""
    spark = urls.sparkSession
    batch_dfs = (
        read_parquet_files(spark, feed, [url for (url,) in batch], by_position)
        for batch in iter_batches(urls)
    )
    return union_by_name(
        conform_to_raw_schema(feed, df) for df in (spark.range(0), *batch_dfs)
    )
