"""Audit the CSV sources for problems that the conform step masks: header drift and unparseable timestamps.

These audits run on a table of the source files' records (``file_key``, ``line_no``, ``content``), so they
parallelize within a file and can report the line number of each finding.
"""

from pyspark.sql import DataFrame, SparkSession

from caselake.functions.expressions import literal, named_columns
from caselake.functions.paths import has_suffix
from caselake.functions.text import null_if_in
from caselake.functions.times import parse_timestamp
from caselake.operators.conform import TIME_TYPES
from caselake.operators.skew import lookup_join
from caselake.operators.stack import union_by_name
from caselake.sources.csv_files import NULL_TOKENS, split_fields_sql
from caselake.sources.feed_sources import CallLogFiles, CustomerFiles
from caselake.sources.tables import read_table
from caselake.storage.scratch import materialize
from caselake.storage.warehouse import Warehouse

CsvSource = type[CallLogFiles] | type[CustomerFiles]


def _extract_headers(lines_df: DataFrame, source: CsvSource) -> DataFrame:
    """Return each file's header line number and column ``names``."""
    fields_expr = split_fields_sql(r"trim(LEADING '\ufeff' FROM header.content)")
    return (
        lines_df.groupBy("file_key")
        .agg(*named_columns(header="min(struct(line_no, content))"))
        .selectExpr(
            "file_key",
            "header.line_no AS header_line",
            f"transform({fields_expr}, header_field -> {source.header_rule.sql('header_field')}) AS names",
        )
    )


def find_header_drift(lines_df: DataFrame, source: CsvSource) -> DataFrame:
    """Return each file's ``missing`` and ``extra`` columns relative to the expected schema.

    File extensions are matched case-insensitively, even where the extract would skip the file.
    """
    source_lines_df = lines_df.filter(
        f"startswith(file_key, {literal(source.prefix)}) AND {has_suffix('file_key', source.suffix)}"
    )
    expected_expr = f"array({', '.join(map(literal, source.feed.landed_columns))})"
    drift_expr = f"map('missing', array_except({expected_expr}, names), 'extra', array_except(names, {expected_expr}))"
    return (
        _extract_headers(source_lines_df, source)
        .selectExpr("file_key", f"explode({drift_expr}) AS (drift, deviating)")
        .selectExpr("file_key", "explode(deviating) AS column_name", "drift")
    )


def find_unparseable_times(lines_df: DataFrame, source: CsvSource) -> DataFrame:
    """Return non-missing time values that fail to parse, with their file, line number, column and record id."""
    source_lines_df = lines_df.filter(source.is_input("file_key"))
    columns = source.feed.landed_columns
    id_column = next(iter(columns))
    time_columns = [name for name, dtype in columns.items() if dtype in TIME_TYPES]
    position_exprs = [
        f"int(array_position(names, '{name}')) - 1 AS {name}_at"
        for name in (id_column, *time_columns)
    ]
    positions_df = materialize(
        _extract_headers(source_lines_df, source).selectExpr(
            "file_key", "header_line", *position_exprs
        ),
        "headers",
    )
    stack_args = ", ".join(f"'{name}', get(fields, {name}_at)" for name in time_columns)
    return (
        lookup_join(source_lines_df, positions_df, ["file_key"], "inner")
        .filter("line_no > header_line")
        .selectExpr("*", f"{split_fields_sql('content')} AS fields")
        .selectExpr(
            "file_key",
            "line_no",
            f"stack({len(time_columns)}, {stack_args}) AS (column_name, raw_text)",
            f"{null_if_in(f'get(fields, {id_column}_at)', NULL_TOKENS)} AS {id_column}",
        )
        .filter(
            f"{null_if_in('raw_text', NULL_TOKENS)} IS NOT NULL AND {parse_timestamp('raw_text')} IS NULL"
        )
    )


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which CSV source files have missing or extra columns."""
    lines_df = read_table(spark, tables_dir, "source_lines")
    return union_by_name(
        find_header_drift(lines_df, source) for source in (CallLogFiles, CustomerFiles)
    )


def call_log_time_rejects(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the call-log time values that the extract would silently convert to null."""
    rejects_df = find_unparseable_times(
        read_table(spark, tables_dir, "source_lines"), CallLogFiles
    )
    return (
        Warehouse(spark, warehouse_dir)
        .audit("call_log_time_quarantine")
        .replace(rejects_df)
        .read()
    )
