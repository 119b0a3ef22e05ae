"""Read CSV files whose headers differ from file to file.

Spark maps columns by position in a multi-file CSV read and would silently swap reordered columns. This module reads
all files in one scan, then uses each file's header to map field positions to columns.

The same parser handles files of every size; size only determines how many chunks a file is split into. Outside
quotes, LF, CRLF and CR all terminate a record, and empty lines are skipped. A quote opens a quoted field only at
the start of the field, and is a literal character anywhere else.
"""

import codecs
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from caselake.functions.expressions import literal, quoted
from caselake.functions.text import null_if_in
from caselake.operators.conform import normalize_name, deduplicate_column_names
from caselake.operators.stack import union_by_name
from caselake.session import parallel_map
from caselake.sources.blocks import (
    BLOCK_BYTES,
    RecordBoundary,
    ParserState,
    read_blocks,
    read_lines,
    read_chunks,
    read_whole_files,
)
from caselake.sources.listing import INPUT_COLUMN, StoredFile
from caselake.sources.literals import create_literal_df, with_mapped_column
from caselake.storage.location import Location

# Strings that represent a missing value in the exports.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Files above this size are split across multiple tasks.
SPLIT_THRESHOLD_BYTES = 16 * 2**20

# These regex patterns behave the same in Python and Spark.
_IN_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r'[^"\r\n]++|(?<=[^,\r\n])"'
_CLOSED_RECORD = f'(?:{_UNQUOTED}|"{_IN_QUOTES}")*+'
_RECORD = f'(?:{_UNQUOTED}|"{_IN_QUOTES}"?)*+'
_FIELD = f',(?:"({_IN_QUOTES})"?)?([^,]*+)'
_TERMINATED_RECORD = rf"(?:{_CLOSED_RECORD}[\r\n])"

_FILE_KEY_SQL = quoted(INPUT_COLUMN)


class Header(NamedTuple):
    """A file's header fields, the header's byte offset, and the line separator used to split the file."""

    fields: list[str]
    start: int
    separator: str


class _CsvGrammar(NamedTuple):
    separator: str

    def effect(self, block: bytes, in_quotes: bool) -> ParserState:
        boundaries = self.outer_cuts(block, ParserState(in_quotes))
        return ParserState(not boundaries or boundaries[-1].offset < len(block))

    def outer_cuts(self, block: bytes, state: ParserState) -> Sequence[RecordBoundary]:
        text = b'"' * state.in_quotes + block
        matches = (
            re.match((_TERMINATED_RECORD + quantifier).encode(), text)
            for quantifier in ("", "++")
        )
        return [
            RecordBoundary(match.end() - state.in_quotes, 0)
            for match in matches
            if match
        ]

    def may_end_in(self, state: ParserState) -> bool:
        return True


def read_header(file: Location) -> Header:
    """Read a header of any length without reading much of the file beyond it."""
    read_size = 2**10
    while True:
        head = file.read_bytes(read_size)
        match = re.match(
            rf"[\r\n]*+({_RECORD})(.?.?)".encode(),
            head.removeprefix(codecs.BOM_UTF8),
            re.DOTALL,
        )
        if len(match[2]) == 2 or len(head) < read_size:
            break
        read_size *= 8
    field_parts = (
        re.findall(_FIELD, "," + match[1].decode(errors="replace")) if match[1] else []
    )
    separator = "\r" if match[2].startswith(b"\r") and match[2] != b"\r\n" else "\n"
    return Header(
        [
            quoted_part.replace('""', '"') + unquoted_part
            for quoted_part, unquoted_part in field_parts
        ],
        match.start(1),
        separator,
    )


def read_headers(
    spark: SparkSession, files: Sequence[StoredFile]
) -> dict[StoredFile, Header]:
    return dict(
        zip(
            files,
            parallel_map(
                spark, lambda file: read_header(Location(spark, file.file_url)), files
            ),
        )
    )


def read_csv(
    spark: SparkSession,
    files: Sequence[StoredFile],
    columns: Sequence[str] = (),
    keep_extra: bool = True,
    rename: Callable[[str], str] = normalize_name,
    null_tokens: Sequence[str] = NULL_TOKENS,
    split_above: int = SPLIT_THRESHOLD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read a batch of CSV files as string columns, with each record's file key in ``INPUT_COLUMN``.

    Args:
        columns: Columns to always include in the result. They are null for files that lack them.
        keep_extra: Whether to append any other columns found in the files.
        rename: Maps a header field to a column name.
        null_tokens: Values to convert to null. All other values are preserved, including leading zeros.
    """
    headers = read_headers(spark, files)
    columns_by_file = {
        file: deduplicate_column_names(map(rename, header.fields))
        for file, header in headers.items()
    }
    output_columns = list(
        dict.fromkeys(
            [
                *columns,
                *(
                    name
                    for file_columns in columns_by_file.values()
                    for name in file_columns
                    if keep_extra
                ),
            ]
        )
    )
    layouts = {
        file.file_key: {
            "start": headers[file].start,
            "positions": [
                file_columns.index(name) if name in file_columns else -1
                for name in output_columns
            ],
        }
        for file, file_columns in columns_by_file.items()
    }
    chunks_df = _read_csv_chunks(spark, headers, split_above, block_bytes)
    has_header = (
        "layout.start >= position AND layout.start < position + octet_length(value)"
    )
    value_exprs = [
        null_if_in(f"get(cells, positions[{index}])", null_tokens)
        for index in range(len(output_columns))
    ]
    return (
        with_mapped_column(
            chunks_df,
            INPUT_COLUMN,
            layouts,
            "layout",
            "struct<start: bigint, positions: array<int>>",
        )
        .selectExpr(
            _FILE_KEY_SQL, "layout.positions", f"{has_header} AS has_header", "value"
        )
        .selectExpr(
            "* EXCEPT (value)",
            f"posexplode({split_records_sql('value')}) AS (record_no, record)",
        )
        .filter("record_no > 0 OR NOT has_header")
        .selectExpr(
            _FILE_KEY_SQL, "positions", f"{split_fields_sql('record')} AS cells"
        )
        .selectExpr(
            _FILE_KEY_SQL,
            *[
                f"{expr} AS {quoted(name)}"
                for expr, name in zip(value_exprs, output_columns)
            ],
        )
    )


def split_records_sql(text_expr: str, keep_empty: bool = False) -> str:
    """Build SQL that splits text into an array of records without line endings. The text must start at a record."""
    pattern = (
        rf"(?!\z)({_RECORD})(?:\r\n?|\n)?" if keep_empty else rf"(?=[^\r\n])({_RECORD})"
    )
    return f"regexp_extract_all({text_expr}, {literal(pattern)}, 1)"


def split_fields_sql(text_expr: str) -> str:
    """Build SQL that splits a record with any number of fields into an array of unquoted values."""
    record_expr = rf"if(endswith({text_expr}, '\r'), left({text_expr}, length({text_expr}) - 1), {text_expr})"
    quoted_parts, unquoted_parts = (
        f"regexp_extract_all(concat(',', {record_expr}), {literal(_FIELD)}, {group})"
        for group in (1, 2)
    )
    fields_expr = f"""zip_with({quoted_parts}, {unquoted_parts}, (inside, outside) -> concat(replace(inside, '""', '"'), outside))"""
    return (
        f"""if(contains({text_expr}, '"'), {fields_expr}, split({record_expr}, ','))"""
    )


def _read_csv_chunks(
    spark: SparkSession,
    headers: Mapping[StoredFile, Header],
    split_above: int,
    block_bytes: int,
) -> DataFrame:
    """Read chunks of complete records into ``value``, with a file key and a ``position`` exact around the header."""
    small_files = []
    large_files_by_separator = defaultdict(list)
    for file, header in headers.items():
        if header.fields:
            (
                small_files
                if file.file_size <= split_above
                else large_files_by_separator[header.separator]
            ).append(file)
    chunk_dfs = [read_whole_files(spark, small_files)] if small_files else []
    for separator, files in large_files_by_separator.items():
        stateful_split_keys = _find_multiline_files(spark, files, separator) | {
            file.file_key for file in files if headers[file].start
        }
        if stateful_split_files := [
            file for file in files if file.file_key in stateful_split_keys
        ]:
            chunk_dfs.append(
                read_chunks(
                    spark, stateful_split_files, _CsvGrammar(separator), block_bytes
                )
            )
        if line_split_files := [
            file for file in files if file.file_key not in stateful_split_keys
        ]:
            blocks_df = read_blocks(spark, line_split_files, separator, block_bytes)
            chunk_dfs.append(
                blocks_df.selectExpr(
                    _FILE_KEY_SQL,
                    "split + block AS position",
                    "string(content) AS value",
                )
            )
    empty_df = create_literal_df(
        spark, [], f"{_FILE_KEY_SQL} string, position bigint, value string"
    )
    return union_by_name(
        df.select(INPUT_COLUMN, "position", "value") for df in chunk_dfs or [empty_df]
    )


def _find_multiline_files(
    spark: SparkSession, files: Sequence[StoredFile], separator: str
) -> set[str]:
    """Return the keys of files with a line that ends inside quotes. Others can be split at any line without copying."""
    is_closed = f"string(line) RLIKE {literal(rf'^{_TERMINATED_RECORD}*+\z')}"
    unclosed_lines_df = read_lines(spark, files, separator).filter(
        f"""contains(string(line), '"') AND NOT {is_closed}"""
    )
    return {
        key for (key,) in unclosed_lines_df.select(INPUT_COLUMN).distinct().collect()
    }
