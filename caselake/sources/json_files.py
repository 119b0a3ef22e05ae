"""Read tabular JSON documents, stored as an array of records or as ``{field: {record index: value}}``."""

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from caselake.functions.expressions import literal, named_columns, quoted
from caselake.operators.conform import ERROR_COLUMN
from caselake.operators.stack import union_by_name
from caselake.session import parallel_map
from caselake.sources.blocks import (
    BLOCK_BYTES,
    RecordBoundary,
    ParserState,
    read_chunks,
    read_whole_files,
)
from caselake.sources.listing import INPUT_COLUMN, StoredFile
from caselake.sources.literals import create_literal_df
from caselake.storage.location import Location
from caselake.storage.scratch import materialize

# Larger documents are split at the commas between records or cells, regardless of line length, and parsed in chunks.
SPLIT_THRESHOLD_BYTES = 16 * 2**20

INVALID_JSON_ERROR = "invalid JSON"

_FILE_KEY_SQL = quoted(INPUT_COLUMN)
_WHITESPACE_SQL = r"' \t\r\n'"
_STRICT_PARSE_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"
# Spark's parser reformats all numbers except plain integers, so the affected numbers are quoted before parsing.
_REFORMATTED_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
)
_NEXT_REFORMATTED_NUMBER_PATTERN = rf'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+(?:{_REFORMATTED_NUMBER_PATTERN})))*+:\s*+)({_REFORMATTED_NUMBER_PATTERN})'
_STRUCTURAL_BYTE_MASK = bytes(byte in b'",[]{}' for byte in range(256))


class _JsonGrammar:
    """Grammar for splitting JSON documents at commas with a nesting depth from 1 to ``max_depth``."""

    separator = ","

    def __init__(self, max_depth: int):
        self._deepest = max_depth

    def effect(self, block: bytes, in_quotes: bool) -> ParserState:
        _, _, in_string, depth = self._scan(block, ParserState(in_quotes))
        return ParserState(bool(in_string[-1]), int(depth[-1]))

    def outer_cuts(self, block: bytes, state: ParserState) -> Sequence[RecordBoundary]:
        offsets, tokens, in_string, depth = self._scan(block, state)
        split_indices = np.flatnonzero(
            (tokens == ord(",")) & ~in_string & (depth >= 1) & (depth <= self._deepest)
        )
        return [
            RecordBoundary(int(offsets[index]) + 1, int(depth[index]))
            for index in (*split_indices[:1], *split_indices[-1:])
        ]

    def may_end_in(self, state: ParserState) -> bool:
        return state == ParserState()

    @staticmethod
    def _scan(block: bytes, state: ParserState) -> tuple[np.ndarray, ...]:
        """Return the offsets and byte values of quotes, commas and brackets, and the parser state after each."""
        block = re.sub(rb"(?s)\\.", b"__", block)
        offsets = np.flatnonzero(
            np.frombuffer(block.translate(_STRUCTURAL_BYTE_MASK), bool)
        )
        tokens = np.frombuffer(block, np.uint8)[offsets]
        in_string = np.logical_xor.accumulate(tokens == ord('"')) ^ state.in_quotes
        depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int64) - np.isin(
            tokens, list(b"]}")
        )
        return (
            offsets,
            tokens,
            in_string,
            state.depth + np.cumsum(depth_deltas * ~in_string),
        )


def read_json(
    spark: SparkSession,
    files: Sequence[StoredFile],
    columns: Sequence[str],
    split_above: int = SPLIT_THRESHOLD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read a batch of JSON documents as string columns, with each record's file key in ``INPUT_COLUMN``.

    Fields are matched to columns by name, lowercased and without spaces. Missing values are null, and numbers keep
    their original formatting. An invalid document produces at least one row with ``ERROR_COLUMN`` set.
    """
    first_chars = dict(
        zip(
            files,
            parallel_map(
                spark,
                lambda file: _read_first_char(Location(spark, file.file_url)),
                files,
            ),
        )
    )
    invalid_files = [file for file in files if first_chars[file] not in ("[", "{")]
    parsed_dfs = []
    for first_char, parse in (
        ("[", _parse_record_oriented),
        ("{", _parse_column_oriented),
    ):
        if matching_files := [
            file for file in files if first_chars[file] == first_char
        ]:
            parsed_dfs.append(
                parse(
                    documents(
                        spark, matching_files, first_char, split_above, block_bytes
                    ),
                    columns,
                )
            )
    schema = ", ".join(
        f"{quoted(name)} string" for name in (INPUT_COLUMN, *columns, ERROR_COLUMN)
    )
    error_rows = [
        (file.file_key, *[None] * len(columns), INVALID_JSON_ERROR)
        for file in invalid_files
    ]
    return union_by_name([create_literal_df(spark, error_rows, schema), *parsed_dfs])


def _read_first_char(file: Location) -> str:
    """Read the document's first non-whitespace character, which identifies its orientation."""
    read_size = 64
    while True:
        head = file.read_bytes(read_size)
        text = head.decode("utf-8-sig", errors="replace").lstrip()
        if text or len(head) < read_size:
            return text[:1]
        read_size *= 16


def documents(
    spark: SparkSession,
    files: Sequence[StoredFile],
    first_char: str,
    split_above: int,
    block_bytes: int,
) -> DataFrame:
    """Read files of one orientation as JSON strings in ``value``, splitting large ones into same-shaped documents.

    A file is valid if and only if all its documents are. If a document starts partway through a field's values, its
    first field has an empty name, and ``resumed`` holds the actual name.
    """
    document_dfs = []
    if small_files := [file for file in files if file.file_size <= split_above]:
        document_dfs.append(
            read_whole_files(spark, small_files).selectExpr(
                "*", "string(NULL) AS resumed"
            )
        )
    if large_files := [file for file in files if file.file_size > split_above]:
        if first_char == "[":
            chunks_df = _balance_brackets(
                read_chunks(spark, large_files, _JsonGrammar(1), block_bytes),
                ["["],
                ["]"],
            )
            document_dfs.append(chunks_df.selectExpr("*", "string(NULL) AS resumed"))
        else:
            chunks_df = _balance_brackets(
                read_chunks(spark, large_files, _JsonGrammar(2), block_bytes),
                ["{", '{"":{'],
                ["}", "}}"],
            )
            document_dfs.append(_with_continued_field(chunks_df))
    return union_by_name(document_dfs)


def _balance_brackets(
    chunks_df: DataFrame,
    opening_brackets: Sequence[str],
    closing_brackets: Sequence[str],
) -> DataFrame:
    """Add each chunk's missing brackets by nesting depth. A missing member at a split point invalidates the chunk."""
    opening_expr, closing_expr = (
        f"array('', {', '.join(map(literal, brackets))})"
        for brackets in (opening_brackets, closing_brackets)
    )
    is_missing_member = """members = '' OR start_depth > 0 AND (startswith(members, ']') OR startswith(members, '}'))
        OR end_depth > 0 AND (endswith(members, '[') OR endswith(members, '{'))"""
    members_expr = f"btrim(string(substr(binary(value), 1, octet_length(value) - int(end_depth > 0))), {_WHITESPACE_SQL})"
    return chunks_df.selectExpr(
        "* EXCEPT (value)", f"{members_expr} AS members"
    ).selectExpr(
        "* EXCEPT (members)",
        f"if({is_missing_member}, '', concat({opening_expr}[start_depth], members, {closing_expr}[end_depth])) AS value",
    )


def _with_continued_field(chunks_df: DataFrame) -> DataFrame:
    last_started_field_expr = (
        "if(size(names) > int(start_depth = 2), element_at(names, -1), NULL)"
    )
    preceding_window = f"PARTITION BY {_FILE_KEY_SQL} ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    previous_field_expr = (
        f"last({last_started_field_expr}, true) OVER ({preceding_window})"
    )
    field_names_df = chunks_df.selectExpr(
        _FILE_KEY_SQL, "position", "start_depth", "json_object_keys(value) AS names"
    )
    continued_fields_df = field_names_df.selectExpr(
        _FILE_KEY_SQL,
        "position",
        f"if(start_depth = 2, {previous_field_expr}, NULL) AS resumed",
    )
    return chunks_df.join(
        materialize(continued_fields_df, "fields"), [INPUT_COLUMN, "position"], "left"
    )


def _parse_json(texts: DataFrame, schema: str) -> DataFrame:
    """Parse each JSON string into ``content`` using the given schema, or set ``ERROR_COLUMN`` if it is invalid.

    The parser ignores trailing content after a complete value, so the string is wrapped as the only element of an
    array, inside an object whose last field is reached only if there is no trailing content.
    """
    quoted_numbers_expr = f"""regexp_replace(value, {literal(_NEXT_REFORMATTED_NUMBER_PATTERN)}, '$1"$2"')"""
    wrapped_expr = (
        f"""concat('{{"content":[', {quoted_numbers_expr}, '],"complete":true}}')"""
    )
    parsed_expr = f"from_json({wrapped_expr}, 'content array<{schema}>, complete boolean, broken string', {_STRICT_PARSE_OPTIONS})"
    is_valid = "complete AND broken IS NULL AND size(content) = 1"
    passthrough_columns = (_FILE_KEY_SQL, "position", "resumed")
    return texts.selectExpr(
        *passthrough_columns, f"inline_outer(array({parsed_expr}))"
    ).selectExpr(
        *passthrough_columns,
        f"if({is_valid}, content[0], NULL) AS content",
        f"if({is_valid}, NULL, '{INVALID_JSON_ERROR}') AS {quoted(ERROR_COLUMN)}",
    )


def _normalize_field_name_sql(field_expr: str) -> str:
    return f"replace(lower({field_expr}), ' ', '')"


def _parse_record_oriented(texts: DataFrame, columns: Sequence[str]) -> DataFrame:
    value_exprs = [
        f"get(cells, int(array_position(names, {literal(name)})) - 1) AS {quoted(name)}"
        for name in columns
    ]
    names_expr = f"transform(map_keys(record), field -> {_normalize_field_name_sql('field')}) AS names"
    return (
        _parse_json(texts, "array<map<string, string>>")
        .selectExpr(
            _FILE_KEY_SQL,
            quoted(ERROR_COLUMN),
            "posexplode_outer(content) AS (record_no, record)",
        )
        .filter(f"record_no IS NOT NULL OR {quoted(ERROR_COLUMN)} IS NOT NULL")
        .selectExpr(
            _FILE_KEY_SQL,
            quoted(ERROR_COLUMN),
            names_expr,
            "map_values(record) AS cells",
        )
        .selectExpr(_FILE_KEY_SQL, *value_exprs, quoted(ERROR_COLUMN))
    )


def _parse_column_oriented(texts: DataFrame, columns: Sequence[str]) -> DataFrame:
    pivot_exprs = {
        name: f"min_by(cell, position + field_no) FILTER (WHERE field = {literal(name)})"
        for name in columns
    }
    raw_name_expr = "if(field_no = 0, coalesce(resumed, written), written)"
    return (
        _parse_json(texts, "map<string, map<string, string>>")
        .selectExpr(
            "* EXCEPT (content)",
            "posexplode_outer(content) AS (field_no, written, cells)",
        )
        .selectExpr("*", f"{_normalize_field_name_sql(raw_name_expr)} AS field")
        .selectExpr(
            _FILE_KEY_SQL,
            quoted(ERROR_COLUMN),
            "position",
            "field_no",
            "field",
            "explode_outer(cells) AS (record_no, cell)",
        )
        .filter(f"record_no IS NOT NULL OR {quoted(ERROR_COLUMN)} IS NOT NULL")
        .groupBy("record_no", INPUT_COLUMN, ERROR_COLUMN)
        .agg(*named_columns(**pivot_exprs))
        .drop("record_no")
    )
