"""Parallel reading of large text files whose records may span split boundaries.

A task that starts mid-file cannot know whether it is inside quotes or brackets, so it computes each block's state
transition for both quote states. Applying these transitions from the start of the file resolves each block's parser
state, and therefore its record boundaries. Only record fragments that span blocks need to be merged.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from caselake.executors import Batches, map_batches
from caselake.functions.expressions import literal, named_columns, quoted
from caselake.sources.listing import INPUT_COLUMN, StoredFile, scan_files
from caselake.storage.scratch import materialize, workspace

BLOCK_BYTES = 2 * 2**20

_FILE_KEY_SQL = quoted(INPUT_COLUMN)
_BLOCK_KEY_SCHEMA = f"{_FILE_KEY_SQL} string, split bigint, block bigint"
_PARTS_SCHEMA = pa.schema(
    {
        INPUT_COLUMN: pa.string(),
        "position": pa.int64(),
        "value": pa.binary(),
        "start_depth": pa.int64(),
        "end_depth": pa.int64(),
    }
)


class ParserState(NamedTuple):
    """The quote state and bracket nesting depth at a position in a file."""

    in_quotes: bool = False
    depth: int = 0


class RecordBoundary(NamedTuple):
    """The offset in a block just past the end of a record, and the nesting depth at that offset."""

    offset: int
    depth: int | None


class Grammar(Protocol):
    """The file format rules needed to find record boundaries. Blocks end with the separator."""

    separator: str

    def effect(self, block: bytes, in_quotes: bool) -> ParserState:
        """Return the parser state after a block that starts at depth 0."""

    def outer_cuts(self, block: bytes, state: ParserState) -> Sequence[RecordBoundary]:
        """Return the first and last record boundaries of a block starting in ``state``; empty if it has none."""

    def may_end_in(self, state: ParserState) -> bool:
        """Return whether a file that ends in ``state`` should be parsed."""


def read_blocks(
    spark: SparkSession, files: Sequence[StoredFile], separator: str, block_bytes: int
) -> DataFrame:
    """Read files as separator-terminated blocks of binary ``content``, sequenced by ``split`` and ``block``.

    Any byte order mark is stripped, and a separator is appended to a file that does not end with one.
    """

    def build_blocks(batches: Batches) -> Batches:
        for (key, split), blocks in iter_line_blocks(batches, block_bytes):
            for index, content in enumerate(blocks):
                yield pa.record_batch(
                    {
                        INPUT_COLUMN: [key],
                        "split": [split],
                        "block": [index],
                        "content": [content],
                    }
                )

    return map_batches(
        read_lines(spark, files, separator),
        build_blocks,
        f"{_BLOCK_KEY_SCHEMA}, content binary",
    )


def read_lines(
    spark: SparkSession,
    files: Sequence[StoredFile],
    separator: str,
    as_stored: bool = False,
) -> DataFrame:
    """Read each ``line`` as bytes, separator included, with its file key in ``INPUT_COLUMN`` and its ``split``."""
    reader = spark.read.format("text").option("lineSep", separator)
    lines = scan_files(
        spark, reader, files, "_metadata.file_block_start AS split", as_stored=as_stored
    )
    return lines.selectExpr(
        _FILE_KEY_SQL, "split", f"binary(concat(value, {literal(separator)})) AS line"
    )


def iter_line_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[tuple[tuple[str, int], Iterator[bytes]]]:
    """Group a task's ``read_lines`` rows by file key and split, concatenated into blocks of about ``block_bytes``."""

    def iter_segments() -> Iterator[tuple[tuple[str, int], bytes]]:
        for keys, splits, lines in (batch.columns for batch in batches):
            block_ids = np.cumsum(pc.binary_length(lines).to_numpy()) // block_bytes
            is_boundary = np.diff(
                [keys.dictionary_encode().indices, splits, block_ids]
            ).any(0)
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(lines)]
            ):
                content = pc.binary_join(
                    pa.ListArray.from_arrays([start, end], lines), b""
                )[0]
                yield (keys[start].as_py(), splits[start].as_py()), content.as_py()

    def merge_segments(segments: Iterator[tuple]) -> Iterator[bytes]:
        buffer = b""
        for _, content in segments:
            if len(buffer := buffer + content) >= block_bytes:
                yield buffer
                buffer = b""
        if buffer:
            yield buffer

    return (
        (key, merge_segments(segments))
        for key, segments in groupby(iter_segments(), lambda segment: segment[0])
    )


def read_whole_files(spark: SparkSession, files: Sequence[StoredFile]) -> DataFrame:
    """Read small files as one chunk each, with the same schema as ``read_chunks``."""
    contents = scan_files(
        spark, spark.read.format("text").option("wholetext", True), files
    )
    strip_bom_expr = (
        r"if(startswith(value, '\ufeff'), substr(value, 2), value) AS value"
    )
    return contents.selectExpr(
        _FILE_KEY_SQL,
        "0L AS position",
        strip_bom_expr,
        "0L AS start_depth",
        "0L AS end_depth",
    )


def read_chunks(
    spark: SparkSession, files: Sequence[StoredFile], grammar: Grammar, block_bytes: int
) -> DataFrame:
    """Read files as chunks of complete records, each at most about one block long unless it is a single record.

    Each chunk has its text as ``value``, its byte ``position`` in the file, and its ``start_depth`` and ``end_depth``.
    A file rejected by the grammar produces one empty chunk.
    """
    file_sizes = {file.file_key: file.file_size for file in files}

    def compute_transitions(batches: Batches) -> Batches:
        for (key, split), blocks in iter_line_blocks(batches, block_bytes):
            for index, content in enumerate(blocks):
                transitions = [
                    list(map(int, grammar.effect(content, in_quotes)))
                    for in_quotes in (False, True)
                ]
                fields = {
                    "size": len(content),
                    "effects": transitions,
                    "content": content,
                }
                yield pa.RecordBatch.from_pylist(
                    [{INPUT_COLUMN: key, "split": split, "block": index, **fields}]
                )

    def resolve_states(metadata: pa.Table) -> pa.Table:
        return _resolve_block_states(
            metadata, file_sizes[metadata[INPUT_COLUMN][0].as_py()], grammar
        )

    def split_blocks(batches: Batches) -> Batches:
        for block in (row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [
                    dict(zip(_PARTS_SCHEMA.names, part))
                    for part in _split_block(block, grammar)
                ],
                _PARTS_SCHEMA,
            )

    blocks_ddl = f"{_BLOCK_KEY_SCHEMA}, size bigint, effects array<array<bigint>>, content binary"
    states_ddl = f"{_BLOCK_KEY_SCHEMA}, position bigint, kept bigint, in_quotes boolean, depth bigint"
    parts_ddl = f"{_FILE_KEY_SQL} string, position bigint, value binary, start_depth bigint, end_depth bigint"
    with workspace(spark) as store:
        blocks = store(
            map_batches(
                read_lines(spark, files, grammar.separator),
                compute_transitions,
                blocks_ddl,
            )
        )
        states = store(
            blocks.drop("content")
            .groupBy(INPUT_COLUMN)
            .applyInArrow(resolve_states, states_ddl)
        )
        parts = map_batches(
            blocks.join(states, [INPUT_COLUMN, "split", "block"]),
            split_blocks,
            parts_ddl,
        )
        parts = materialize(
            parts.withColumn("value", parts.value.cast("string")), "pieces"
        )
    is_complete = "start_depth IS NOT NULL AND end_depth IS NOT NULL"
    return parts.filter(is_complete).unionByName(
        _merge_fragments(parts.filter(f"NOT ({is_complete})"))
    )


def _resolve_block_states(
    metadata: pa.Table, file_size: int, grammar: Grammar
) -> pa.Table:
    """Compute each block's start offset, initial parser state and bytes to keep from one file's block metadata."""
    resolved, position, state = [], 0, ParserState()
    for block in metadata.sort_by(
        [("split", "ascending"), ("block", "ascending")]
    ).to_pylist():
        size, (in_quotes, depth_delta) = (
            block.pop("size"),
            block.pop("effects")[state.in_quotes],
        )
        resolved.append(
            {**block, "position": position, "kept": size, **state._asdict()}
        )
        position = position + size
        state = ParserState(bool(in_quotes), state.depth + depth_delta)
    # A size mismatch, allowing for a byte order mark, means the reader appended the last separator, so drop it.
    resolved[-1]["kept"] -= file_size - position not in (0, 3)
    return pa.Table.from_pylist(
        resolved if grammar.may_end_in(state) else [{**resolved[0], "kept": 0}]
    )


def _split_block(block: dict, grammar: Grammar) -> Iterator[tuple]:
    """Split a block at its first and last record boundaries. Depth is null where a part has no known boundary."""
    content = block["content"][: block["kept"]]
    position = block["position"]
    boundaries = dict.fromkeys(
        grammar.outer_cuts(content, ParserState(block["in_quotes"], block["depth"]))
    )
    for start, end in pairwise(
        [
            RecordBoundary(0, None if position else 0),
            *boundaries,
            RecordBoundary(len(content), None),
        ]
    ):
        yield block[INPUT_COLUMN], position + start.offset, content[
            start.offset : end.offset
        ], start.depth, end.depth


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Concatenate each fragment that starts at a record boundary with its continuation fragments.

    The window only shuffles fragment positions, not their content.
    """
    record_id_expr = (
        f"count(start_depth) OVER (PARTITION BY {_FILE_KEY_SQL} ORDER BY position)"
    )
    merge_aggs = named_columns(
        position="min(position)",
        value="array_join(sort_array(collect_list(struct(position, value))).value, '')",
        start_depth="max(start_depth)",
        end_depth="coalesce(max(end_depth), 0L)",
    )
    # Deduplicate because an empty fragment has the same position, and therefore record ID, as the next one.
    record_ids = fragments.selectExpr(
        _FILE_KEY_SQL, "position", f"{record_id_expr} AS record"
    ).distinct()
    return (
        fragments.join(record_ids, [INPUT_COLUMN, "position"])
        .groupBy(INPUT_COLUMN, "record")
        .agg(*merge_aggs)
        .drop("record")
    )
