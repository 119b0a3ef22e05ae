"""A tokenized training corpus: seekable token files in ``doc_id`` order, and a manifest that lists them.

Tasks stream the files directly, as training data loaders do; see ``task_files`` for how they access storage. Each task
attempt writes to unique file names, and files are committed to the store only by the manifest, which is written last.
Orphan files from failed or speculative tasks are therefore never read.
"""

import uuid
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from caselake.executors import Batches, map_batches
from caselake.llm.arrays import binary_array, bounded_runs, lengths_to_offsets
from caselake.llm.corpus import select_id_and_text, iter_text_batches
from caselake.llm.task_files import TaskFolder
from caselake.llm.token_files import TokenFile, TokenFileWriter
from caselake.llm.tokenizing import SharedTokenizer
from caselake.sources.literals import create_literal_df
from caselake.storage.location import Location

MANIFEST_SCHEMA = "part bigint, start_in_part bigint, file string, n_tokens bigint, least_id bigint, greatest_id bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
TOKENS_PER_BATCH = 1 << 20


def write_token_store(
    docs: DataFrame,
    folder: Location,
    tokenizer: SharedTokenizer,
    frame_tokens: int = 1 << 15,
    file_tokens: int = 1 << 28,
) -> None:
    """Tokenize every text and write the token ids in ascending ``doc_id`` order. Never overwrites an existing store.

    A null or empty text encodes to just the end token. Null ids sort first, rows that share an id are ordered by text
    hash, and duplicate rows are all written. Other columns are ignored. An empty input produces an empty store.

    Args:
        frame_tokens: Tokens per frame. Smaller frames compress worse but make single-document reads cheaper.
        file_tokens: Target tokens per file. The writer rolls over after the batch of documents that reaches it.
    """
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder} holds a token store already")
    target = TaskFolder.of(folder)
    width = 2 if tokenizer.largest_id < 1 << 16 else 4

    def write_files(batches: Batches) -> Batches:
        filesystem, path = target.connect()
        partition_id = TaskContext.get().partitionId()
        offset = 0
        encoded = (
            (batch["doc_id"], *tokenizer.encode(texts))
            for batch, texts in iter_text_batches(batches)
        )
        for first_batch in encoded:
            file_name = f"tokens-{partition_id:06}-{offset:012}-{uuid.uuid4().hex}.zst"
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                f"{path}/{file_name}", compression=None
            ) as stream:
                writer = TokenFileWriter(stream, width, frame_tokens)
                for encoded_batch in chain([first_batch], encoded):
                    writer.add(*encoded_batch)
                    if writer.n_tokens >= file_tokens:
                        break
                doc_entries = writer.finish()
            doc_ids = doc_entries["doc_id"]
            entry = {
                "part": partition_id,
                "start_in_part": offset,
                "file": file_name,
                "n_tokens": writer.n_tokens,
            }
            yield pa.RecordBatch.from_pylist(
                [entry | {"least_id": doc_ids.min(), "greatest_id": doc_ids.max()}]
            )
            offset += writer.n_tokens

    hashed_docs = select_id_and_text(docs).selectExpr("*", "xxhash64(text) AS tie")
    sorted_docs = hashed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    with folder.staging() as staging:
        map_batches(sorted_docs, write_files, MANIFEST_SCHEMA).write.parquet(
            (staging / "manifest").url
        )
        (staging / "manifest").move_to(folder / "manifest")


def read_token_store(
    folder: Location, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read a token store. If ``doc_ids`` is given, return only those documents and fetch only their frames.

    Returns ``doc_id``, ``start`` (the document's token offset in the store), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). A corrupt frame fails the read.
    """
    source = TaskFolder.of(folder)
    requested_ids = (
        None if doc_ids is None else np.unique(np.array(list(doc_ids), np.int64))
    )

    def read_files(batches: Batches) -> Batches:
        filesystem, path = source.connect()
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if (
                requested_ids is None
                or (
                    (requested_ids >= entry["least_id"])
                    & (requested_ids <= entry["greatest_id"])
                ).any()
            ):
                with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
                    yield from _read_documents(
                        TokenFile(stream), entry["start"], requested_ids
                    )

    return map_batches(_read_manifest_with_offsets(folder), read_files, DOCUMENT_SCHEMA)


def _read_manifest_with_offsets(folder: Location) -> DataFrame:
    """Read the manifest, add each file's global token offset ``start`` and repartition to about one file per task."""
    manifest = folder.spark.read.schema(MANIFEST_SCHEMA).parquet(
        (folder / "manifest").exact
    )
    totals = (
        manifest.selectExpr("part", "n_tokens", "1 AS files")
        .groupBy("part")
        .sum("n_tokens", "files")
    )
    partition_ids, token_counts, file_counts = (
        np.array(sorted(totals.collect()), np.int64).reshape(-1, 3).T
    )
    partition_offsets = zip(
        partition_ids.tolist(), lengths_to_offsets(token_counts).tolist()
    )
    files = manifest.join(
        create_literal_df(
            folder.spark, partition_offsets, "part bigint, part_start bigint"
        ),
        "part",
    )
    files = files.selectExpr(
        "file", "part_start + start_in_part AS start", "least_id", "greatest_id"
    )
    return files.repartitionByRange(max(1, int(file_counts.sum())), "start")


def _read_documents(
    file: TokenFile, base_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    positions = np.arange(len(file.doc_ids))
    if requested_ids is not None:
        positions = np.flatnonzero(pc.is_in(file.doc_ids, pa.array(requested_ids)))
    token_counts = np.diff(file.offsets)[positions]
    for batch_slice in bounded_runs(token_counts, TOKENS_PER_BATCH):
        token_ids = np.concatenate(
            [file.read(position) for position in positions[batch_slice]], dtype="<u4"
        )
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids.take(positions[batch_slice]),
                "start": base_offset + file.offsets[positions[batch_slice]],
                "n_tokens": token_counts[batch_slice],
                "ids": binary_array(
                    token_ids, lengths_to_offsets(token_counts[batch_slice])
                ),
            }
        )
