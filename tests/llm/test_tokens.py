import io
import json
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from caselake.llm.token_files import CorruptTokenFileError, TokenFile, TokenFileWriter
from caselake.llm.token_store import read_token_store, write_token_store
from caselake.llm.tokenizing import Encoder, SharedTokenizer
from caselake.session import session_settings
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    tokenizer_file,
)

BYTE_BPE_TOKENIZER = tokenizer_file("byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000aZ9'.,<|>=!-éΣİß\u0301\u0338漢🙂",
    *[
        "  ",
        "\n\n",
        "the",
        "'s",
        "'ll",
        "n't",
        "<|endoftext|>",
        "<|startoftext|>",
        "...",
    ],
]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_chunk_encoding_matches_full_text_encoding(name, special_as_text):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    reference_tokenizer.encode_special_tokens = special_as_text
    encoder = Encoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"),
        special_as_text,
        cache_bytes=4000,
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
            | st.text(),
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        ids, counts = encoder.encode([text.encode() for text in texts], 7)
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_reference()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_repeated_word_is_encoded_once(name):
    encoder = Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    encoder.encode([b" again," * 1000], 1)
    assert encoder.cached_chunks == 2


def test_unsupported_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(BYTE_BPE_TOKENIZER).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "First line.\nSecond, line"
    config_json = json.dumps(config)
    ids, _ = Encoder(config_json).encode([text.encode()], 2)
    assert ids.tolist() == [*Tokenizer.from_str(config_json).encode(text).ids, 2]


def build_token_file(documents: list[list[int]], width: int = 2) -> bytes:
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, width, frame_tokens=100)
    for doc_id, ids in enumerate(documents):
        writer.add(pa.array([doc_id]), np.array(ids), np.array([len(ids)]))
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("width", [2, 4])
def test_standard_zstd_reader_returns_flat_token_ids(width):
    rng = random.Random(0)
    documents = [
        [rng.randrange(256**width) for _ in range(size)]
        for size in (1, 99, 100, 450, 3)
    ]
    content = build_token_file(documents, width)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .readall()
    )
    assert np.frombuffer(decompressed, f"<u{width}").tolist() == sum(documents, [])
    assert struct.unpack("<IBI", content[-9:]) == (8, 0x80, 0x8F92EAB1)
    token_file = TokenFile(io.BytesIO(content))
    assert [token_file.read(position).tolist() for position in (4, 0, 3, 2, 1)] == [
        documents[i] for i in (4, 0, 3, 2, 1)
    ]


def test_read_decompresses_only_required_frames():
    token_file = TokenFile(
        io.BytesIO(build_token_file([[token_id] * 30 for token_id in range(100)]))
    )
    assert token_file.read(53).tolist() == [53] * 30
    assert token_file.frames_read == 2


def test_corruption_is_detected_and_isolated_per_frame():
    # The bytes are corrupted on purpose.
    content = build_token_file(
        [list(range(start, start + 100)) for start in (0, 100, 200)]
    )
    first_checksum_offset = len(content) - 9 - 4 * 12 + 8
    for offset in (30, first_checksum_offset):
        token_file = TokenFile(
            io.BytesIO(
                content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
            )
        )
        assert token_file.read(2)[0] == 200
        with pytest.raises(CorruptTokenFileError):
            token_file.read(0)
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(CorruptTokenFileError):
            TokenFile(io.BytesIO(truncated))


def test_token_store_round_trips_all_rows_in_doc_id_order(spark, folder):
    rows = [
        *make_edge_case_documents(),
        *((doc_id, generate_text(doc_id, 50)) for doc_id in range(60, 0, -1)),
    ]
    store_dir = folder / "a 100% [odd] name"
    reference_tokenizer = Tokenizer.from_file(BYTE_BPE_TOKENIZER)
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with session_settings(spark, small_files_conf):
        write_token_store(
            make_corpus(spark, rows),
            store_dir,
            SharedTokenizer(spark, BYTE_BPE_TOKENIZER, 2),
            64,
            file_tokens=300,
        )
    stored_rows = sorted(
        read_token_store(store_dir).collect(), key=lambda row: row.start
    )
    assert len(store_dir.names()) > 10
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows[:-1])]
    ).tolist()
    expected = [
        (doc_id, [*reference_tokenizer.encode(text or "").ids, 2])
        for doc_id, text in rows
    ]
    decoded = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sorted(decoded, key=repr) == sorted(expected, key=repr)
    filtered_rows = sorted(
        read_token_store(store_dir, [7, 903, 12345]).collect(),
        key=lambda row: row.start,
    )
    assert filtered_rows == [row for row in stored_rows if row.doc_id in (7, 903)]


def test_orphan_files_from_failed_write_are_ignored(spark, folder):
    class FailingTokenizer(SharedTokenizer):
        def encode(self, texts):
            if TaskContext.get() and texts == [b"c"]:
                raise OSError("made-up loss of an executor")
            return super().encode(texts)

    docs_df = make_corpus(spark, [(1, "a"), (2, "b"), (3, "c")])
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        with pytest.raises(Exception, match="made-up loss"):
            write_token_store(
                docs_df, folder, FailingTokenizer(spark, BYTE_BPE_TOKENIZER, 2)
            )
    assert any(name.endswith(".zst") for name in folder.names())
    write_token_store(docs_df, folder, SharedTokenizer(spark, BYTE_BPE_TOKENIZER, 2))
    assert sorted(row[:3] for row in read_token_store(folder).collect()) == [
        (1, 0, 2),
        (2, 2, 2),
        (3, 4, 2),
    ]
    with pytest.raises(FileExistsError):
        write_token_store(
            docs_df, folder, SharedTokenizer(spark, BYTE_BPE_TOKENIZER, 2)
        )


def test_empty_corpus_writes_empty_store(spark, folder):
    write_token_store(
        make_corpus(spark, []), folder, SharedTokenizer(spark, BYTE_BPE_TOKENIZER, 2)
    )
    assert read_token_store(folder).collect() == []
