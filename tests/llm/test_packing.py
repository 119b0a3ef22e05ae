from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caselake.llm.packing import (
    CapacityTree,
    assemble_sequences,
    chunk_documents,
    pack_documents,
    pack_chunks,
)
from caselake.llm.tokenizing import SharedTokenizer
from caselake.session import session_settings
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    tokenizer_file,
)

WORD_BPE_TOKENIZER = tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer(spark, WORD_BPE_TOKENIZER, 1)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70), st.integers(0, 70))
def test_capacity_tree_matches_first_fit(sizes, num_bins):
    tree = CapacityTree(num_bins, 20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        assert tree.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_packs_every_token_once_without_gaps(spark, tokenizer):
    rows = [
        *make_edge_case_documents(),
        *((doc_id, generate_text(doc_id, doc_id % 60)) for doc_id in range(400)),
    ]
    packed_chunks = pack_chunks(
        chunk_documents(make_corpus(spark, rows), tokenizer, 256), 256, groups=3
    ).collect()
    reference_tokenizer = Tokenizer.from_file(WORD_BPE_TOKENIZER)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*reference_tokenizer.encode(text or "").ids, 1], "<u4")
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 256].tobytes())
            for start in range(0, len(ids), 256)
        )
    assert (
        Counter(
            (row.doc_id, row.start, row.doc_tokens, bytes(row.ids))
            for row in packed_chunks
        )
        == expected
    )
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda row: row.offset):
        assert chunk.offset == sequence_lengths[
            chunk.sequence_id
        ] and chunk.length * 4 == len(chunk.ids)
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 256
    partial_chunks = [chunk for chunk in packed_chunks if chunk.length < 256]
    assert sum(chunk.length for chunk in partial_chunks) > 0.93 * 256 * len(
        {chunk.sequence_id for chunk in partial_chunks}
    )


def test_packing_is_independent_of_partitioning(spark, tokenizer):
    rows = [(doc_id, generate_text(doc_id, 5 + doc_id % 3)) for doc_id in range(100)]
    expected, actual = (
        sorted(
            pack_documents(
                make_corpus(spark, rows, num_partitions), tokenizer, 128
            ).collect()
        )
        for num_partitions in (1, 4)
    )
    assert expected == actual


def test_packing_is_independent_of_arrow_batch_size(spark, tokenizer):
    rows = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(200)]
    chunks_df = chunk_documents(make_corpus(spark, rows), tokenizer, 64).selectExpr(
        "*", "'mine' AS `odd name`"
    )
    expected = sorted(pack_chunks(chunks_df, 64, groups=3).collect())
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert sorted(pack_chunks(chunks_df, 64, groups=3).collect()) == expected


def test_duplicate_rows_do_not_skew_groups(spark, tokenizer):
    packed_df = pack_chunks(
        chunk_documents(make_corpus(spark, [(1, "same")] * 400), tokenizer, 64),
        64,
        groups=4,
    )
    assert (
        max(Counter(row.sequence_id >> 32 for row in packed_df.collect()).values())
        < 160
    )


@pytest.mark.parametrize("words, padded", [(3, 4), (4, 16), (15, 16), (0, 1)])
def test_pads_sequences_unless_length_is_power_of_two(spark, tokenizer, words, padded):
    packed_df = pack_documents(make_corpus(spark, [(5, "a " * words)]), tokenizer, 16)
    (sequence,) = assemble_sequences(packed_df, 16, pad_id=300).collect()
    word_token_ids = Tokenizer.from_file(WORD_BPE_TOKENIZER).encode("a").ids
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *word_token_ids * words,
        1,
        *[300] * (padded - words - 1),
    ]
    assert (sequence.n_tokens, sequence.doc_ids, sequence.offsets) == (
        words + 1,
        [5],
        [0],
    )


def test_empty_corpus_returns_no_chunks(spark, tokenizer):
    assert pack_documents(make_corpus(spark, []), tokenizer, 16).collect() == []
