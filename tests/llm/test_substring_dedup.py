import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caselake.llm import relative_lz
from caselake.llm.relative_lz import RelativeParse
from caselake.llm.substring_dedup import remove_repeated_passages
from caselake.session import session_settings
from tests.compare import assert_rows
from tests.llm.corpora import make_corpus, make_edge_case_documents, generate_text

word_lists = st.lists(st.sampled_from([b"a", b"b"]), max_size=30)


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def brute_force_dedup_substrings(rows, width):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for window in sliding_windows(words, width):
            min_id_by_window.setdefault(window, doc_id)
    for doc_id, words in tokenized_docs:
        windows = sliding_windows(words, width) if doc_id is not None else []
        starts = [
            i for i, window in enumerate(windows) if min_id_by_window[window] < doc_id
        ]
        removed = {i + offset for i in starts for offset in range(width)}
        yield doc_id, len(words), len(removed), b" ".join(
            w for i, w in enumerate(words) if i not in removed
        ).decode()


@settings(deadline=None, database=None, max_examples=500)
@given(word_lists, st.lists(word_lists, min_size=1, max_size=3), st.integers(1, 6))
def test_spans_exactly_cover_windows_found_in_reference_blocks(words, blocks, width):
    reference_windows = {
        window for block in blocks for window in sliding_windows(block, width)
    }
    expected = {
        i + offset
        for i, window in enumerate(sliding_windows(words, width))
        if window in reference_windows
        for offset in range(width)
    }
    spans = RelativeParse(
        words, [b" ".join(block) for block in blocks], width
    ).duplicate_spans()
    assert [i for span in spans for i in range(*span)] == sorted(expected)


def test_finds_window_crossing_factor_boundary():
    parse = RelativeParse(b"a b c d e f".split(), [b"a b c", b"a b c d", b"c d e"], 3)
    assert list(parse.factors()) == [(0, 4)]
    assert parse.duplicate_spans() == [(0, 5)]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        relative_lz,
        "window_hashes",
        lambda words, width: np.zeros(len(words) - width + 1),
    )
    assert RelativeParse(b"x a b y z".split(), [b"q a b r s"], 2).duplicate_spans() == [
        (1, 3)
    ]


@pytest.mark.parametrize(
    "rows_per_batch, max_fan_out", [(3, 2), (3, 100), (10_000, 100)]
)
def test_substring_dedup_matches_brute_force_on_edge_cases(
    spark, no_broadcast, rows_per_batch, max_fan_out
):
    random_overlap_rows = [
        (doc_id, generate_text(doc_id + 50, 60, vocabulary=3)) for doc_id in range(60)
    ]
    shared_passage_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 9)}\n{generate_text(7, 55)} {generate_text(-doc_id, 3)}",
        )
        for doc_id in range(100, 160)
    ]
    rows = [*make_edge_case_documents(), *random_overlap_rows, *shared_passage_rows]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)}
    ):
        cleaned_df = remove_repeated_passages(
            make_corpus(spark, rows),
            8,
            20,
            bucket_bytes=200_000,
            max_fan_out=max_fan_out,
        )
        assert_rows(
            cleaned_df.select("doc_id", "n_words", "n_removed", "kept_text"),
            brute_force_dedup_substrings(rows, 8),
        )


def test_matches_windows_against_original_text(spark):
    docs_df = make_corpus(
        spark, [(1, "a b c a b c"), (2, "a b c d e"), (3, "x b c d y")]
    )
    cleaned_df = remove_repeated_passages(docs_df, 3).select(
        "doc_id", "spans", "kept_text", "blocks"
    )
    expected = [
        (1, [], "a b c a b c", "mine"),
        (2, [(0, 3)], "d e", "mine"),
        (3, [(1, 3)], "x y", "mine"),
    ]
    assert sorted(cleaned_df.collect()) == expected


def test_handles_empty_corpus_and_documents_shorter_than_window(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
    assert (
        remove_repeated_passages(make_corpus(spark, [(1, "short"), (2, "short")]))
        .filter("n_removed = 0")
        .count()
        == 2
    )
