import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caselake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from caselake.llm.suffix_array import SuffixArray
from caselake.sources.literals import create_literal_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

symbols = st.lists(st.integers(0, 2), max_size=40)


def items(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "item_id bigint, text string")
    )


def brute_force(rows, benchmark, ngram_size):
    def tokenize(text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in benchmark):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                str(item_id)
            )
    widths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = (
            (start, width)
            for width in widths
            for start in range(len(words) - width + 1)
        )
        hits = [
            (start, width)
            for start, width in spans
            if words[start : start + width] in ngram_index
        ]
        matched_ids = set().union(
            *(ngram_index[words[start : start + width]] for start, width in hits)
        ) - {"None"}
        yield doc_id, len(words), len(
            {start + offset for start, width in hits for offset in range(width)}
        ), sorted(matched_ids)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(symbols, min_size=1, max_size=4), symbols, st.integers(1, 5))
def test_suffix_array_matches_brute_force(documents, query_symbols, width):
    text = [
        symbol for i, document in enumerate(documents) for symbol in [*document, 3 + i]
    ]
    index = SuffixArray(np.array(text))
    query = np.array([*query_symbols, -1])
    starts = np.arange(len(query_symbols))
    assert index.order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])

    def find_positions(pattern):
        return [
            i
            for i in range(len(text))
            if text[i : i + len(pattern)] == pattern.tolist()
        ]

    for start, length, position in zip(starts, *index.longest_matches(query, starts)):
        assert position in find_positions(
            query[start : start + length]
        ) and not find_positions(query[start : start + length + 1])
    for start, low, high in zip(
        starts, *index.occurrences(query, starts, np.full(len(starts), width))
    ):
        assert sorted(index.order[low:high]) == find_positions(
            query[start : start + width]
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_contamination_matches_brute_force_on_edge_cases(spark, block_bytes):
    benchmark = [
        (item_id, generate_text(-item_id - 500, 30, vocabulary=3))
        for item_id in range(20)
    ]
    benchmark += [(30, "Two-WORDS"), (31, None), (32, "?!"), (33, "ha " * 50)]
    benchmark += [(None, "ÉCOLE X Y"), benchmark[0]]
    benchmark += [
        (34, generate_text(3, 20_000)),
        (34, generate_text(1, 7)),
        (35, "words one"),
    ]
    rows = [
        *make_edge_case_documents(),
        *((doc_id, generate_text(doc_id, 40, vocabulary=3)) for doc_id in range(60)),
    ]
    result_df = find_contamination(
        make_corpus(spark, rows), items(spark, benchmark), 7, block_bytes
    )
    report_df = result_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "sort_array(array_distinct(array_compact(spans.item_id)))",
    )
    assert_rows(report_df, brute_force(rows, benchmark, 7))


def test_spans_and_longest_matches_report_positions(spark):
    docs_df = make_corpus(
        spark, [(1, "x a b c d y b c d"), (2, "a b. q, r z"), (3, "nothing")]
    )
    benchmark_df = items(spark, [(7, "A b c d e"), (8, "p q r s"), (9, "unseen")])
    spans_df = find_contamination(docs_df, benchmark_df, 3).select("doc_id", "spans")
    assert sorted(spans_df.collect()) == [
        (1, [(1, 4, "7"), (6, 3, "7")]),
        (2, []),
        (3, []),
    ]
    assert_rows(
        longest_matches(docs_df, benchmark_df, block_bytes=10),
        [("7", 4, 0, 1, 1), ("8", 2, 1, 2, 2)],
    )


def test_drops_only_contaminated_rows(spark, no_broadcast):
    docs_df = make_corpus(
        spark,
        [
            (1, "a leak here"),
            (1, "clean"),
            (None, "a leak"),
            (None, None),
            (2, "fine"),
            (2, "fine"),
        ],
    )
    cleaned_df = drop_contaminated(docs_df, items(spark, [(1, "a leak")]))
    assert cleaned_df.columns == docs_df.columns
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "clean"), (None, None), (2, "fine"), (2, "fine")],
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, "text"), (2, "")]), items(spark, [])
        ).count()
        == 2
    )
    assert (
        longest_matches(make_corpus(spark, [(1, "text")]), items(spark, [])).collect()
        == []
    )
    assert (
        find_contamination(
            make_corpus(spark, []), items(spark, [(1, "text")])
        ).collect()
        == []
    )
