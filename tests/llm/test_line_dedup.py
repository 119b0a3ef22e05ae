import random
from collections import Counter

import numpy as np
import pytest

from caselake.llm.cuckoo import DIGEST, CuckooFilter
from caselake.llm.line_dedup import LineIndex, drop_frequent_lines
from caselake.storage.scratch import materialize
from tests.compare import assert_rows
from tests.llm.corpora import make_corpus, make_edge_case_documents


def brute_force_dedup_lines(rows, indexed_rows, min_documents, min_length=1):
    def normalize(line):
        return "".join(
            char.lower() if char.isascii() else char
            for char in line.strip(" \t\n\v\f\r")
        )

    doc_counts = Counter(
        key
        for _, text in indexed_rows
        for key in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_length
            or doc_counts[normalize(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def generate_documents(doc_ids, num_distinct_lines):
    rng = random.Random(doc_ids.start)
    templates = ("line {}", " Line {}\r", "LINE {}\t", "é{}", "É{}", "")
    return [
        (
            doc_id,
            "\n".join(
                rng.choice(templates).format(rng.randrange(num_distinct_lines))
                for _ in range(12)
            ),
        )
        for doc_id in doc_ids
    ]


def report(cleaned_df):
    return cleaned_df.select("doc_id", "text", "n_lines", "n_dropped")


def test_cuckoo_filter_supports_deletes_with_few_false_positives():
    keys = np.frombuffer(random.Random(0).randbytes(16 * 120_000), DIGEST)
    members = keys[:14_000]
    non_members = keys[14_000:]
    cuckoo_filter = CuckooFilter.from_bytes(CuckooFilter.of(members).to_bytes())
    assert (
        cuckoo_filter.may_contain(members).all()
        and 0 < cuckoo_filter.may_contain(non_members).sum() < 40
    )
    assert len(cuckoo_filter.to_bytes()) < 2.5 * len(members)
    cuckoo_filter.delete(members[::2])
    assert (
        cuckoo_filter.may_contain(members[1::2]).all()
        and cuckoo_filter.may_contain(members[::2]).sum() < 5
    )
    cuckoo_filter.delete(members[1::2])
    assert not cuckoo_filter.buckets.any()


@pytest.mark.parametrize("min_length", [0, 1, 4])
def test_line_dedup_matches_brute_force_on_edge_cases(spark, no_broadcast, min_length):
    rows = [
        *make_edge_case_documents(),
        *generate_documents(range(80), 120),
        (500, "line 1\nown\n" * 40_000),
        (501, "\n\n"),
    ]
    cleaned_df = drop_frequent_lines(make_corpus(spark, rows), 3, min_length)
    assert_rows(report(cleaned_df), brute_force_dedup_lines(rows, rows, 3, min_length))
    assert cleaned_df.select("digest", "line", "row_key").distinct().collect() == [
        ("mine",) * 3
    ]


def test_broadcast_and_shuffle_plans_return_same_rows(
    spark, no_broadcast, folder, capsys
):
    rows = [*make_edge_case_documents(), *generate_documents(range(80), 120)]
    docs_df = materialize(make_corpus(spark, rows))
    index = LineIndex.create(folder, min_documents=3)
    index.insert(docs_df)
    for broadcast_limit, expect_shuffle in ((1 << 20, False), (100, True)):
        cleaned_df = index.clean(docs_df, max_broadcast_bytes=broadcast_limit)
        cleaned_df.explain()
        plan = capsys.readouterr().out
        assert ("Exchange" in plan, plan.count("ArrowEvalPython")) == (
            expect_shuffle,
            int(not expect_shuffle),
        )
        assert_rows(report(cleaned_df), brute_force_dedup_lines(rows, rows, 3))
        assert cleaned_df.select("digest", "line", "row_key").distinct().collect() == [
            ("mine",) * 3
        ]


def test_deleting_documents_restores_previous_line_counts(spark, folder):
    first_batch = generate_documents(range(40), 150)
    second_batch = generate_documents(range(40, 200), 150)
    index = LineIndex.create(folder, min_documents=4, shards=3)
    index.insert(make_corpus(spark, first_batch))
    counts_before = index.counts().collect()
    index.insert(make_corpus(spark, second_batch))
    assert_rows(
        report(LineIndex(folder).clean(make_corpus(spark, first_batch))),
        brute_force_dedup_lines(first_batch, first_batch + second_batch, 4),
    )
    index.delete(make_corpus(spark, second_batch))
    assert_rows(
        report(index.clean(make_corpus(spark, first_batch))),
        brute_force_dedup_lines(first_batch, first_batch, 4),
    )
    index.compact()
    assert_rows(LineIndex(folder).counts(), counts_before)
    assert len(index.state.runs) == 1


def test_deleting_unknown_document_raises_and_leaves_index_unchanged(spark, folder):
    index = LineIndex.create(folder, min_documents=2)
    index.insert(make_corpus(spark, [(1, "known")]))
    with pytest.raises(Exception, match="not in the line index"):
        index.delete(make_corpus(spark, [(1, "known\nunknown")]))
    assert (
        LineIndex(folder).state == index.state and index.counts().first().documents == 1
    )


def test_false_positives_and_broadcast_limit_do_not_affect_results(spark, folder):
    # Use enough unindexed lines to trigger false positives in the cuckoo filters.
    indexed_rows = [(1, "\n".join(f"common {i}" for i in range(3600)))]
    rows = [
        (
            2,
            "\n".join(
                [
                    *(f"rare {i}" for i in range(100_000)),
                    *(f"common {n}" for n in range(9)),
                ]
            ),
        )
    ]
    index = LineIndex.create(folder, min_documents=1, shards=2)
    index.insert(make_corpus(spark, indexed_rows))
    for broadcast_limit in (1 << 20, 5000, 0):
        assert_rows(
            report(
                index.clean(
                    make_corpus(spark, rows), max_broadcast_bytes=broadcast_limit
                )
            ),
            brute_force_dedup_lines(rows, indexed_rows, 1),
        )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_frequent_lines(make_corpus(spark, [])).collect() == []
