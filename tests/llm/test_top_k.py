import random

import pytest

from caselake.llm.top_k import quantize, top_k
from caselake.sources.literals import create_literal_df
from tests.compare import assert_rows
from tests.llm.corpora import with_conflicting_columns


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, "vec_id bigint, vector array<bigint>"
        ).repartition(3)
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        other_candidates = [
            candidate for candidate in candidates if candidate[0] != query_id
        ]
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_candidates
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize("largest", [1, 200, 400_000_000])
def test_results_match_brute_force_with_many_ties(spark, largest):
    rng = random.Random(largest)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(6)])
        for vec_id in range(-20, 200)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(200, 300)]
    rows += [rows[1], (300, [0] * 6), (301, []), (302, [largest]), (303, [largest] * 7)]
    queries = [*rows[:12], *rows[-6:]]
    assert_rows(
        top_k(
            create_vectors_df(spark, queries),
            create_vectors_df(spark, rows),
            5,
            block_size=10,
        ),
        brute_force_top_k(queries, rows, 5),
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = [(1, [3, 4]), (2, [-3, -4]), (3, [0, 5])][:count]
    assert_rows(
        top_k(create_vectors_df(spark, rows), create_vectors_df(spark, rows), 5),
        brute_force_top_k(rows, rows, 5),
    )


def test_raises_when_scores_overflow_int64(spark):
    vectors_df = create_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        top_k(vectors_df, vectors_df, 1)


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan")],
        [float("inf")],
        [0.0, float("-inf")],
    ]
    rows = [
        (1, [0.5, -0.001, 0.003]),
        (2, []),
        (None, [1.0]),
        *enumerate(invalid_vectors, 3),
    ]
    embeddings_df = create_literal_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    assert_rows(quantize(embeddings_df), [(1, [128, -1, 0]), (2, [])])
