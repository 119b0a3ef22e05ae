import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from caselake.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    group_near_duplicates,
    simhash,
)
from caselake.llm.vantage_tree import Queries, VantageTree
from caselake.sources.literals import create_literal_df
from tests.compare import assert_rows
from tests.llm.corpora import make_corpus, make_edge_case_documents, generate_text


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate random fingerprints, chains of near-duplicates, and a dense cluster that varies in only a few bits."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(400)]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(
        {
            *fingerprints,
            0,
            2**64 - 1,
            *(fingerprints[0] ^ rng.getrandbits(11) << 20 for _ in range(400)),
        }
    )


def search(spark, fingerprints, *args, **kwargs) -> list[tuple[int, int]]:
    fingerprints_df = create_literal_df(
        spark, [[fp - 2**64 * (fp >> 63)] for fp in fingerprints], "fingerprint bigint"
    )
    pairs = find_close_pairs(fingerprints_df.repartition(3), *args, **kwargs).collect()
    return sorted(tuple(sorted((a % 2**64, b % 2**64))) for a, b in pairs)


@pytest.mark.parametrize(
    "reach, shard_size", [(3, 30), (3, 10_000), (1, 200), (6, 200)]
)
def test_finds_each_pair_within_hamming_distance_once(spark, reach, shard_size):
    fingerprints = generate_clustered_fingerprints(reach)
    expected = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= reach
    ]
    assert search(spark, fingerprints, reach, shard_size) == expected


def test_spanning_pairs_preserve_components_with_fewer_rows(spark):
    fingerprints = generate_clustered_fingerprints(0)
    all_pairs = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3
    ]
    spanning_pairs = search(spark, fingerprints, 3, 200, spanning=True)
    assert reference_connected_components(
        fingerprints, spanning_pairs
    ) == reference_connected_components(fingerprints, all_pairs)
    assert len(spanning_pairs) < len(all_pairs) / 2


def test_vantage_tree_prunes_most_comparisons():
    points = np.unique(
        np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    )
    tree = VantageTree(points, 32)
    visits = tree.visit(Queries.of(points[:99]), 3)
    num_comparisons = sum(
        len(queries.points) * len(tree.leaves[leaf]) for leaf, queries in visits
    )
    assert num_comparisons < 0.05 * 99 * len(points)


def test_simhash_bit_is_zero_on_tie():
    first_hash, second_hash = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c", b"b c d")
    )
    assert simhash(b"A  b\tc\nD") == first_hash & second_hash


def test_groups_match_brute_force_on_edge_cases(spark, no_broadcast):
    near_duplicates = [
        (
            doc_id,
            f"{generate_text(doc_id % 4, 700)} {generate_text(doc_id, doc_id % 9)}",
        )
        for doc_id in range(60)
    ]
    rows = [*make_edge_case_documents(), *near_duplicates, (None, "only without an id")]
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= 3
        ],
    )
    assert max(map(len, groups.values())) > 3
    min_id_by_group = {
        group: min(
            (
                row[0]
                for row, fp in zip(rows, fingerprints)
                if fp in group and row[0] is not None
            ),
            default=None,
        )
        for group in groups.values()
    }
    docs_df = make_corpus(spark, rows)
    expected = [
        (doc_id, fp - 2**64 * (fp >> 63), min_id_by_group[groups[fp]])
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert_rows(group_near_duplicates(docs_df, shard_size=8).drop("keeper"), expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "keeper"),
        [(doc_id, "mine") for doc_id in min_id_by_group.values()],
    )


def test_empty_corpus_returns_no_groups(spark):
    assert group_near_duplicates(make_corpus(spark, [])).collect() == []
