import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from string import ascii_lowercase

import pytest

from caselake.feeds import CUSTOMERS
from caselake.identity.duplicates import (
    customer_identity_clusters,
    find_near_duplicates,
)
from caselake.identity.linkage import FIELDS, count_patterns, link_customers
from caselake.models.dimensions import get_latest_customers
from caselake.operators.components import connected_components
from caselake.operators.similarity import find_similar_text_pairs
from caselake.sources.literals import create_literal_df
from caselake.storage import scratch
from caselake.storage.location import Location
from tests.builders import day, make_raw_df
from tests.compare import assert_rows


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[column] + (char_a != char_b),
                    prev_costs[column + 1] + 1,
                    costs[column] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("max_edits", "crowded_above"), [(2, 1_000), (2, 50), (1, 50), (3, 1_000)]
)
def test_similar_text_pairs_match_brute_force(spark, max_edits, crowded_above):
    rng = random.Random(1)
    texts = {
        (
            rng.choice([1, 1, 1, 1, 1, 1, 2]),
            "".join(rng.choices("a𝒜", k=rng.randrange(13))),
        )
        for _ in range(350)
    }
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in combinations(
            sorted(texts, key=lambda row: (len(row[1]), row[1])), 2
        )
        if block == other_block and (distance := edit_distance(a, b)) <= max_edits
    ]
    texts_df = create_literal_df(spark, texts, "block int, text string")
    assert_rows(
        find_similar_text_pairs(texts_df, "block", "text", max_edits, crowded_above),
        expected,
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = [(node + 1, node) for node in range(120)]
    star = [(1_050, node) for node in range(1_000, 1_100)]
    cycle = [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (2_001, 2_000)]
    result_df = connected_components(
        create_literal_df(
            spark, [*chain, *star, *cycle, (5_000, 5_000)], "a int, b int"
        )
    )
    assert_rows(
        result_df,
        [
            (min_id + n, min_id, size)
            for min_id, size in ((0, 121), (1_000, 100), (2_000, 3))
            for n in range(size)
        ],
    )


def test_hot_name_pairs_are_balanced_across_partitions(spark):
    # Synthetic customer records.
    records = [
        (f"{i:03}", "Ann Lee" if i < 200 else "Anne Lee", date(1900, 1, 1))
        for i in range(240)
    ]
    customers_df = create_literal_df(
        spark, records, "customer_id string, customer_name string, date_of_birth date"
    )
    pairs = (
        find_near_duplicates(customers_df, rows_per_share=10)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(pair[:2] for pair in pairs) == list(
        combinations([record[0] for record in records], 2)
    )
    assert max(Counter(pair.task for pair in pairs).values()) < 1.5 * len(pairs) / 8


def test_clustering_cleans_up_intermediate_scratch_data(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        scratch, "_shared_root", lambda session: Location(session, tmp_path)
    )
    assert customer_identity_clusters(spark, odd_tables).count() > 0
    assert len(list(tmp_path.iterdir())) == 1


def test_pattern_counts_match_brute_force(spark):
    rng = random.Random(2)
    records = [
        rng.choices([None, "", "1", "1:1", "11"], k=len(FIELDS)) for _ in range(60)
    ]
    schema = ", ".join(f"{name} string" for name in ("customer_id", *FIELDS))
    pattern_counts = count_patterns(
        create_literal_df(spark, [("id", *record) for record in records], schema)
    )
    expected_patterns = (
        frozenset(f for f, x, y in zip(FIELDS, a, b) if x is not None and x == y)
        for a, b in combinations(records, 2)
    )
    assert Counter(pattern_counts) == Counter(expected_patterns)


def test_linkage_merges_known_duplicates_without_false_positives(spark, warehouse):
    rng = random.Random(3)

    # Synthetic customer records.
    def make_customer(customer_id: str, **overrides) -> dict:
        name = "".join(rng.choices(ascii_lowercase, k=12))
        birth_date = date(1950, 1, 1) + timedelta(rng.randrange(20_000))
        defaults = {
            "name": name,
            "date_of_birth": birth_date,
            "email": f"{name}@x.test",
            "address": f"{name} road",
        }
        return {
            "customer_id": customer_id,
            "load_timestamp": day(1),
            **defaults,
            **overrides,
        }

    customers = [make_customer(f"A{i:03}") for i in range(300)]
    duplicates = {}
    for customer in customers[:30]:
        overrides = {
            "name": customer["name"].upper() + "x",
            "date_of_birth": customer["date_of_birth"],
            "address": None,
        }
        duplicates[customer["customer_id"]] = make_customer(
            f"B{customer['customer_id']}", load_timestamp=day(2), **overrides
        )
    duplicates["A040"] = make_customer(
        "B same mailbox", email=customers[40]["email"].upper()
    )
    non_matches = [
        make_customer("namesake", name=customers[50]["name"]),
        make_customer("twin", date_of_birth=customers[51]["date_of_birth"]),
        *(make_customer(f"no mail {i}", email="none@example.com") for i in range(40)),
        *(
            make_customer(
                f"unknown {i}",
                email="x@x",
                date_of_birth=date(1900, 1, 1),
                address="none",
            )
            for i in range(8)
        ),
    ]

    master_df = link_customers(
        warehouse,
        get_latest_customers(
            make_raw_df(
                spark, CUSTOMERS, *customers, *duplicates.values(), *non_matches
            )
        ),
    )
    merged_df = (
        warehouse.mart("customer_persons").read().filter("customer_id != person_id")
    )
    assert_rows(
        merged_df,
        [
            (duplicate["customer_id"], original_id, 2)
            for original_id, duplicate in duplicates.items()
        ],
    )
    assert master_df.count() == len(customers) + len(non_matches)
    assert_rows(
        master_df.filter("person_id = 'A000'").select(
            "customer_ids", "email", "address"
        ),
        [(2, duplicates["A000"]["email"], customers[0]["address"])],
    )
    weights = {
        row.field: row.agreement_weight
        for row in warehouse.mart("match_weights").read().collect()
    }
    assert weights["name"] > 5 and weights["date_of_birth"] > 5
