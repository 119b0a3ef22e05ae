"""Tests for URL filtering and prefix joins. All hosts and URLs are synthetic."""

import random

from caselake.llm.prefix_join import join_prefixes
from caselake.llm.url_filter import RULE_SCHEMA, apply_url_rules
from caselake.session import session_settings
from caselake.sources.literals import create_literal_df
from caselake.storage.scratch import materialize
from tests.builders import physical_plan
from tests.compare import assert_rows
from tests.llm.corpora import with_conflicting_columns

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def classify_urls(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_literal_df(spark, [[url] for url in urls], "url string").repartition(3)
    )
    classified_df = apply_url_rules(
        pages_df, create_literal_df(spark, rules, RULE_SCHEMA), **options
    )
    assert set(classified_df.columns) == {*pages_df.columns, "host", "path"}
    return classified_df.select("url", "host", "path", "rule", "verdict")


def test_edge_case_urls_and_rules(spark):
    rules = [
        *[("net", "/", "block")] * 2,
        ("Example.NET", "/en/", "allow"),
        ("whole.org", None, "block"),
        (None, "/", "block"),
        ("org", "/", None),
        ("tie.com", "/", "allow"),
        ("tie.com", "/", "block"),
    ]
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://magnet/", "magnet", "/", None, "allow"),
        ("x://ÉCOLE.net/\n🙂", "École.net", "/\n🙂", "net/", "block"),
        ("http://a.org/?to=http://b.net/", "a.org", "/", None, "allow"),
        ("http://a.whole.org#top", "a.whole.org", "", "whole.org", "block"),
        ("http://tie.com/", "tie.com", "/", "tie.com/", "block"),
        ("http://net/" + "x" * 200_000, "net", "/" + "x" * 200_000, "net/", "block"),
    ]
    assert_rows(classify_urls(spark, [row[0] for row in expected], rules), expected)


def test_nested_rules_match_brute_force(spark, no_broadcast):
    rng = random.Random(0)

    def random_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(
            rng.choices("ab/.", k=rng.randint(0, max_labels + 1))
        )

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    pages = [random_host_and_path(4) for _ in range(600)] + [
        ("a.b", random_host_and_path(5)[1]) for _ in range(300)
    ]
    expected = []
    for host, path in pages:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                best and best[0] + best[1],
                best[2] if best else "block",
            )
        )
    with session_settings(spark, NO_COALESCE_CONF):
        assert_rows(
            classify_urls(spark, [row[0] for row in expected], rules, default="block"),
            expected,
        )


def test_deeply_nested_prefixes_join_across_range_partitions_without_python_udfs(
    spark, no_broadcast
):
    prefixes = [("a" * length, tag) for length in range(70) for tag in "xy"]
    key_rows = [(i, "a" * min(i, 40) + "b" * (i % 2)) for i in range(90)] + [
        (90, "a" * 99)
    ]
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(physical_plan(df))
        return materialize(df)

    input_dfs = (
        create_literal_df(spark, key_rows, "number int, key string"),
        create_literal_df(spark, prefixes, "prefix string, tag string"),
    )
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = capture_plan_and_materialize(
            join_prefixes(*input_dfs, capture_plan_and_materialize)
        )
    assert_rows(
        joined_df,
        [
            (*row, *prefix)
            for row in key_rows
            for prefix in prefixes
            if row[1].startswith(prefix[0])
        ],
    )
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_empty_rules_or_pages(spark):
    assert_rows(
        classify_urls(spark, ["http://a.net/"], []),
        [("http://a.net/", "a.net", "/", None, "allow")],
    )
    assert_rows(classify_urls(spark, [], [("net", "/", "block")]), [])
