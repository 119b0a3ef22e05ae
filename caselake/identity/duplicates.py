"""Rule-based detection of customer ids that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession

from caselake.functions.text import normalize_text
from caselake.models.dimensions import read_customers
from caselake.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from caselake.operators.similarity import find_similar_text_pairs
from caselake.operators.skew import ROWS_PER_SALT_BUCKET, salted_join
from caselake.storage.scratch import materialize, self_contained

MAX_NAME_EDITS = 2
NORMALIZED_NAME = f"nullif({normalize_text('customer_name')}, '')"


def find_near_duplicates(
    customers: DataFrame,
    max_edits: int = MAX_NAME_EDITS,
    rows_per_share: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return all customer pairs with the same birth date and a name edit distance of at most ``max_edits``.

    Distinct names are matched first, and only the matches are expanded into id pairs. If more than
    ``rows_per_share`` customers share a name and birth date, the joins are salted to spread their pairs
    over a proportional number of tasks.
    """
    normalized = materialize(
        customers.selectExpr(
            "customer_id", "date_of_birth", f"{NORMALIZED_NAME} AS name"
        ).dropna()
    )
    name_counts = normalized.groupBy("date_of_birth", "name").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "date_of_birth", "name AS text_a", "name AS text_b", "0 AS distance"
    )
    matches = find_similar_text_pairs(
        name_counts, "date_of_birth", "name", max_edits
    ).unionByName(exact_matches)
    left_ids = normalized.selectExpr(
        "date_of_birth", "name AS text_a", "customer_id AS first_id"
    )
    right_ids = normalized.selectExpr(
        "date_of_birth", "name AS text_b", "customer_id AS second_id"
    )
    is_skewed = not name_counts.filter(f"count > {rows_per_share}").isEmpty()

    def join_ids(pairs: DataFrame, ids: DataFrame, name_column: str) -> DataFrame:
        join_keys = ["date_of_birth", name_column]
        return (
            salted_join(materialize(pairs), ids, join_keys, rows_per_share)
            if is_skewed
            else pairs.join(ids, join_keys)
        )

    return (
        join_ids(join_ids(matches, left_ids, "text_a"), right_ids, "text_b")
        .filter("distance > 0 OR first_id < second_id")
        .selectExpr(
            "least(first_id, second_id) AS customer_id_a",
            "greatest(first_id, second_id) AS customer_id_b",
            "date_of_birth",
            "distance AS name_distance",
        )
    )


def assign_person_ids(customers: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``person_id`` and ``person_size``: the minimum id and the size of each customer's connected component."""
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    return customers.join(components, "customer_id", "left").selectExpr(
        *customers.columns,
        "coalesce(component, customer_id) AS person_id",
        "coalesce(size, 1) AS person_size",
    )


@self_contained
def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customers into persons by matching on email, or on name and birth date."""
    match_keys = materialize(
        customers.selectExpr(
            "customer_id",
            "if(contains(email, '@'), concat('email ', email), NULL) AS by_email",
            f"concat('born ', date_of_birth, ' ', {NORMALIZED_NAME}) AS by_birth",
        )
    )
    exploded = match_keys.selectExpr(
        "customer_id", "explode(array(by_email, by_birth)) AS mark"
    ).filter("mark IS NOT NULL")
    return assign_person_ids(
        match_keys.select("customer_id"),
        build_edges_by_shared_value(exploded, "customer_id", ["mark"]),
    )


def customer_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of customer ids that probably belong to one person whose name was mistyped."""
    return find_near_duplicates(read_customers(spark, tables_dir))


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign a person id to every customer by transitively linking records with matching attributes."""
    return identity_clusters(read_customers(spark, tables_dir))
