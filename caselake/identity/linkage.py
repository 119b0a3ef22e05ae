"""Probabilistic record linkage (Fellegi and Sunter, 1969) with unsupervised weight estimation.

The model needs the number of customer pairs with each agreement pattern. Those counts are derived from
group sizes, so it is fitted on all pairs without generating any. Likewise, customers that match on a
high-confidence pattern are found by grouping rather than by pairwise comparison.

Agreement on a value shared by many people is down-weighted, so placeholders such as a dummy email create no links.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caselake.functions.expressions import column_list, literal, named_columns
from caselake.functions.text import normalize_text
from caselake.identity.duplicates import (
    NORMALIZED_NAME,
    MAX_NAME_EDITS,
    assign_person_ids,
)
from caselake.models.dimensions import CUSTOMER_DETAILS, read_customers
from caselake.operators.components import build_edges_by_shared_value
from caselake.operators.similarity import find_similar_text_pairs
from caselake.operators.skew import lookup_join
from caselake.sources.literals import create_literal_df
from caselake.storage.scratch import materialize, temporary_results
from caselake.storage.warehouse import Warehouse

FIELDS = ("name", "email", "date_of_birth", "address")

# An agreement pattern is the set of fields on which a pair agrees. Nulls never agree.
Pattern = frozenset[str]
PATTERNS = [
    frozenset(fields)
    for size in range(len(FIELDS) + 1)
    for fields in combinations(FIELDS, size)
]

_EM_ITERATIONS = 500

# Maximum distinct names or birth dates for one person. A value that occurs with more is considered common.
MAX_VARIANTS = 4


@dataclass(frozen=True)
class MatchModel:
    """Agreement probabilities of ``FIELDS`` for matches (``m``) and non-matches (``u``), and the prior match rate."""

    m: np.ndarray
    u: np.ndarray
    match_share: float

    def probabilities(self, patterns: Sequence[Pattern]) -> np.ndarray:
        """Return the match probability for each agreement pattern."""
        odds = self.odds(patterns)
        return odds / (1 + odds)

    def odds(self, patterns: Sequence[Pattern]) -> np.ndarray:
        """Return the match odds for each pattern. Fields outside a pattern count as disagreements."""
        indicators = _build_indicator_matrix(patterns)
        joint_match_prob = self.match_share * np.where(
            indicators, self.m, 1 - self.m
        ).prod(axis=1)
        return joint_match_prob / (
            (1 - self.match_share)
            * np.where(indicators, self.u, 1 - self.u).prod(axis=1)
        )

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return each field's agreement and disagreement weights, in bits."""
        columns = (
            self.m,
            self.u,
            np.log2(self.m / self.u),
            np.log2((1 - self.m) / (1 - self.u)),
        )
        schema = "field string, m double, u double, agreement_weight double, disagreement_weight double"
        return create_literal_df(
            spark, zip(FIELDS, *(column.tolist() for column in columns)), schema
        )


def _build_indicator_matrix(patterns: Sequence[Pattern]) -> np.ndarray:
    return np.array([[field in pattern for field in FIELDS] for pattern in patterns])


def normalize_match_fields(customers: DataFrame) -> DataFrame:
    """Normalize the customers' ``FIELDS`` so that they can be compared by equality.

    Within each birth date, a name is replaced by the lexicographically smallest name within ``MAX_NAME_EDITS`` edits.
    """
    fields = customers.selectExpr(
        "customer_id",
        f"{NORMALIZED_NAME} AS name",
        r"if(contains(email, '@'), btrim(email, ' \t'), NULL) AS email",
        "date_of_birth",
        rf"nullif(regexp_replace({normalize_text('address')}, r'[\s,]+', ' '), '') AS address",
    )
    distinct_names = fields.select("date_of_birth", "name").dropna().distinct()
    corrections = (
        find_similar_text_pairs(distinct_names, "date_of_birth", "name", MAX_NAME_EDITS)
        .groupBy("date_of_birth", *named_columns(name="greatest(text_a, text_b)"))
        .agg(*named_columns(respelled="min(least(text_a, text_b))"))
    )
    corrected = lookup_join(
        fields, materialize(corrections, "spellings"), ["date_of_birth", "name"]
    )
    return corrected.selectExpr(
        "customer_id", "coalesce(respelled, name) AS name", *FIELDS[1:]
    )


def with_value_frequencies(fields: DataFrame) -> DataFrame:
    """Add ``holders_of_<field>``: the number of distinct people sharing a common value, or 0 for other values.

    People are distinguished by name or birth date, so one person with many ids does not make a value common.
    """
    result = fields
    for field in FIELDS:
        frequent_values = materialize(
            fields.groupBy(field)
            .count()
            .filter(f"count > {MAX_VARIANTS}")
            .dropna()
            .drop("count")
        )
        distinct_counts = ", ".join(
            f"count(DISTINCT {other})"
            for other in ("name", "date_of_birth")
            if other != field
        )
        frequencies = lookup_join(
            fields, frequent_values, [field], "left_semi"
        ).groupBy(field)
        frequencies = frequencies.agg(
            *named_columns(**{f"holders_of_{field}": f"greatest({distinct_counts}, 0)"})
        )
        result = lookup_join(
            result,
            materialize(frequencies.filter(f"holders_of_{field} > {MAX_VARIANTS}")),
            [field],
        )
    return result.fillna(0, [f"holders_of_{field}" for field in FIELDS])


def _build_match_keys(fields: DataFrame, rules: Mapping[Pattern, str]) -> DataFrame:
    """Build a match key (``mark``) from the values of each minimal pattern whose rule a customer satisfies."""
    flags = {pattern: f"meets_{index}" for index, pattern in enumerate(rules)}
    key_exprs = []
    for index, (pattern, flag) in enumerate(flags.items()):
        is_minimal = " AND ".join(
            [flag, *(f"NOT {flags[other]}" for other in flags if other < pattern)]
        )
        key_parts = [
            f"length(string({field})), ':', {field}"
            for field in FIELDS
            if field in pattern
        ]
        key_exprs.append(
            f"{index}, if({is_minimal}, concat({', '.join(key_parts)}), NULL)"
        )
    flagged = fields.selectExpr(
        "*", *[f"{rules[pattern]} AS {flag}" for pattern, flag in flags.items()]
    )
    stack_expr = (
        f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (pattern_no, mark)"
    )
    return flagged.selectExpr("customer_id", stack_expr).filter("mark IS NOT NULL")


def count_patterns(fields: DataFrame) -> dict[Pattern, int]:
    """Count the customer pairs that agree on exactly the fields of each pattern.

    Values are grouped by 64-bit hashes. A rare collision can change a count by one, but never creates a link.
    """
    num_customers = fields.count()
    hash_exprs = []
    for index, pattern in enumerate(PATTERNS[1:], 1):
        all_not_null = " AND ".join(f"{field} IS NOT NULL" for field in sorted(pattern))
        hash_exprs.append(
            f"{index}, if({all_not_null}, xxhash64({column_list(sorted(pattern))}), NULL)"
        )
    pair_counts = (
        fields.selectExpr(
            f"stack({len(hash_exprs)}, {', '.join(hash_exprs)}) AS (pattern_no, digest)"
        )
        .filter("digest IS NOT NULL")
        .groupBy("pattern_no", "digest")
        .count()
        .groupBy("pattern_no")
        .agg(
            *named_columns(
                doubled="sum(CAST(count AS DECIMAL(19)) * (count - 1)) FILTER (WHERE count > 1)"
            )
        )
    )
    inclusive_counts = {
        PATTERNS[index]: int(ordered_pairs or 0) // 2
        for index, ordered_pairs in pair_counts.collect()
    }
    inclusive_counts[frozenset()] = num_customers * (num_customers - 1) // 2
    return {
        pattern: sum(
            (-1) ** len(superset - pattern) * count
            for superset, count in inclusive_counts.items()
            if superset >= pattern
        )
        for pattern in PATTERNS
    }


def fit_model(counts: Mapping[Pattern, int]) -> MatchModel:
    """Estimate ``m`` and the prior match rate by expectation maximization.

    Nearly all pairs are non-matches, so ``u`` is the agreement rate over all pairs. Every rate is
    smoothed with a pseudocount of 0.5, which keeps it strictly between 0 and 1.
    """
    indicators = _build_indicator_matrix(PATTERNS)
    pair_counts = np.array([counts[pattern] for pattern in PATTERNS], dtype=float)
    u = (pair_counts @ indicators + 0.5) / (pair_counts.sum() + 1)
    matches = pair_counts * (indicators.sum(axis=1) >= 2)
    for _ in range(_EM_ITERATIONS):
        model = MatchModel(
            (matches @ indicators + 0.5) / (matches.sum() + 1),
            u,
            (matches.sum() + 0.5) / (pair_counts.sum() + 1),
        )
        matches = pair_counts * model.probabilities(PATTERNS)
    return model


def build_match_rules(
    model: MatchModel,
    num_customers: int,
    threshold: float,
    deterministic_fields: Collection[str],
) -> dict[Pattern, str]:
    """Build a SQL predicate per pattern that decides whether customers agreeing on its fields are linked.

    The model's odds assume values of typical frequency, so they are divided by a common value's relative frequency.
    Placeholders tend to co-occur, so at least one of the values must not be far more frequent than is typical.
    """
    frequency_ratios = {
        field: f"greatest(holders_of_{field} / {literal(float(num_customers * u + 1))}, 1)"
        for field, u in zip(FIELDS, model.u)
    }
    multi_field_patterns = [pattern for pattern in PATTERNS if len(pattern) > 1]
    margins = model.odds(multi_field_patterns) * (1 - threshold) / threshold
    rules = {}
    for pattern, margin in zip(multi_field_patterns, margins.tolist()):
        ratios = [frequency_ratios[field] for field in sorted(pattern)]
        rules[pattern] = (
            f"{' * '.join(ratios)} <= {literal(margin)} AND least({', '.join(ratios)}) <= {MAX_VARIANTS}"
        )
    return rules | dict.fromkeys(
        [frozenset(FIELDS), *(frozenset([field]) for field in deterministic_fields)],
        "true",
    )


def build_master_records(linked_customers: DataFrame) -> DataFrame:
    """Return one record per person, with the latest non-null value of each attribute and the earliest signup date."""
    recency = "struct(last_load_ts IS NULL, last_load_ts, customer_id)"
    agg_exprs = {
        name: f"max_by({name}, {recency}) FILTER (WHERE {name} IS NOT NULL)"
        for name in CUSTOMER_DETAILS
    }
    agg_exprs["signup_date"] = "min(signup_date)"
    return linked_customers.groupBy("person_id").agg(
        *named_columns(customer_ids="count(*)", **agg_exprs)
    )


def link_customers(
    warehouse: Warehouse,
    customers: DataFrame,
    threshold: float = 0.9,
    deterministic_fields: Collection[str] = ("email",),
) -> DataFrame:
    """Write the ``match_weights``, ``customer_persons`` and ``master_customers`` marts, and return the last.

    Args:
        threshold: Minimum match probability for merging a pair that agrees on multiple fields.
        deterministic_fields: Fields that establish a match on their own. An unsupervised model only finds evidence
            in fields that agree together, so it cannot learn that an email address has one owner. A value shared
            by too many distinct people is considered a placeholder and treated as null.
    """
    with temporary_results(warehouse.spark):
        customers = materialize(customers, "customers")
        cleaned_columns = {
            field: expr(f"if(holders_of_{field} = 0, {field}, NULL)")
            for field in deterministic_fields
        }
        fields = materialize(
            with_value_frequencies(
                materialize(normalize_match_fields(customers))
            ).withColumns(cleaned_columns),
            "fields",
        )
        model = fit_model(count_patterns(fields))
        warehouse.mart("match_weights").replace(model.weights(warehouse.spark))
        match_keys = _build_match_keys(
            fields,
            build_match_rules(model, fields.count(), threshold, deterministic_fields),
        )
        edges = build_edges_by_shared_value(
            match_keys, "customer_id", ["pattern_no", "mark"]
        )
        persons = warehouse.mart("customer_persons").replace(
            assign_person_ids(customers.select("customer_id"), edges)
        )
        master_records = build_master_records(
            customers.join(persons.read(), "customer_id")
        )
        return warehouse.mart("master_customers").replace(master_records).read()


def customer_record_linkage(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge probable duplicate customers into one master record per person."""
    return link_customers(
        Warehouse(spark, warehouse_dir), read_customers(spark, tables_dir)
    )
