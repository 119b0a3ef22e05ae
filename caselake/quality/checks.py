"""Four types of declarative data-quality checks, run together or individually. Nulls fail only ``NotNull``."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from caselake.control.runs import Outcome
from caselake.functions.expressions import named_columns, is_in
from caselake.operators.skew import lookup_join
from caselake.operators.stack import union_by_name
from caselake.sources.literals import create_literal_df

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A data-quality check on a single column of a model."""

    model: str
    column: str

    name: ClassVar[str]

    # SQL expression for the failure count of one candidate value, in terms of ``rows`` and ``has_parent``.
    failures: ClassVar[str]

    @property
    def suspect(self) -> str:
        """SQL expression for the candidate value to group a row by; null if the row cannot fail the check."""
        return self.column

    @abstractmethod
    def violations(self, models: Models) -> DataFrame:
        """Return one row per failure; the check passes if there are none."""


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row with a null value."""

    name = "not_null"
    failures = "rows"

    @property
    def suspect(self) -> str:
        return f"if({self.column} IS NULL, '', NULL)"

    def violations(self, models: Models) -> DataFrame:
        return models[self.model].filter(f"{self.column} IS NULL")


@dataclass(frozen=True)
class Unique(Check):
    """Counts one failure per value that occurs more than once."""

    name = "unique"
    failures = "if(rows > 1, 1, 0)"

    def violations(self, models: Models) -> DataFrame:
        grouped = (
            models[self.model].filter(f"{self.column} IS NOT NULL").groupBy(self.column)
        )
        return grouped.agg(*named_columns(n_records="count(*)")).filter("n_records > 1")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct value not in ``values``. Matching is case- and whitespace-sensitive."""

    values: tuple[str, ...]

    name = "accepted_values"
    failures = "1"

    @property
    def suspect(self) -> str:
        return f"if({is_in(self.column, self.values)}, NULL, {self.column})"

    def violations(self, models: Models) -> DataFrame:
        grouped = (
            models[self.model]
            .filter(f"{self.suspect} IS NOT NULL")
            .groupBy(self.column)
        )
        return grouped.agg(*named_columns(n_records="count(*)"))


@dataclass(frozen=True)
class Relationship(Check):
    """Counts one failure per row whose foreign key is missing from the same-named column of the ``parent`` model."""

    parent: str

    name = "relationships"
    failures = "if(has_parent, 0, rows)"

    def violations(self, models: Models) -> DataFrame:
        child_df = models[self.model].filter(f"{self.column} IS NOT NULL")
        return lookup_join(child_df, models[self.parent], [self.column], "left_anti")


def run_checks(models: Models, checks: Sequence[Check]) -> Outcome:
    """Count the failures of each check and return a failed outcome if any check fails.

    Regardless of the number of checks, each model is scanned once and there is one large shuffle: rows are unpivoted
    into candidate values, which are pre-aggregated per check on the map side. Parent keys are unioned into the same
    aggregation, which avoids a skewed join on hot keys.
    """
    exprs_by_model = defaultdict(list)
    for check_no, check in enumerate(checks):
        exprs_by_model[check.model].append(
            f"{check_no}, string({check.suspect}), false"
        )
        if isinstance(check, Relationship):
            exprs_by_model[check.parent].append(
                f"{check_no}, string({check.column}), true"
            )
    candidates_df = union_by_name(
        models[model].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (check_no, value, is_parent)"
        )
        for model, exprs in exprs_by_model.items()
    )
    when_clauses = " ".join(
        f"WHEN {check_no} THEN {check.failures}"
        for check_no, check in enumerate(checks)
    )
    failure_counts = dict(
        candidates_df.filter("value IS NOT NULL")
        .groupBy("check_no", "value")
        .agg(*named_columns(rows="count(*)", has_parent="bool_or(is_parent)"))
        .groupBy("check_no")
        .agg(*named_columns(failures=f"sum(CASE check_no {when_clauses} END)"))
        .collect()
    )
    results = [
        (check, failure_counts.get(check_no, 0))
        for check_no, check in enumerate(checks)
    ]
    report_df = create_literal_df(
        candidates_df.sparkSession,
        [
            (check.model, check.column, check.name, failures, not failures)
            for check, failures in results
        ],
        "model string, column_name string, check_name string, failures bigint, passed boolean",
    )
    return Outcome(
        report_df,
        [
            f"{check.name} on {check.model}.{check.column}"
            for check, failures in results
            if failures
        ],
    )
