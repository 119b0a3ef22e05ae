"""Estimate each agent's effect on call duration, controlling for complaint category.

Log call duration is modelled as a category effect plus an agent effect, fitted by least squares with a ridge
penalty on the agent effects. Calls are aggregated to one cell per agent and category. Given the category effects
``c``, each agent's effect is a shrunken mean of residuals; substituting it leaves the linear system
``S c = b`` with one equation per category.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caselake.feeds import CALL_LOGS
from caselake.functions.expressions import literal, named_columns
from caselake.models.fact import DURATION_SECONDS, read_current_complaints
from caselake.sources.literals import create_literal_df
from caselake.storage.scratch import materialize, self_contained

# Ridge penalty, equivalent to giving every agent this many extra calls with zero residual.
AGENT_PENALTY = 10

# Up to this many categories, ``S`` is small enough to build as a dense matrix and solve directly.
DIRECT_SOLVE_CATEGORIES = 256

_TOLERANCE = 1e-24
_MAX_ITERATIONS = 1_000


@self_contained
def agent_effects(
    calls: DataFrame, direct_up_to: int = DIRECT_SOLVE_CATEGORIES
) -> DataFrame:
    """Return each ``agent_id`` with its number of ``calls`` and its ``effect`` on ``y``, controlling for ``category``."""
    cells = materialize(
        calls.groupBy("agent_id", "category").agg(
            *named_columns(n="count(*)", total="sum(y)")
        ),
        "cells",
    )
    equations = materialize(_compute_category_residuals(cells, "total"), "equations")
    solve = _solve_directly if equations.count() <= direct_up_to else _solve_iteratively
    effect_expr = f"sum(total - n * effect) / (sum(n) + {AGENT_PENALTY})"
    cells_with_effects = cells.join(solve(cells, equations), "category")
    return cells_with_effects.groupBy("agent_id").agg(
        *named_columns(calls="sum(n)", effect=effect_expr)
    )


def _compute_category_residuals(cells: DataFrame, value_expr: str) -> DataFrame:
    """Return each category's call count ``n`` and the residual ``rest`` of ``value_expr`` net of agent effects.

    The residual is ``b`` for the cell totals, and ``S c`` for ``n * c``.
    """
    agent_means = cells.groupBy("agent_id").agg(
        *named_columns(per_call=f"sum({value_expr}) / (sum(n) + {AGENT_PENALTY})")
    )
    residual_aggs = named_columns(n="sum(n)", rest=f"sum({value_expr} - n * per_call)")
    return cells.join(agent_means, "agent_id").groupBy("category").agg(*residual_aggs)


def _solve_directly(cells: DataFrame, equations: DataFrame) -> DataFrame:
    """Build ``S`` from per-partition sums of agent contributions, then solve the system on the driver."""
    spark = cells.sparkSession
    rows = equations.collect()
    size = len(rows)

    def sum_agent_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((size, size))
        for batch in batches:
            counts = np.zeros((batch.num_rows, size))
            entries = batch["mix"].flatten()
            counts[batch["mix"].value_parent_indices(), entries.field("position")] = (
                entries.field("n")
            )
            partial_sum += counts.T @ (
                counts / (counts.sum(axis=1, keepdims=True) + AGENT_PENALTY)
            )
        yield pa.record_batch(
            {"entry": np.arange(size * size), "value": partial_sum.ravel()}
        )

    category_index = create_literal_df(
        spark, enumerate(row.category for row in rows), "position int, category string"
    )
    agent_counts = (
        cells.join(category_index, "category")
        .groupBy("agent_id")
        .agg(*named_columns(mix="collect_list(struct(position, n))"))
    )
    matrix = np.diag([float(row.n) for row in rows])
    partial_sums = agent_counts.mapInArrow(
        sum_agent_contributions, "entry long, value double"
    )
    for flat_index, value in partial_sums.groupBy("entry").sum("value").collect():
        matrix.flat[flat_index] -= value
    effects = np.linalg.solve(matrix, [row.rest for row in rows])
    return create_literal_df(
        spark,
        zip((row.category for row in rows), effects.tolist()),
        "category string, effect double",
    )


def _solve_iteratively(cells: DataFrame, equations: DataFrame) -> DataFrame:
    """Solve by conjugate gradients, preconditioned by category size. Vectors are DataFrames, so this scales to any size."""
    state = equations.selectExpr(
        "category", "0D AS effect", "rest AS residual", "rest / n AS direction"
    )
    error = initial_error = equations.selectExpr(
        "coalesce(sum(rest * rest / n), 0)"
    ).collect()[0][0]
    for _ in range(_MAX_ITERATIONS):
        if error <= _TOLERANCE * initial_error:
            return state.select("category", "effect")
        with_matvec = materialize(
            state.join(
                _compute_category_residuals(
                    cells.join(state, "category"), "n * direction"
                ),
                "category",
            )
        )
        step_size = literal(
            error / with_matvec.selectExpr("sum(direction * rest)").collect()[0][0]
        )
        updated = with_matvec.selectExpr(
            "category",
            "n",
            "direction",
            f"effect + {step_size} * direction AS effect",
            f"residual - {step_size} * rest AS residual",
        )
        previous_error = error
        error = updated.selectExpr("sum(residual * residual / n)").collect()[0][0]
        direction_expr = (
            f"residual / n + {literal(error / previous_error)} * direction AS direction"
        )
        state = updated.selectExpr("category", "effect", "residual", direction_expr)
    raise ArithmeticError(
        f"the category effects did not settle within {_MAX_ITERATIONS} iterations"
    )


def agent_adjusted_call_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each agent's ``time_factor``. Values above 1 mean longer calls than expected for their categories."""
    calls = (
        read_current_complaints(spark, tables_dir, [CALL_LOGS])
        .filter(
            "agent_id IS NOT NULL AND complaint_category IS NOT NULL AND resolution_date > complaint_date"
        )
        .selectExpr(
            "agent_id", "complaint_category AS category", f"ln({DURATION_SECONDS}) AS y"
        )
    )
    return agent_effects(calls).selectExpr(
        "agent_id", "calls", "exp(effect) AS time_factor"
    )
