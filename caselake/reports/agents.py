"""Workload and performance reports by agent and state."""

from pyspark.sql import DataFrame, SparkSession

from caselake.feeds import CALL_LOGS
from caselake.functions.expressions import named_columns
from caselake.functions.times import truncate_to_week
from caselake.models.dimensions import read_agents
from caselake.models.fact import DURATION_SECONDS, IS_RESOLVED, read_current_complaints
from caselake.operators.latest import top_per_key


def agent_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each agent's workload, resolution rate, mean call duration and in-state rank by resolved complaints."""
    mean_duration = f"avg({DURATION_SECONDS}) FILTER (WHERE channel = 'call' AND resolution_date >= complaint_date)"
    agent_metrics = (
        read_current_complaints(spark, tables_dir)
        .groupBy("agent_id")
        .agg(
            *named_columns(
                complaints="count(*)",
                resolved=f"count_if({IS_RESOLVED})",
                mean_call_seconds=mean_duration,
            )
        )
    )
    return (
        read_agents(spark, tables_dir)
        .join(agent_metrics, "agent_id", "left")
        .fillna(0, ["complaints", "resolved"])
        .selectExpr(
            "agent_id",
            "agent_name",
            "state",
            "complaints",
            "resolved",
            "try_divide(resolved, complaints) AS resolution_rate",
            "mean_call_seconds",
            "rank() OVER (PARTITION BY state ORDER BY resolved DESC) AS state_rank",
        )
    )


def top_categories_by_state(
    spark: SparkSession, tables_dir: str, count: int = 3
) -> DataFrame:
    """Return the most frequent categories per agent state and week, with each category's share of complaints."""
    per_agent = (
        read_current_complaints(spark, tables_dir)
        .filter("complaint_date IS NOT NULL AND complaint_category IS NOT NULL")
        .groupBy(
            "agent_id",
            *named_columns(week_start=truncate_to_week("complaint_date")),
            "complaint_category",
        )
        .count()
    )
    per_state = (
        per_agent.join(
            read_agents(spark, tables_dir).filter("state IS NOT NULL"), "agent_id"
        )
        .groupBy("state", "week_start", "complaint_category")
        .agg(*named_columns(complaints="sum(count)"))
        .selectExpr(
            "*",
            "complaints / sum(complaints) OVER (PARTITION BY state, week_start) AS share",
        )
    )
    top_n = top_per_key(
        per_state,
        ["state", "week_start"],
        "complaints DESC, complaint_category",
        count,
        "category_rank",
    )
    return top_n.select(
        "state",
        "week_start",
        "category_rank",
        "complaint_category",
        "complaints",
        "share",
    )


def call_review_sample(
    spark: SparkSession, tables_dir: str, per_agent: int = 5, seed: int = 0
) -> DataFrame:
    """Sample each agent's calls for quality review, taking the lowest hashes so the sample is deterministic."""
    calls = read_current_complaints(spark, tables_dir, [CALL_LOGS]).filter(
        "agent_id IS NOT NULL"
    )
    sampled = top_per_key(
        calls,
        ["agent_id"],
        f"xxhash64({seed}, complaint_id), complaint_id",
        per_agent,
        "draw_no",
    )
    return sampled.join(
        calls.groupBy("agent_id").agg(*named_columns(agent_calls="count(*)")),
        "agent_id",
    ).select(
        "complaint_id",
        "agent_id",
        "customer_id",
        "complaint_date",
        "resolution_status",
        "agent_calls",
    )
