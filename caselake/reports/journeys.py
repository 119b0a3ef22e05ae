"""Customer journey reports: repeat complaints, episodes and channel switches.

The data is skewed: one account may hold a third of all complaints, so no report sorts all of a customer's
complaints in a single task.
"""

from pyspark.sql import DataFrame, SparkSession

from caselake.functions.expressions import named_columns
from caselake.functions.times import (
    MICROS_PER_HOUR,
    day_of,
    truncate_to_hour,
    seconds_between,
    to_micros,
)
from caselake.models.fact import CHANNEL_BIT, read_current_complaints
from caselake.operators.timeline import (
    RunningAggregateSpec,
    with_previous_row,
    with_running_aggregates,
)
from caselake.storage.scratch import materialize

REPEAT_WITHIN_HOURS = 168

# Must be at least a day so that complaints on the same calendar day always belong to the same episode.
EPISODE_GAP_HOURS = 48


def _read_complaints_with_customer_and_date(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    return read_current_complaints(spark, tables_dir).filter(
        "customer_id IS NOT NULL AND complaint_date IS NOT NULL"
    )


def repeat_complaints(
    spark: SparkSession, tables_dir: str, within_hours: int = REPEAT_WITHIN_HOURS
) -> DataFrame:
    """Return complaints made within ``within_hours`` of an earlier one with the same customer and category.

    Each complaint emits a +1 event when it is made and a -1 event when its window expires, so a running sum
    counts the earlier complaints without a self-join.
    """
    columns = (
        "channel",
        "complaint_id",
        "customer_id",
        "complaint_category",
        "complaint_date",
    )
    complaints = materialize(
        _read_complaints_with_customer_and_date(spark, tables_dir)
        .select(*columns)
        .dropna()
    )
    event_micros = to_micros("complaint_date")
    arrivals = complaints.selectExpr("*", f"{event_micros} AS instant", "1 AS change")
    expiries = complaints.selectExpr(
        "customer_id",
        "complaint_category",
        f"{event_micros} + {within_hours * MICROS_PER_HOUR} AS instant",
        "-1 AS change",
    )
    running_spec = RunningAggregateSpec(
        keys=["customer_id", "complaint_category"],
        position="instant",
        slice_by=f"instant DIV {MICROS_PER_HOUR}",
        sums={"earlier_complaints": "change"},
        maxima={"previous_date": "complaint_date"},
        inclusive=False,
    )
    timeline = with_running_aggregates(
        arrivals.unionByName(expiries, allowMissingColumns=True), running_spec
    )
    repeats = timeline.filter("change = 1 AND earlier_complaints > 0")
    return repeats.select(*columns, "earlier_complaints", "previous_date")


def complaint_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each customer's complaints into episodes separated by more than two days of inactivity.

    Complaints are pre-aggregated to one row per customer and day, so only the daily rows are sorted.
    """
    day_window = "OVER (PARTITION BY customer_id ORDER BY day)"
    event = "struct(complaint_date AS time, channel)"
    is_same_episode = f"earliest.time - lag(latest.time) {day_window} <= INTERVAL {EPISODE_GAP_HOURS} HOURS"
    daily_aggs = named_columns(
        earliest=f"min({event})",
        latest=f"max({event})",
        n="count(*)",
        channels=f"bit_or({CHANNEL_BIT})",
    )
    episode_aggs = named_columns(
        episode_start="min(earliest).time",
        episode_end="max(latest).time",
        complaints="sum(n)",
        channels="bit_count(bit_or(channels))",
        first_channel="min(earliest).channel",
        last_channel="max(latest).channel",
    )
    return (
        _read_complaints_with_customer_and_date(spark, tables_dir)
        .groupBy("customer_id", *named_columns(day=day_of("complaint_date")))
        .agg(*daily_aggs)
        .selectExpr("*", f"{is_same_episode} AS continues")
        .selectExpr(
            "*", f"int(count_if(continues IS NOT TRUE) {day_window}) AS episode_no"
        )
        .groupBy("customer_id", "episode_no")
        .agg(*episode_aggs)
    )


def channel_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report channel transitions between each customer's consecutive complaints, with the mean time gap.

    Complaints with the same customer, timestamp and channel have a zero gap, so they are pre-aggregated to a count.
    """
    event_counts = (
        _read_complaints_with_customer_and_date(spark, tables_dir)
        .groupBy("customer_id", "complaint_date", "channel")
        .count()
    )
    gap_seconds = seconds_between("previous.complaint_date", "complaint_date")
    transitions_expr = f"stack(2, previous.channel, 1L, {gap_seconds}, channel, count - 1, 0D) AS (from_channel, steps, seconds)"
    return (
        with_previous_row(
            event_counts,
            ["customer_id"],
            ["complaint_date", "channel"],
            truncate_to_hour("complaint_date"),
        )
        .selectExpr(transitions_expr, "channel AS to_channel")
        .filter("from_channel IS NOT NULL AND steps > 0")
        .groupBy("from_channel", "to_channel")
        .agg(*named_columns(switches="sum(steps)", seconds="sum(seconds)"))
        .selectExpr(
            "from_channel",
            "to_channel",
            "switches",
            "switches / sum(switches) OVER (PARTITION BY from_channel) AS share",
            "seconds / switches / 3600 AS mean_gap_hours",
        )
    )
