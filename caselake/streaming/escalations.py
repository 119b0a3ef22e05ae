"""Detect escalations: customers who complain on social media within 24 hours of a call.

A stream-stream join would pair every call from a high-volume account with every post in the next 24 hours,
and would need a watermark that drops late rows. Instead, calls and posts are stored in one timeline table,
and each micro-batch runs an as-of join over only the rows it can affect.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caselake.functions.expressions import literal
from caselake.functions.times import day_of
from caselake.operators.merge import upsert_latest
from caselake.operators.skew import lookup_join
from caselake.operators.timeline import as_of_join
from caselake.storage.scratch import materialized
from caselake.storage.table import TableMetadata, Table
from caselake.streaming.runner import Runner

_POST_COLUMNS = ["complaint_id", "customer_id", "request_date"]
_MATCH_COLUMNS = {
    "complaint_id": "string",
    "customer_id": "string",
    "request_date": "timestamp_ntz",
    "call_id": "string",
    "call_start_time": "timestamp_ntz",
}
_ONE_DAY = "INTERVAL 24 HOURS"


def union_contacts(calls: DataFrame, posts: DataFrame) -> DataFrame:
    """Union raw calls and posts into a common schema, dropping rows with a null ID, customer or timestamp."""
    call_contacts = calls.selectExpr(
        "call_id AS id", "customer_id", "call_start_time AS time", "true AS is_call"
    )
    return call_contacts.union(
        posts.selectExpr("complaint_id", "customer_id", "request_date", "false")
    ).dropna()


def find_escalations(timeline: DataFrame) -> DataFrame:
    """Match each post from ``union_contacts`` to the customer's latest call in the preceding 24 hours."""
    posts = timeline.filter("NOT is_call").selectExpr(
        "id AS complaint_id", "customer_id", "time AS request_date"
    )
    calls = timeline.filter("is_call").selectExpr(
        "id AS call_id", "customer_id", "time AS call_start_time"
    )
    matched_df = as_of_join(
        posts, calls, "customer_id", time="request_date", since="call_start_time"
    )
    return matched_df.filter(f"request_date - call_start_time <= {_ONE_DAY}").select(
        *_MATCH_COLUMNS
    )


def _find_match_candidates(timeline: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return stored calls that could match the batch's posts, and stored posts that could match its calls."""
    min_time, max_time = batch_df.selectExpr("min(time)", "max(time)").collect()[0]
    if min_time is None:
        return batch_df
    join_key = "xxhash64(customer_id, {}, {})".format
    day = day_of("time")
    lookup_keys = ", ".join(
        join_key("NOT is_call", match_day)
        for match_day in (day, f"{day} + if(is_call, 1, -1)")
    )
    in_range_df = timeline.filter(
        f"time BETWEEN {literal(min_time)} - {_ONE_DAY} AND {literal(max_time)} + {_ONE_DAY}"
    )
    keyed_df = in_range_df.selectExpr("*", f"{join_key('is_call', day)} AS cell")
    return lookup_join(
        keyed_df,
        batch_df.selectExpr(f"explode(array({lookup_keys})) AS cell"),
        ["cell"],
        "left_semi",
    ).drop("cell")


def match_escalations(
    calls: DataFrame, posts: DataFrame, timeline: Table, matches: Table, runner: Runner
) -> StreamingQuery:
    """Upsert every post that follows a call into ``matches``, regardless of arrival order.

    A post is matched to its latest call in the micro-batch that delivers the second of the two, and an existing
    match is replaced only by one with a later call. The result is therefore independent of batch boundaries.
    """
    contacts = union_contacts(calls, posts)
    timeline.create(dict(contacts.dtypes))
    matches.create(_MATCH_COLUMNS)

    def process_batch(batch_df: DataFrame, commit_marker: TableMetadata) -> None:
        if timeline.has(commit_marker):
            return
        with materialized(
            batch_df.union(_find_match_candidates(timeline.read(), batch_df))
        ) as candidates_df:
            with materialized(find_escalations(candidates_df)) as escalations_df:
                upsert_latest(matches, escalations_df, _POST_COLUMNS, "call_start_time")
        timeline.append(batch_df, commit_marker)

    return runner.for_each_batch(contacts, process_batch)
