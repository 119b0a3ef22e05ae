"""Staging views that rename raw columns for the marts and drop rows with a null key.

The functions that take a DataFrame also support streaming DataFrames.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from caselake.feeds import AGENTS, CALL_LOGS, CUSTOMERS, SOCIAL_MEDIA, WEBFORMS, Feed
from caselake.functions.expressions import literal
from caselake.operators.stack import union_by_name
from caselake.sources.tables import read_raw


class Channel(NamedTuple):
    """A complaint channel and the channel-specific column names in its raw table."""

    name: str
    complaint_id: str
    complaint_date: str
    resolution_date: str
    generation_date: str


CHANNEL_BY_FEED = {
    CALL_LOGS: Channel(
        "call",
        "call_id",
        "call_start_time",
        "call_end_time",
        "call_logs_generation_date",
    ),
    WEBFORMS: Channel(
        "webform",
        "request_id",
        "request_date",
        "resolution_date",
        "webform_generation_date",
    ),
    SOCIAL_MEDIA: Channel(
        "social",
        "complaint_id",
        "request_date",
        "resolution_date",
        "media_complaint_generation_date",
    ),
}


def get_staging_columns(feed: Feed) -> list[str]:
    """Return the select expressions for a feed's staging view. Complaint feeds map to a common schema."""
    if feed == CUSTOMERS:
        detail_columns = (
            "gender",
            "date_of_birth",
            "signup_date",
            "lower(email) AS email",
            "address",
        )
        return [
            "customer_id",
            "name AS customer_name",
            *detail_columns,
            "load_timestamp",
        ]
    if feed == AGENTS:
        return [
            "agent_id",
            "name AS agent_name",
            "experience AS experience_type",
            "state",
            "load_timestamp",
        ]
    channel = CHANNEL_BY_FEED[feed]
    return [
        f"{channel.complaint_id} AS complaint_id",
        "customer_id",
        "agent_id",
        "complaint_category",
        "resolution_status",
        f"{channel.complaint_date} AS complaint_date",
        f"{channel.resolution_date} AS resolution_date",
        f"{literal(channel.name)} AS channel",
        "load_timestamp",
    ]


def key_not_null_condition(feed: Feed) -> str:
    """Return a SQL predicate requiring a non-null key (the raw table's first column). Empty strings pass."""
    return f"{next(iter(feed.raw_columns))} IS NOT NULL"


def to_complaint_schema(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Map a complaint feed to the common complaint schema without filtering rows."""
    return raw_df.selectExpr(*get_staging_columns(feed))


def union_channels(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the complaint feeds without deduplicating. Other feeds are ignored."""
    return union_by_name(
        to_complaint_schema(feed, df)
        for feed, df in raw_by_feed.items()
        if feed in CHANNEL_BY_FEED
    )


def stage_complaints(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the complaint feeds and drop rows with a null ID. Empty-string IDs are kept."""
    return union_channels(raw_by_feed).filter("complaint_id IS NOT NULL")


def stage_customers(raw_df: DataFrame) -> DataFrame:
    """Stage all versions of customers with a non-null ID, lowercasing the email."""
    return stage_feed(CUSTOMERS, raw_df)


def stage_agents(raw_df: DataFrame) -> DataFrame:
    """Stage all versions of agents with a non-null ID."""
    return stage_feed(AGENTS, raw_df)


def stage_feed(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Drop rows with a null key and select the feed's staging columns."""
    return raw_df.filter(key_not_null_condition(feed)).selectExpr(
        *get_staging_columns(feed)
    )


def view_name(feed: Feed) -> str:
    return f"stg_{feed.name}"


def publish_view(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Register a feed's staged rows as the temp view ``view_name(feed)`` and return them."""
    staged_df = stage_feed(feed, raw_df)
    staged_df.createOrReplaceTempView(view_name(feed))
    return staged_df


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the customers staging view."""
    return publish_view(CUSTOMERS, read_raw(spark, tables_dir, CUSTOMERS))


def stg_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the agents staging view."""
    return publish_view(AGENTS, read_raw(spark, tables_dir, AGENTS))


def stg_call_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the call logs staging view with the complaint schema.

    The call end time is used as the resolution date, even for unresolved calls.
    """
    return publish_view(CALL_LOGS, read_raw(spark, tables_dir, CALL_LOGS))


def stg_webforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the web forms staging view with the complaint schema."""
    return publish_view(WEBFORMS, read_raw(spark, tables_dir, WEBFORMS))


def stg_social_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the staging view for posts from all social networks with the complaint schema."""
    return publish_view(SOCIAL_MEDIA, read_raw(spark, tables_dir, SOCIAL_MEDIA))
