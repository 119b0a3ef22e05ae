"""Streaming upserts from the raw feeds into the fact table and the customer dimension.

Both keep the latest row per key, so they tolerate late, duplicate and replayed rows without a high-water mark.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caselake.feeds import Feed
from caselake.models.dimensions import update_customers
from caselake.models.staging import stage_complaints
from caselake.operators.merge import upsert_latest
from caselake.storage.table import Table
from caselake.streaming.runner import Runner


def maintain_fact(
    feeds: Mapping[Feed, DataFrame], fact: Table, runner: Runner
) -> StreamingQuery:
    """Upsert each micro-batch of the complaint feeds into a fact table with one row per complaint ID."""
    return runner.for_each_batch(
        stage_complaints(feeds),
        lambda batch_df, _: upsert_latest(
            fact, batch_df, ["complaint_id"], "load_timestamp"
        ),
    )


def maintain_customers(
    customers: DataFrame, dimension: Table, runner: Runner
) -> StreamingQuery:
    """Upsert each micro-batch of raw customer records into the customer dimension."""
    return runner.for_each_batch(
        customers, lambda batch_df, _: update_customers(dimension, batch_df)
    )
