"""The streaming jobs over raw rows, by the name of the warehouse table that each keeps current."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caselake.feeds import CALL_LOGS, CUSTOMERS, SOCIAL_MEDIA, Feed
from caselake.storage.warehouse import Warehouse
from caselake.streaming.escalations import match_escalations
from caselake.streaming.marts import maintain_customers, maintain_fact
from caselake.streaming.monitors import (
    count_hourly_volume,
    monitor_quality,
    track_open_cases,
)
from caselake.streaming.runner import Runner

STREAMS: Mapping[
    str, Callable[[Mapping[Feed, DataFrame], Warehouse, Runner], StreamingQuery]
] = {
    "fact_complaints": lambda feeds, warehouse, runner: maintain_fact(
        feeds, warehouse.fact, runner
    ),
    "dim_customers": lambda feeds, warehouse, runner: maintain_customers(
        feeds[CUSTOMERS], warehouse.mart("dim_customers"), runner
    ),
    "hourly_volume": lambda feeds, warehouse, runner: count_hourly_volume(
        feeds, warehouse.mart("hourly_volume"), runner
    ),
    "quality_monitor": lambda feeds, warehouse, runner: monitor_quality(
        feeds,
        warehouse.raw(CUSTOMERS).read(),
        warehouse.audit("quality_monitor"),
        runner,
    ),
    "open_cases": lambda feeds, warehouse, runner: track_open_cases(
        feeds, warehouse.complaint_states, warehouse.mart("open_cases"), runner
    ),
    "social_escalations": lambda feeds, warehouse, runner: match_escalations(
        feeds[CALL_LOGS],
        feeds[SOCIAL_MEDIA],
        warehouse.mart("contacts"),
        warehouse.mart("social_escalations"),
        runner,
    ),
}
