"""Incremental pipeline from source deliveries to the fact table, using one lake and no daily schedule."""

from collections.abc import Sequence
from datetime import datetime

from caselake.control.runs import Outcome
from caselake.feeds import COMPLAINT_FEEDS
from caselake.models.staging import stage_complaints
from caselake.plans.extract import run_extract
from caselake.plans.load import Loader
from caselake.sources.feed_sources import FeedSource
from caselake.storage.lake import Lake
from caselake.storage.warehouse import Warehouse
from caselake.streaming.marts import maintain_fact
from caselake.streaming.runner import Runner, read_raw_stream


def run_intake(
    sources: Sequence[FeedSource], lake: Lake, warehouse: Warehouse, clock: datetime
) -> dict[str, Outcome]:
    """Extract new inputs, load them using the file ledger, and upsert the stream of loaded rows into the fact table.

    Each stage reads the previous stage's persisted output, so a run can resume after any interruption and is a
    no-op without new inputs. The fact table keeps the latest row per ID and needs no high-water mark, so a feed
    with no files does not block the others. Returns the extract and load outcomes.

    Raises:
        RuntimeError: If a feed could not be extracted. Raised after the other feeds have been merged.
    """
    extract_outcome = run_extract(sources, lake, clock)
    feeds = [source.feed for source in sources]
    load_outcome = Loader(
        lake, warehouse, clock, feeds, arrivals=warehouse.arrivals
    ).run(required=[])
    streams = {
        feed: read_raw_stream(lake.spark, feed, warehouse.arrivals / feed.name)
        for feed in COMPLAINT_FEEDS
    }
    fact = warehouse.fact.create(dict(stage_complaints(streams).dtypes))
    maintain_fact(streams, fact, Runner(warehouse.root / "progress/intake"))
    extract_outcome.or_raise()
    return {"extract": extract_outcome, "load": load_outcome}
