"""The end-to-end daily pipeline, from source extraction to the validated fact table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from caselake.control.runs import Outcome, record_run
from caselake.feeds import FEEDS
from caselake.plans.extract import run_extract
from caselake.plans.load import Loader
from caselake.plans.transform import run_transform
from caselake.sources.feed_sources import FeedSource
from caselake.storage.lake import Lake
from caselake.storage.warehouse import Warehouse


def run_daily_pipeline(
    sources: Sequence[FeedSource],
    lake: Lake,
    warehouse: Warehouse,
    clock: datetime,
    already_landed: DataFrame | None = None,
    **load_options: object,
) -> dict[str, Outcome]:
    """Run extract, load and transform, and return the outcome of each stage that ran.

    Each stage derives its pending work from persisted state, so an interrupted pipeline can simply be
    rerun. A failed stage ends the run: merging some feeds without the others would advance the fact table's
    high-water mark past rows that have yet to arrive. Each stage's report is stored as an audit table.
    A feed may have no new files, but if it has no raw rows yet, the load is blocked until its first files land.

    Args:
        already_landed: A listing of previously landed and loaded files that are not in ``lake``.
        load_options: Additional keyword arguments passed to ``Loader``.
    """
    feeds = list(
        {
            feed.name: feed for feed in (*FEEDS, *(source.feed for source in sources))
        }.values()
    )
    required_feeds = [feed for feed in feeds if not warehouse.raw(feed).was_written()]
    stages = {
        "extract": lambda: run_extract(sources, lake, clock, already_landed),
        "load": lambda: Loader(lake, warehouse, clock, feeds, **load_options).run(
            already_landed, required_feeds
        ),
        "transform": lambda: run_transform(warehouse),
    }
    outcomes = {}
    for name, run_stage in stages.items():
        outcomes[name] = record_run(warehouse, name, run_stage())
        if outcomes[name].failed:
            break
    return outcomes
