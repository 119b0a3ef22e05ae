"""Warehouse directory layout."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from caselake.feeds import Feed
from caselake.functions.times import day_of
from caselake.storage.location import Location
from caselake.storage.scratch import scratch_folder
from caselake.storage.table import TableMetadata, Table

SCHEMAS = ("raw", "mart", "audit")

# Marts with one row per complaint. Updates mostly affect recent complaints, so these are clustered by load date.
_COMPLAINT_MARTS = ("fact_complaints", "fact_complaints_current", "complaint_states")


class Warehouse:
    """Tables in three schemas: ``raw`` for loaded history, ``mart`` for models and ``audit`` for check results.

    If ``root`` is omitted, a new, empty warehouse in scratch storage is used.
    """

    def __init__(self, spark: SparkSession, root: object | None = None):
        self.spark = spark
        self.root = (
            scratch_folder(spark, "warehouse")
            if root is None
            else Location(spark, root)
        )
        self.arrivals = self.root / "arrivals"
        self.ledger = Table(self.root / "raw/file_ledger")
        self.fact, self.current_fact, self.complaint_states = map(
            self.mart, _COMPLAINT_MARTS
        )

    def raw(self, feed: Feed) -> Table:
        return Table(self.root / f"raw/{feed.name}")

    def raw_versions(self, feeds: Iterable[Feed]) -> TableMetadata:
        """Return the current version of each feed's raw table, as lineage metadata for derived tables."""
        return {table.location.url: table.version for table in map(self.raw, feeds)}

    def mart(self, name: str) -> Table:
        layout = (
            (day_of("load_timestamp"), ["complaint_id"])
            if name in _COMPLAINT_MARTS
            else ()
        )
        return Table(self.root / f"mart/{name}", *layout)

    def audit(self, name: str) -> Table:
        return Table(self.root / f"audit/{name}")

    def publish_views(self) -> list[str]:
        """Register each table as a temporary view named ``<schema>_<table>`` and return the view names."""
        views = []
        for schema in SCHEMAS:
            for name in (self.root / schema).names():
                table = Table(self.root / schema / name)
                if table.exists():
                    table.read().createOrReplaceTempView(f"{schema}_{name}")
                    views.append(f"{schema}_{name}")
        return views
