"""Feed sources that list each feed's inputs and conform them to the landing schema."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from caselake.feeds import AGENTS, CALL_LOGS, CUSTOMERS, SOCIAL_MEDIA, WEBFORMS, Feed
from caselake.functions.expressions import literal, quoted
from caselake.functions.paths import file_stem, has_suffix
from caselake.operators.conform import (
    LOAD_TIME_COLUMN,
    HeaderRule,
    conform_schema,
    parse_time_columns,
)
from caselake.sources.csv_files import read_csv, read_headers
from caselake.sources.database import Shards
from caselake.sources.json_files import read_json
from caselake.sources.listing import INPUT_COLUMN, list_files, to_stored_files
from caselake.sources.literals import create_literal_df
from caselake.sources.sheet import grid_to_table
from caselake.storage.location import Location


class FeedSource(ABC):
    """Base class for a feed's inputs: files, database tables or a worksheet. Each input lands as one output."""

    feed: Feed

    # How to handle an unparseable time value: "flag" rejects the whole input, "null" only sets the value to null.
    on_bad_time = "flag"

    @abstractmethod
    def inputs(self) -> DataFrame:
        """Return one row per input, with its ``input_name``, output ``stem`` and the metadata needed to read it."""

    @abstractmethod
    def read_text(self, inputs: Sequence[Row]) -> DataFrame:
        """Read the inputs as strings under the landing column names, with the input name in ``INPUT_COLUMN``."""

    def read(self, inputs: Sequence[Row]) -> DataFrame:
        """Read the inputs and convert their columns to the landing types."""
        return parse_time_columns(
            self.read_text(inputs), self.feed.landed_columns, self.on_bad_time
        )

    def headers(self, inputs: Sequence[Row]) -> dict[str, list[str]]:
        """Return each input's column names, if the feed keeps undeclared columns that vary between inputs."""
        return {}


class SourceFiles(FeedSource):
    """Files in the source store that match a key prefix and suffix.

    Args:
        prefix: Overrides the feed's default key prefix. It does not have to end with a slash.
        folder: Overrides the feed's default landing folder.
    """

    prefix: str
    suffix: str
    suffix_in_any_case = True

    def __init__(
        self,
        spark: SparkSession,
        source_dir: object,
        prefix: str | None = None,
        folder: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, source_dir)
        self.prefix = self.prefix if prefix is None else prefix
        self.feed = self.feed.landing_in(folder)

    @classmethod
    def is_input(cls, key_expr: str, prefix: str | None = None) -> str:
        """Build a SQL predicate that checks whether a file key belongs to this source."""
        prefix_expr = literal(cls.prefix if prefix is None else prefix)
        return f"(startswith({key_expr}, {prefix_expr}) AND {has_suffix(key_expr, cls.suffix, cls.suffix_in_any_case)})"

    @classmethod
    def inputs_among(cls, files_df: DataFrame, prefix: str | None = None) -> DataFrame:
        """Select this source's ``inputs`` from any file listing with a ``file_key`` column."""
        matching_df = files_df.filter(cls.is_input("file_key", prefix))
        return matching_df.selectExpr(
            "file_key AS input_name", f"{file_stem('file_key')} AS stem", "*"
        )

    def inputs(self) -> DataFrame:
        return self.inputs_among(list_files(self.root, [self.prefix]), self.prefix)


class CustomerFiles(SourceFiles):
    """Customer exports in CSV. Undeclared columns are kept."""

    feed = CUSTOMERS
    prefix = "customers/"
    suffix = ".csv"
    header_rule = HeaderRule(remove=" ", aliases={"customerid": "customer_id"})

    def read_text(self, inputs: Sequence[Row]) -> DataFrame:
        columns = list(self.feed.landed_columns)
        return read_csv(
            self.spark,
            to_stored_files(inputs),
            columns,
            keep_extra=True,
            rename=self.header_rule,
        )

    def headers(self, inputs: Sequence[Row]) -> dict[str, list[str]]:
        headers_by_file = read_headers(self.spark, to_stored_files(inputs))
        return {
            file.file_key: list(map(self.header_rule, header.fields))
            for file, header in headers_by_file.items()
        }


class CallLogFiles(SourceFiles):
    """Daily call logs in CSV. Calls are kept even if their timestamps cannot be parsed."""

    feed = CALL_LOGS
    prefix = "call logs/"
    suffix = ".csv"
    suffix_in_any_case = False
    header_rule = HeaderRule(remove=" :")
    on_bad_time = "null"

    def read_text(self, inputs: Sequence[Row]) -> DataFrame:
        columns = list(self.feed.landed_columns)
        return read_csv(
            self.spark,
            to_stored_files(inputs),
            columns,
            keep_extra=False,
            rename=self.header_rule,
        )


class SocialMediaFiles(SourceFiles):
    """Social-media complaints, one JSON document per file."""

    feed = SOCIAL_MEDIA
    prefix = "social_medias/"
    suffix = ".json"

    def read_text(self, inputs: Sequence[Row]) -> DataFrame:
        return read_json(
            self.spark, to_stored_files(inputs), list(self.feed.landed_columns)
        )


class WebformTables(FeedSource):
    """Daily tables from the web-form database, with the leftover row index column dropped.

    A table without that column violates the expected source schema and is rejected.
    """

    feed = WEBFORMS

    def __init__(self, shards: Shards, folder: str | None = None):
        self.shards = shards
        self.feed = self.feed.landing_in(folder)

    def inputs(self) -> DataFrame:
        return self.shards.table_names().selectExpr(
            "table_name AS input_name", "table_name AS stem"
        )

    def read_text(self, inputs: Sequence[Row]) -> DataFrame:
        df = self.shards.read([table.input_name for table in inputs], without="column1")
        string_schema = dict.fromkeys(self.feed.landed_columns, "string")
        return conform_schema(
            df.withColumnRenamed("table_name", INPUT_COLUMN),
            string_schema,
            keep_extra=True,
        )


class AgentSheet(FeedSource):
    """The staff worksheet, landed once with its original header and no type casts."""

    feed = AGENTS

    def __init__(self, grid_df: DataFrame, folder: str | None = None):
        self.grid = grid_df
        self.feed = self.feed.landing_in(folder)

    def inputs(self) -> DataFrame:
        return create_literal_df(
            self.grid.sparkSession,
            [(self.feed.name,) * 2],
            "input_name string, stem string",
        )

    def read_text(self, inputs: Sequence[Row]) -> DataFrame:
        min_columns = len(self.feed.raw_columns.keys() - {LOAD_TIME_COLUMN})
        df = grid_to_table(
            self.grid, min_columns, reserved=(LOAD_TIME_COLUMN, INPUT_COLUMN)
        )
        return df.selectExpr(
            "*", f"{literal(self.feed.name)} AS {quoted(INPUT_COLUMN)}"
        )


FILE_SOURCES = (CustomerFiles, CallLogFiles, SocialMediaFiles)


def file_sources(
    spark: SparkSession,
    source_dir: object,
    prefixes: Mapping[str, str] | None = None,
    folders: Mapping[str, str] | None = None,
) -> list[FeedSource]:
    """Create the three file sources for a store, with optional prefix and landing folder overrides by feed name."""
    prefixes, folders = prefixes or {}, folders or {}
    return [
        source_cls(
            spark,
            source_dir,
            prefixes.get(source_cls.feed.name),
            folders.get(source_cls.feed.name),
        )
        for source_cls in FILE_SOURCES
    ]
