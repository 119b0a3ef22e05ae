"""Command-line interface. Exits with status 1 when a run fails, so that a scheduler can detect the failure."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from caselake.control.runs import Outcome
from caselake.feeds import FEEDS
from caselake.jobs import JOBS
from caselake.plans.catalog import describe_catalog, publish_catalog
from caselake.plans.daily import run_daily_pipeline
from caselake.plans.extract import LIVE_SCHEMA, run_extract
from caselake.plans.load import Loader
from caselake.plans.salvage import run_salvage
from caselake.plans.transform import run_transform
from caselake.session import build_session
from caselake.sources.database import DatabaseSchema
from caselake.sources.feed_sources import (
    AgentSheet,
    CallLogFiles,
    FeedSource,
    WebformTables,
    file_sources,
)
from caselake.sources.sheet import read_sheet_export
from caselake.storage.lake import Lake
from caselake.storage.location import Location
from caselake.storage.table import Table
from caselake.storage.warehouse import Warehouse
from caselake.streaming.ingest import ingest_call_logs
from caselake.streaming.intake import run_intake
from caselake.streaming.jobs import STREAMS
from caselake.streaming.runner import Runner, read_raw_stream

Outcomes = dict[str, Outcome]


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _feed_setting(text: str) -> tuple[str, str]:
    feed_name, separator, value = text.partition("=")
    feed_names = [feed.name for feed in FEEDS]
    if not separator or feed_name not in feed_names:
        raise ArgumentTypeError(
            f"expected FEED=VALUE with one of the feeds {', '.join(feed_names)}"
        )
    return feed_name, value


_PER_FEED_KWARGS = {
    "type": _feed_setting,
    "action": "append",
    "default": [],
    "metavar": "FEED=VALUE",
}

OPTIONS = {
    "--source": {
        "help": "the store that holds the customer, call-log and social-media files"
    },
    "--prefix": {
        **_PER_FEED_KWARGS,
        "help": "what a feed's source keys start with, if not as usual",
    },
    "--folder": {
        **_PER_FEED_KWARGS,
        "help": "a feed's landing folder, if not the usual one",
    },
    "--agent-sheet": {"help": "the staff worksheet, saved as CSV"},
    "--database-url": {"help": "JDBC URL of the web-form database"},
    "--database-schema": {"default": LIVE_SCHEMA},
    "--database-options": {
        "help": "a JSON file of JDBC options, such as user and password"
    },
    "--lake": {"help": "the landing lake"},
    "--warehouse": {"help": "the warehouse folder"},
    "--clock": {"type": _utc_time, "help": "the time of the run in UTC; default: now"},
    "--refresh": {"action": "store_true", "help": "land all inputs again"},
    "--trust-times": {
        "action": "store_true",
        "help": "take files of the recorded size and time to be unchanged",
    },
    "--new-columns": {
        "action": "store_true",
        "help": "widen raw tables by the undeclared columns of their files",
    },
    "--full-refresh": {"action": "store_true", "help": "rebuild the fact"},
    "job": {"choices": JOBS, "metavar": "JOB"},
    "--tables": {"help": "a warehouse, or a folder of exported tables"},
    "--since": {
        "type": _utc_time,
        "help": "where history ends, for incremental jobs and fitted models",
    },
    "--model": {"help": "a new folder for the fitted model"},
    "--output": {"help": "a new folder for the result as Parquet"},
    "table": {"choices": STREAMS},
    "--arrivals": {
        "help": "a folder with one subfolder per feed, in which raw Parquet files appear"
    },
    "--landing": {"help": "the folder of the table in which call logs land"},
    "--progress": {"help": "a shared folder from which the job resumes"},
    "--interval": {"help": "keep running with this pause, such as '1 minute'"},
}
_DATABASE_FLAGS = ("--database-url", "--database-schema", "--database-options")
_SOURCE_FLAGS = ("--source", "--prefix", "--folder", "--agent-sheet", *_DATABASE_FLAGS)
_LOAD_FLAGS = ("--trust-times", "--new-columns", "--arrivals")


def _sources(spark: SparkSession, options: Namespace) -> list[FeedSource]:
    folders = dict(options.folder)
    sources = (
        file_sources(spark, options.source, dict(options.prefix), folders)
        if options.source
        else []
    )
    if options.agent_sheet:
        sources.append(
            AgentSheet(
                read_sheet_export(spark, options.agent_sheet), folders.get("agents")
            )
        )
    if options.database_url:
        options_path = options.database_options
        jdbc_options = (
            json.loads(Location(spark, options_path).read_bytes())
            if options_path
            else {}
        )
        db_schema = DatabaseSchema(
            spark, options.database_url, options.database_schema, jdbc_options
        )
        sources.append(WebformTables(db_schema, folders.get("webforms")))
    if not sources:
        raise SystemExit(
            "name at least one of --source, --agent-sheet and --database-url"
        )
    return sources


def _build_load_options(spark: SparkSession, options: Namespace) -> dict[str, object]:
    arrivals = options.arrivals and Location(spark, options.arrivals)
    return {
        "trust_times": options.trust_times,
        "new_columns": options.new_columns,
        "arrivals": arrivals,
    }


def extract(spark: SparkSession, options: Namespace) -> Outcomes:
    """Land new inputs as Parquet."""
    lake = Lake(spark, options.lake)
    return {
        "extract": run_extract(
            _sources(spark, options), lake, options.clock, refresh=options.refresh
        )
    }


def salvage(spark: SparkSession, options: Namespace) -> Outcomes:
    """Land the valid records from rejected inputs and quarantine the rest."""
    return {
        "salvage": Outcome(
            run_salvage(
                _sources(spark, options), Lake(spark, options.lake), options.clock
            )
        )
    }


def load(spark: SparkSession, options: Namespace) -> Outcomes:
    """Append new and changed files to the raw tables."""
    lake = Lake(spark, options.lake)
    warehouse = Warehouse(spark, options.warehouse)
    feeds = [feed.landing_in(dict(options.folder).get(feed.name)) for feed in FEEDS]
    return {
        "load": Loader(
            lake, warehouse, options.clock, feeds, **_build_load_options(spark, options)
        ).run()
    }


def transform(spark: SparkSession, options: Namespace) -> Outcomes:
    """Build and validate the models."""
    return {
        "transform": run_transform(
            Warehouse(spark, options.warehouse), full_refresh=options.full_refresh
        )
    }


def daily(spark: SparkSession, options: Namespace) -> Outcomes:
    """Extract, load and transform."""
    lake = Lake(spark, options.lake)
    warehouse = Warehouse(spark, options.warehouse)
    return run_daily_pipeline(
        _sources(spark, options),
        lake,
        warehouse,
        options.clock,
        **_build_load_options(spark, options),
    )


def intake(spark: SparkSession, options: Namespace) -> Outcomes:
    """Extract and load new data, and stream it into the fact table."""
    lake = Lake(spark, options.lake)
    warehouse = Warehouse(spark, options.warehouse)
    return run_intake(_sources(spark, options), lake, warehouse, options.clock)


def catalog(spark: SparkSession, options: Namespace) -> Outcomes:
    """Publish the built models in the catalog and document their columns."""
    publish_catalog(Warehouse(spark, options.warehouse))
    return {"catalog": Outcome(describe_catalog(spark))}


def run(spark: SparkSession, options: Namespace) -> Outcomes:
    """Run one report, audit or model. Writes go to scratch space unless a location is specified."""
    job = JOBS[options.job]
    warehouse = Warehouse(spark, options.warehouse)
    job_kwargs = {
        "warehouse_dir": warehouse.root.url,
        "lake_dir": options.lake,
        "lake_url": options.lake and Lake(spark, options.lake).url,
        "model_dir": options.model,
        "clock": options.clock,
        "since": options.since,
    }
    job_params = inspect.signature(job).parameters
    result_df = job(
        spark,
        options.tables,
        **{
            name: value
            for name, value in job_kwargs.items()
            if value and name in job_params
        },
    )
    if options.output:
        result_df.write.parquet(options.output)
        result_df = spark.read.parquet(Location(spark, options.output).exact)
    problems = warehouse.audit(options.job).notes.get("problems")
    return {options.job: Outcome(result_df, [problems] if problems else [])}


def stream(spark: SparkSession, options: Namespace) -> Outcomes:
    """Keep one table of the warehouse current from arriving raw rows."""
    raw_streams = {
        feed: read_raw_stream(spark, feed, f"{options.arrivals}/{feed.name}")
        for feed in FEEDS
    }
    runner = Runner(options.progress, options.interval)
    STREAMS[options.table](
        raw_streams, Warehouse(spark, options.warehouse), runner
    ).awaitTermination()
    return {}


def ingest(spark: SparkSession, options: Namespace) -> Outcomes:
    """Append every incoming call-log file to one table, including files with duplicate names."""
    source = CallLogFiles(
        spark, options.source, dict(options.prefix).get(CallLogFiles.feed.name)
    )
    runner = Runner(options.progress, options.interval)
    ingest_call_logs(
        source, Table(Location(spark, options.landing)), runner
    ).awaitTermination()
    return {}


# Maps each command to (required flags, other arguments).
COMMANDS = {
    extract: (("--lake",), (*_SOURCE_FLAGS, "--clock", "--refresh")),
    salvage: (("--lake",), (*_SOURCE_FLAGS, "--clock")),
    load: (("--lake", "--warehouse"), ("--folder", "--clock", *_LOAD_FLAGS)),
    transform: (("--warehouse",), ("--full-refresh",)),
    daily: (("--lake", "--warehouse"), (*_SOURCE_FLAGS, "--clock", *_LOAD_FLAGS)),
    intake: (("--lake", "--warehouse"), (*_SOURCE_FLAGS, "--clock")),
    catalog: (("--warehouse",), ()),
    run: (
        ("--tables",),
        ("job", "--output", "--warehouse", "--lake", "--model", "--clock", "--since"),
    ),
    stream: (("--arrivals", "--warehouse", "--progress"), ("table", "--interval")),
    ingest: (("--source", "--landing", "--progress"), ("--prefix", "--interval")),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="caselake", description="A customer-complaint warehouse on Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how much of a report to print",
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="List the jobs that 'run' offers.").set_defaults(
        command=None
    )
    for command, (required_flags, other_args) in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        for name in required_flags:
            subparser.add_argument(name, required=True, **OPTIONS[name])
        for name in other_args:
            subparser.add_argument(name, **OPTIONS[name])
        subparser.set_defaults(
            command=command, clock=datetime.now(UTC).replace(tzinfo=None)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    if options.command is None:
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("caselake").setLevel(logging.INFO)
    outcomes = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    for name, outcome in outcomes.items():
        print(f"{name}: {outcome.status}", *outcome.problems, sep="\n  ")
        outcome.report.show(options.show, truncate=False)
    return int(any(outcome.failed for outcome in outcomes.values()))
