"""CLI for the corpus jobs: ``python -m caselake.llm JOB --tables FOLDER --output FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from caselake.llm.jobs import JOBS
from caselake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="caselake.llm",
        description="Prepare a text corpus for language-model training.",
    )
    subparsers = parser.add_subparsers(required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="the folder that holds the tables as <name>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
