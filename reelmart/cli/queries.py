"""Command for running a named query over a full archive."""

from argparse import Namespace

from pyspark.sql import SparkSession

from reelmart.cli.options import add_command, add_job_choice
from reelmart.registry import get_all_queries


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a report, audit or model over an archive, and write or show its result."""
    result = get_all_queries()[options.job](spark, options.archive)
    if options.output_path:
        result.write.parquet(options.output_path)
    else:
        result.show(truncate=80)


def add_commands(subparsers) -> None:
    """Register the `query` subcommand."""
    parser = add_command(subparsers, "query", query)
    add_job_choice(parser, get_all_queries())
    parser.add_argument(
        "--archive", required=True, help="folder of the landed Parquet tables"
    )
    parser.add_argument(
        "--output-path", help="new Parquet folder; without it, show the first rows"
    )
