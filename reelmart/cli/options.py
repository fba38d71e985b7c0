"""Shared CLI helpers for registering subcommands and configuring the table store."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from reelmart.plans.names import DATABASE
from reelmart.sources.store import Store

Command = Callable[[SparkSession, Namespace], None]


def summary(func: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(func).partition("\n")[0]


def add_command(subparsers, name: str, handler: Command) -> ArgumentParser:
    """Register a subcommand, using the docstring of `handler` as its help text."""
    parser = subparsers.add_parser(
        name,
        help=summary(handler),
        description=inspect.getdoc(handler),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=handler)
    return parser


def add_job_choice(parser: ArgumentParser, jobs: Mapping[str, Callable]) -> None:
    """Add the `job` argument and list the choices with their summaries in the help epilog."""
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of those listed below"
    )
    help_entries = [f"  {name}\n      {summary(job)}" for name, job in jobs.items()]
    parser.epilog = "\n".join(["jobs:", *help_entries])


def add_store_options(parser: ArgumentParser) -> None:
    """Add the options that `open_store` reads."""
    parser.add_argument(
        "--root", required=True, help="folder that holds the job's tables"
    )
    parser.add_argument(
        "--database", default=DATABASE, help="catalog database of those tables"
    )


def open_store(spark: SparkSession, options: Namespace) -> Store:
    """Return the target store specified by `--database` and `--root`."""
    return Store(spark, options.database, options.root)
