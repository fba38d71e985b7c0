"""Build and maintain a film shop's warehouse of reviews, session logs and purchases."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from reelmart.cli import batch, deliveries, queries, streams
from reelmart.session import build_session


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets `run` to a handler taking `(spark, options)`."""
    parser = ArgumentParser(prog="reelmart", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (batch, deliveries, streams, queries):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from `--conf`, spark-submit or Spark's defaults."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    options.run(build_session(f"reelmart {options.command}", spark_conf), options)
