"""Commands that incrementally load deliveries into stored tables."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelmart.cli.options import (
    add_command,
    add_job_choice,
    add_store_options,
    open_store,
)
from reelmart.incremental.dimensions import StableDimensions
from reelmart.incremental.facts import IncrementalFacts
from reelmart.incremental.logs import MonthlyLogs
from reelmart.incremental.purchases import PurchaseLines
from reelmart.incremental.reviews import CurrentReviews
from reelmart.ingest.ledger import OUTCOMES, FileLoader
from reelmart.ingest.records import read_files
from reelmart.plans.cleaning import extract_logs
from reelmart.sources.archive import Archive
from reelmart.sources.store import Store


def _load_files(store: Store, delivery: Archive, _number: int) -> None:
    """Load CSV files not yet recorded in the ledger and quarantine invalid records."""
    FileLoader(store).load(delivery.files)


def _merge_purchases(store: Store, delivery: Archive, number: int) -> None:
    """Merge purchase lines into the typed table, skipping redelivered lines."""
    PurchaseLines(store).merge(delivery.purchases, f"delivery-{number}")


def _reviews(store: Store, delivery: Archive, number: int) -> None:
    """Upsert the latest version of each review."""
    CurrentReviews(store).upsert(delivery.reviews, f"delivery-{number}")


def _logs(store: Store, delivery: Archive, _number: int) -> None:
    """Merge new and late-arriving logs into their monthly partitions."""
    MonthlyLogs(store).merge(delivery.logs)


def _merge_dimensions(store: Store, delivery: Archive, number: int) -> None:
    """Assign surrogate keys to new dates, devices, locations and operating systems."""
    StableDimensions(store).merge(extract_logs(delivery.logs), number)


def _merge_facts(store: Store, delivery: Archive, number: int) -> None:
    """Incrementally update the fact table from the delivered reviews, logs and purchases."""
    feeds = (delivery.reviews, delivery.logs, delivery.purchases)
    IncrementalFacts(store).merge(*feeds, f"delivery-{number}")


JOBS = {
    "files": _load_files,
    "purchases": _merge_purchases,
    "reviews": _reviews,
    "logs": _logs,
    "dimensions": _merge_dimensions,
    "facts": _merge_facts,
}


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge one delivery into a stored table. The merge is idempotent."""
    delivery = Archive(spark, options.delivery)
    JOBS[options.job](open_store(spark, options), delivery, options.number)


def load_files(spark: SparkSession, options: Namespace) -> None:
    """Load each new CSV file in a drop folder once and show record counts by feed and outcome."""
    ledger = FileLoader(open_store(spark, options)).load(
        read_files(spark, options.drop_folder)
    )
    ledger.groupBy("feed").agg(
        *[F.sum(outcome).alias(outcome) for outcome in OUTCOMES]
    ).show()


def add_commands(subparsers) -> None:
    """Register the `load-files` and `merge` subcommands."""
    load_parser = add_command(subparsers, "load-files", load_files)
    load_parser.add_argument(
        "--drop-folder", required=True, help="holds <feed>/*.csv for each feed"
    )
    add_store_options(load_parser)

    merge_parser = add_command(subparsers, "merge", merge)
    add_job_choice(merge_parser, JOBS)
    merge_parser.add_argument(
        "--delivery", required=True, help="folder laid out like the archive"
    )
    merge_parser.add_argument(
        "--number", required=True, type=int, help="the delivery's serial number"
    )
    add_store_options(merge_parser)
