"""Ingestion jobs that process all delivered files in an archive."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.ingest.ledger import FileLoader
from reelmart.ingest.records import parse_files
from reelmart.sources.archive import LOG_FEED, PURCHASE_FEED, REVIEW_FEED, Archive
from reelmart.sources.store import Store


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review records with exactly three fields and quarantine the rest."""
    return parse_files(
        Archive(spark, data_dir).files, REVIEW_FEED, Store.temporary(spark)
    )


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-field log records and quarantine the rest. The XML is not validated."""
    return parse_files(Archive(spark, data_dir).files, LOG_FEED, Store.temporary(spark))


def read_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase records that match the schema and quarantine the rest."""
    return parse_files(
        Archive(spark, data_dir).files, PURCHASE_FEED, Store.temporary(spark)
    )


def file_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every file into its feed's table and return per-file record counts by outcome."""
    loader = FileLoader(Store.temporary(spark))
    files = Archive(spark, data_dir).files
    loader.load(files)
    # The second run is a no-op because every file has already been loaded.
    return loader.load(files)
