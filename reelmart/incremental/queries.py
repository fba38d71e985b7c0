"""Incremental jobs that replay a full archive batch by batch."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.incremental.dimensions import StableDimensions, detect_key_drift
from reelmart.incremental.facts import IncrementalFacts
from reelmart.incremental.history import build_location_history
from reelmart.incremental.logs import MonthlyLogs, compare_row_counts
from reelmart.incremental.purchases import PurchaseLines
from reelmart.incremental.reviews import CurrentReviews
from reelmart.plans.cleaning import extract_logs, flag_reviews
from reelmart.sources.archive import Archive
from reelmart.sources.replay import MID_YEAR, YEAR_END, deliveries
from reelmart.sources.store import Store

# Indices of the three batches, with the second one replayed.
_DELIVERY_ORDER_WITH_REPLAY = (0, 1, 1, 2)


def purchase_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three batches, replaying one, and return the typed purchases without resent lines."""
    lines = PurchaseLines(Store.temporary(spark))
    batches = deliveries(Archive(spark, data_dir).purchases)
    for batch_id in _DELIVERY_ORDER_WITH_REPLAY:
        lines.merge(batches[batch_id], f"delivery-{batch_id}")
    return lines.table.read()


def reviews_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches, replaying one, and return the latest version of each review."""
    reviews = CurrentReviews(Store.temporary(spark))
    batches = deliveries(Archive(spark, data_dir).reviews)
    for batch_id in _DELIVERY_ORDER_WITH_REPLAY:
        reviews.upsert(batches[batch_id], f"delivery-{batch_id}")
    return reviews.table.read().drop("review_str")


def logs_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs up to mid-2022, backfill the rest, and count the rows added per month."""
    table = MonthlyLogs(Store.temporary(spark))
    initial_batch, backfill_batch = deliveries(
        Archive(spark, data_dir).logs, [MID_YEAR]
    )
    table.merge(initial_batch)
    counts_before = table.month_sizes()
    table.merge(backfill_batch)
    return compare_row_counts(counts_before, table.month_sizes())


def dim_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension keys that changed since the end of 2021 and what old keys now map to."""
    return detect_key_drift(extract_logs(Archive(spark, data_dir).logs), YEAR_END)


def dim_stable_key_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches and return all dimension members with stable surrogate keys."""
    dimensions = StableDimensions(Store.temporary(spark))
    for batch_id, logs in enumerate(deliveries(Archive(spark, data_dir).logs), start=1):
        dimensions.merge(extract_logs(logs), batch_id)
    return dimensions.table.read()


def facts_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches of all three feeds and return the facts, keyed by dimension members."""
    facts = IncrementalFacts(Store.temporary(spark))
    archive = Archive(spark, data_dir)
    feeds = (archive.reviews, archive.logs, archive.purchases)
    for batch_id, batch in enumerate(zip(*map(deliveries, feeds))):
        facts.merge(*batch, f"delivery-{batch_id}")
    return facts.table.read()


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each customer's review location history, one row per period."""
    archive = Archive(spark, data_dir)
    history = build_location_history(
        flag_reviews(archive.reviews), extract_logs(archive.logs)
    )
    return Store.temporary(spark).publish(history, "customer_location_history")
