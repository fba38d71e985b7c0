"""Data quality queries that run over a full archive."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.cleaning import (
    customer_lines,
    extract_logs,
    flag_reviews,
    cast_purchases,
)
from reelmart.plans.purchases import open_typed_table
from reelmart.quality.audits import (
    audit_fact_loss,
    audit_fanout,
    audit_review_keys,
    suggest_customer_repairs,
)
from reelmart.quality.delays import count_delays
from reelmart.quality.logs import (
    count_elements,
    count_epoch_days,
    find_spelling_variants,
    quarantine_logs,
)
from reelmart.quality.profile import profile_tables
from reelmart.quality.reconciliation import reconcile_purchases
from reelmart.sources.archive import Archive
from reelmart.sources.store import Store


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid logs excluded from the fact table, each with its rejection reason."""
    return quarantine_logs(Archive(spark, data_dir).logs, Store.temporary(spark))


def log_element_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every XML path in the logs to detect new, repeated or empty fields."""
    return count_elements(Archive(spark, data_dir).logs)


def dim_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants of dimension members, each with its preferred spelling."""
    return find_spelling_variants(extract_logs(Archive(spark, data_dir).logs))


def log_epoch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs per date, round-tripping each date through days since 1970-01-01."""
    return count_epoch_days(extract_logs(Archive(spark, data_dir).logs))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing, distinct and blank counts and max length for each feed's source columns."""
    archive = Archive(spark, data_dir)
    feeds = {
        "movie_reviews": archive.reviews,
        "log_reviews": archive.logs,
        "user_purchase": archive.purchases,
    }
    return profile_tables(
        {name: feed.drop("landed_at") for name, feed in feeds.items()}
    )


def review_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review ids that violate the one-to-one relationship between reviews and logs."""
    archive = Archive(spark, data_dir)
    return audit_review_keys(archive.reviews, archive.logs)


def fact_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's reviews that reach the fact table, and the rest by drop reason."""
    archive = Archive(spark, data_dir)
    return audit_fact_loss(
        flag_reviews(archive.reviews),
        extract_logs(archive.logs),
        customer_lines(archive.purchases),
    )


def customer_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for malformed customer ids that break the review-to-purchase join."""
    archive = Archive(spark, data_dir)
    reviews = flag_reviews(archive.reviews)
    lines = customer_lines(archive.purchases)
    return suggest_customer_repairs(reviews, lines)


def fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much fan-out in the review-to-purchase join inflates each customer's totals."""
    archive = Archive(spark, data_dir)
    return audit_fanout(
        flag_reviews(archive.reviews),
        extract_logs(archive.logs),
        customer_lines(archive.purchases),
    )


def purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed purchase table and reconcile it against the raw feed by month."""
    store = Store.temporary(spark)
    raw_df = Archive(spark, data_dir).purchases
    typed_table = open_typed_table(spark, store.name("purchases_typed"))
    typed_table.append(cast_purchases(raw_df))
    return store.publish(
        reconcile_purchases(raw_df, typed_table.read()), "purchase_reconciliation"
    )


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs and purchases by arrival delay in days, to help choose a lateness threshold."""
    archive = Archive(spark, data_dir)
    return count_delays(extract_logs(archive.logs), archive.purchases)
