"""Report entry points, each computed over the full archive."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.cleaning import (
    customer_lines,
    to_exported_lines,
    extract_logs,
    flag_reviews,
)
from reelmart.plans.facts import MEMBERS, compute_facts_by_member
from reelmart.quality.logs import find_spelling_variants
from reelmart.reports import (
    audience,
    customers,
    facts,
    products,
    sales,
    sessions,
    timeline,
)
from reelmart.sources.archive import Archive
from reelmart.sources.scratch import materialize
from reelmart.sources.store import Store


def facts_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the fact measures by month, season and year, with a grand total."""
    return facts.build_calendar_rollup(_compute_facts(spark, data_dir))


def facts_platform_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the fact measures over device, OS and location."""
    return facts.build_platform_cube(_compute_facts(spark, data_dir))


def fact_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each fact row's measures by contributing review and customer."""
    return facts.compute_fact_contributions(
        *_load_reviews_and_logs(spark, data_dir), _load_exported_lines(spark, data_dir)
    )


def facts_by_preferred_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts with each device, location and OS normalized to its most frequent spelling."""
    reviews, logs = _load_reviews_and_logs(spark, data_dir)
    logs = materialize(logs.select("id_review", *MEMBERS))
    unnormalized_facts = compute_facts_by_member(
        reviews, logs, _load_exported_lines(spark, data_dir)
    )
    return facts.merge_spellings(unnormalized_facts, find_spelling_variants(logs))


def facts_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the companion fact table, which counts each review and each unit of spend once."""
    archive = Archive(spark, data_dir)
    deduplicated_facts = facts.compute_deduplicated_facts(
        archive.reviews, archive.logs, _load_customer_lines(spark, data_dir)
    )
    return Store.temporary(spark).publish(deduplicated_facts, "facts_without_fanout")


def reviews_with_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of each review's sentiment joined to its session details."""
    joined = sessions.join_reviews_and_logs(*_load_reviews_and_logs(spark, data_dir))
    return Store.temporary(spark).publish(joined, "reviews_with_logs")


def top_locations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations by review count for each year."""
    return sessions.get_top_locations(*_load_reviews_and_logs(spark, data_dir))


def leading_platform_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most used device and OS combination for each location."""
    return sessions.get_top_platforms(extract_logs(Archive(spark, data_dir).logs))


def location_season_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each location's share of positive reviews into one column per season."""
    return sessions.compute_seasonal_shares(*_load_reviews_and_logs(spark, data_dir))


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day review volume, positive share and prior-week share per device."""
    return sessions.compute_sentiment_trend(*_load_reviews_and_logs(spark, data_dir))


def shared_ip_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses used by three or more accounts in one day, a sign of review farming."""
    return sessions.detect_ip_bursts(*_load_reviews_and_logs(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers by location and month by rolling up persisted sketches."""
    sketches = audience.sketch_accounts(*_load_reviews_and_logs(spark, data_dir))
    return audience.roll_up_accounts(
        Store.temporary(spark).publish(sketches, "account_sketches")
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a profile of each customer, built from their reviews, sessions and purchases."""
    reviews, logs = _load_reviews_and_logs(spark, data_dir)
    profiles = customers.profile_customers(
        reviews, logs, _load_customer_lines(spark, data_dir)
    )
    return Store.temporary(spark).publish(profiles, "customer_profile")


def spend_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buyer spend by review sentiment."""
    return customers.compare_spend(
        _reviews(spark, data_dir), _load_customer_lines(spark, data_dir)
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.score_rfm(_load_customer_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort of new buyers who buy again in later months."""
    return customers.compute_cohort_retention(_load_customer_lines(spark, data_dir))


def spend_around_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reviewer's purchases in the 30 days before and after each review."""
    dated_reviews = timeline.attach_review_dates(
        *_load_reviews_and_logs(spark, data_dir)
    )
    return timeline.add_spend_around_reviews(
        dated_reviews, _load_customer_lines(spark, data_dir)
    )


def last_purchase_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the reviewer's latest purchase as of each review date, to identify actual buyers."""
    dated_reviews = timeline.attach_review_dates(
        *_load_reviews_and_logs(spark, data_dir)
    )
    return timeline.last_purchase(
        dated_reviews.drop("positive_review"), _load_customer_lines(spark, data_dir)
    )


def country_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales and returns per country, with prior-month and year-to-date sales."""
    return sales.compute_monthly_revenue(_load_customer_lines(spark, data_dir))


def top_products_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each season and year."""
    return sales.get_top_products(_load_customer_lines(spark, data_dir))


def product_buyer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the positive review share of each product's buyers, counting each buyer once."""
    return sales.compute_buyer_sentiment(
        _reviews(spark, data_dir), _load_customer_lines(spark, data_dir)
    )


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products sold with their most frequent description and price and first and last sale."""
    return products.build_product_catalog(_load_customer_lines(spark, data_dir))


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate and returned units with no matching customer purchase."""
    return products.summarize_returns(_load_customer_lines(spark, data_dir))


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice totals per country."""
    return sales.estimate_invoice_quantiles(_load_customer_lines(spark, data_dir))


def _load_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_lines(Archive(spark, data_dir).purchases)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_reviews(Archive(spark, data_dir).reviews)


def _load_reviews_and_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _reviews(spark, data_dir), extract_logs(Archive(spark, data_dir).logs)


def _load_exported_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_exported_lines(Archive(spark, data_dir).purchases)


def _compute_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_facts_by_member(
        *_load_reviews_and_logs(spark, data_dir), _load_exported_lines(spark, data_dir)
    )
