"""Fact table reports: rollups, review-level lineage, spelling normalization and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    month,
    year,
)

from reelmart.functions.dates import season_of
from reelmart.functions.money import total
from reelmart.operators.joins import HotKeys
from reelmart.operators.pairing import count_pairs, filter_not_null
from reelmart.operators.versions import (
    LOG_PRECEDENCE,
    REVIEW_PRECEDENCE,
    get_latest_records,
)
from reelmart.plans.cleaning import extract_logs, flag_reviews
from reelmart.plans.dimensions import TEXT_DIMENSIONS
from reelmart.plans.facts import (
    MEASURES,
    MEMBERS,
    add_up,
    aggregate_customer_totals,
    measure_sums,
)
from reelmart.sources.scratch import materialize

_CALENDAR = ("year", "season", "month")
_LEVEL = "decode(grouping_id(), 0, 'month', 1, 'season', 3, 'year', 'all')"


def build_calendar_rollup(facts: DataFrame) -> DataFrame:
    """Roll up facts keyed by dimension member to month, season, year and grand total."""
    with_calendar = facts.withColumns(
        {
            "year": year("log_date").cast("bigint"),
            "season": season_of("log_date"),
            "month": month("log_date").cast("bigint"),
        }
    )
    rollup = add_up(with_calendar, _CALENDAR).rollup(*_CALENDAR)
    return rollup.agg(expr(_LEVEL).alias("level"), *measure_sums()).selectExpr(
        "level", *_CALENDAR, *MEASURES, "review_score / review_count AS positive_share"
    )


def build_platform_cube(facts: DataFrame) -> DataFrame:
    """Aggregate the measures and `active_days` over a cube of device, OS and location."""
    active_days = count_distinct("log_date").alias("active_days")
    return facts.cube("device", "os", "location").agg(*measure_sums(), active_days)


def compute_fact_contributions(
    reviews: DataFrame, logs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Break down each fact row by review id and customer; the contributions sum to the facts.

    This is the fact table's join of logs, reviews and purchases in aggregated form. Each output
    row represents `pairs` * `purchase_lines` rows of that join.
    """
    pair_counts = count_pairs(reviews, logs, MEMBERS, with_cid=True)
    return (
        HotKeys.of(reviews, "cid")
        .join(pair_counts, aggregate_customer_totals(lines), ["cid"])
        .selectExpr(
            *MEMBERS,
            "id_review",
            "cid",
            "pairs",
            "lines AS purchase_lines",
            "pairs * spend AS amount_spent",
            "positive_pairs * lines AS review_score",
            "pairs * lines AS review_count",
        )
    )


def merge_spellings(facts: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each member in `variants` with its preferred spelling and re-aggregate the facts."""
    corrections = materialize(variants.filter("member != preferred"))
    for dimension in TEXT_DIMENSIONS:
        column = dimension.column
        lookup = corrections.filter(col("dimension") == dimension.name)
        facts = (
            facts.join(
                lookup.selectExpr(f"member AS {column}", "preferred"), column, "left"
            )
            .withColumn(column, coalesce("preferred", column))
            .drop("preferred")
        )
    return add_up(facts)


def compute_deduplicated_facts(
    reviews: DataFrame, logs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute facts from the latest version of each raw review and log, including non-buyers.

    Each customer's spend is allocated evenly across their reviews to avoid double counting.
    """
    sessions = filter_not_null(
        extract_logs(get_latest_records(logs, LOG_PRECEDENCE)), *MEMBERS
    )
    review_counts = materialize(
        flag_reviews(get_latest_records(reviews, REVIEW_PRECEDENCE))
        .join(sessions, "id_review")
        .groupBy("cid", *MEMBERS)
        .agg(
            count("*").alias("reviews"),
            F.sum("positive_review").alias("positive_reviews"),
        )
    )
    spend_per_review = (
        review_counts.groupBy("cid")
        .agg(F.sum("reviews").alias("all_reviews"))
        .join(aggregate_customer_totals(lines), "cid")
        .selectExpr("cid", "spend / all_reviews AS share")
    )
    return (
        HotKeys.of(review_counts, "cid")
        .join(review_counts, spend_per_review, ["cid"], "left")
        .groupBy(*MEMBERS)
        .agg(
            total(expr("reviews * share")).alias("amount_spent"),
            F.sum("positive_reviews").alias("review_score"),
            F.sum("reviews").alias("review_count"),
        )
    )
