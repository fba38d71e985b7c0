"""Audits of row loss and fan-out in the joins that build the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    regexp_extract,
    trunc,
)

from reelmart.functions.text import fingerprint
from reelmart.operators.joins import HotKeys, splittable_join
from reelmart.operators.pairing import count_logs, count_reviews, filter_not_null
from reelmart.plans.facts import MEMBERS, aggregate_customer_totals

_REVIEW_OUTCOME = """
    CASE WHEN id_review IS NULL THEN 'no_id'
         WHEN has_complete_log IS NULL THEN 'no_log'
         WHEN NOT has_complete_log THEN 'incomplete_log'
         WHEN cid IS NULL THEN 'no_customer'
         WHEN has_purchase IS NULL THEN 'no_purchase'
         ELSE 'counted' END
"""


def audit_review_keys(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Return row and version counts for ids that do not appear exactly once in each raw feed."""
    key_counts = _count_rows_and_versions(reviews, "review", "cid", "review_str").join(
        _count_rows_and_versions(logs, "log", "log"), "id_review", "full"
    )
    violations = key_counts.fillna(0).filter("review_rows != 1 OR log_rows != 1")
    return violations.selectExpr(
        "id_review",
        "review_rows",
        "log_rows",
        "review_versions",
        "log_versions",
        "review_rows * log_rows AS joined_rows",
    )


def audit_fact_loss(reviews: DataFrame, logs: DataFrame, lines: DataFrame) -> DataFrame:
    """Count flagged reviews by landing month and `outcome` ('counted' or the first drop reason)."""
    is_complete = " AND ".join(f"{member} IS NOT NULL" for member in MEMBERS)
    log_status = logs.groupBy("id_review").agg(
        expr(f"any({is_complete}) AS has_complete_log")
    )
    buyers = lines.selectExpr("customer_id AS cid", "true AS has_purchase").distinct()
    review_counts = reviews.groupBy(
        trunc("landed_at", "month").alias("landed_month"), "id_review", "cid"
    ).agg(
        count("*").alias("reviews"), F.sum("positive_review").alias("positive_reviews")
    )
    with_buyers = HotKeys.of(reviews, "cid").join(
        review_counts, buyers, ["cid"], "left"
    )
    return (
        splittable_join(with_buyers, log_status, ["id_review"], "left")
        .groupBy("landed_month", expr(_REVIEW_OUTCOME).alias("outcome"))
        .agg(
            F.sum("reviews").alias("reviews"),
            F.sum("positive_reviews").alias("positive_reviews"),
        )
    )


def suggest_customer_repairs(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Find `cid` values that differ from a buyer's id only by padding, leading zeros or a `.0`.

    The fact join matches exact strings, so it drops these reviews until `cid` is fixed upstream.
    """
    normalized_id = regexp_extract("cid", r"\A *0*([1-9]\d*+|0)(?:\.0++)? *\z", 1)
    malformed_ids = (
        reviews.withColumn("customer_id", normalized_id)
        .filter("customer_id NOT IN ('', cid)")
        .transform(count_reviews, "cid", "customer_id")
    )
    buyers = lines.groupBy("customer_id").agg(count("*").alias("purchase_lines"))
    return malformed_ids.join(buyers, "customer_id").select(
        *malformed_ids.columns, "purchase_lines"
    )


def audit_fanout(reviews: DataFrame, logs: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each customer's actual spend with the spend reported after join fan-out."""
    log_counts = count_logs(filter_not_null(logs, *MEMBERS), "id_review")
    pair_counts = (
        splittable_join(
            count_reviews(reviews, "id_review", "cid"), log_counts, ["id_review"]
        )
        .groupBy("cid")
        .agg(expr("sum(reviews * logs) AS review_pairs"))
    )
    return pair_counts.join(aggregate_customer_totals(lines), "cid").selectExpr(
        "cid AS customer_id",
        "review_pairs",
        "lines AS purchase_lines",
        "review_pairs * lines AS joined_rows",
        "spend AS true_spend",
        "review_pairs * spend AS reported_spend",
    )


def _count_rows_and_versions(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
    row_count = count("*")
    version_count = count_distinct(fingerprint(*map(col, columns)))
    by_id = filter_not_null(df, "id_review").groupBy("id_review")
    return by_id.agg(
        row_count.alias(f"{prefix}_rows"), version_count.alias(f"{prefix}_versions")
    )
