"""Reports on customer purchase and review activity.

Each input is aggregated to one row per customer before joining, so high-volume accounts do not
skew the joins. `lines` are purchase lines that have a customer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    when,
)

from reelmart.functions.dates import month_start
from reelmart.functions.money import line_amount, total
from reelmart.operators.crowds import Pairing
from reelmart.operators.pairing import count_reviews
from reelmart.operators.ranking import compute_rank_ranges
from reelmart.sources.scratch import materialize

_SENTIMENT_SEGMENT = """
    CASE WHEN reviews IS NULL THEN 'no_reviews'
         WHEN positive_reviews = reviews THEN 'all_positive'
         WHEN positive_reviews = 0 THEN 'none_positive'
         ELSE 'mixed' END
"""
# Ranking expression for each RFM score; higher is better.
_RFM_MEASURES = {
    "r_score": "DOUBLE(-recency_days)",
    "f_score": "DOUBLE(frequency)",
    "m_score": "round(monetary, 2)",
}


def aggregate_review_totals(reviews: DataFrame) -> DataFrame:
    """Count `reviews` and `positive_reviews` per `customer_id`."""
    return count_reviews(reviews, "cid").withColumnRenamed("cid", "customer_id")


def aggregate_purchase_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line and invoice counts, spend, and first and last purchase per `customer_id`."""
    return lines.groupBy("customer_id").agg(
        count("*").alias("purchase_lines"),
        count_distinct("invoice_number").alias("invoices"),
        F.sum(line_amount()).alias("amount_spent"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def profile_customers(
    reviews: DataFrame, logs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row per reviewer or buyer, with their totals and most frequent review device."""
    top_devices = Pairing.of(reviews, logs, ["device"]).favourites([], "device")
    candidates = top_devices.own
    if top_devices.members:
        class_candidates = top_devices.members.join(top_devices.of_classes, "class")
        candidates = candidates.union(class_candidates.select("cid", "best"))
    main_devices = candidates.groupBy(col("cid").alias("customer_id")).agg(
        F.min("best")["device"].alias("main_device")
    )
    return (
        aggregate_review_totals(reviews)
        .join(main_devices, "customer_id", "left")
        .join(aggregate_purchase_totals(lines), "customer_id", "full")
        .fillna(0, ["reviews", "positive_reviews", "purchase_lines", "invoices"])
    )


def compare_spend(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute buyers' total, mean and exact median spend by review sentiment segment."""
    buyers = materialize(
        lines.groupBy("customer_id")
        .agg(total(line_amount()).alias("spend"))
        .join(aggregate_review_totals(reviews), "customer_id", "left")
        .selectExpr(f"{_SENTIMENT_SEGMENT} AS segment", "spend")
    )
    segments = buyers.groupBy("segment").agg(
        count("*").alias("customers"),
        F.sum("spend").alias("total_spend"),
        avg("spend").alias("mean_spend"),
    )
    return (
        compute_rank_ranges(buyers, "spend", ["segment"])
        # Safe to broadcast: there are at most four segments.
        .join(broadcast(segments), "segment")
        .filter("first <= customers DIV 2 + 1 AND last >= (customers + 1) DIV 2")
        .groupBy(*segments.columns)
        .agg(avg("value").alias("median_spend"))
    )


def score_rfm(lines: DataFrame, levels: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 to `levels`.

    A score is 1 + floor(levels * w / n), where w of the n buyers rank strictly lower. Scores are
    monotonic in the measure, so only the minimum value for each score is needed as a threshold.
    """
    buyers = materialize(
        aggregate_purchase_totals(lines.filter("invoice_date IS NOT NULL"))
    )
    n_buyers, latest_date = buyers.selectExpr(
        "count(*)", "max(DATE(last_purchase))"
    ).first()
    rfm = buyers.select(
        "customer_id",
        datediff(lit(latest_date), "last_purchase").alias("recency_days"),
        col("invoices").alias("frequency"),
        coalesce("amount_spent", lit(0.0)).alias("monetary"),
    )
    values = rfm.selectExpr(
        *[f"{sql} AS {name}" for name, sql in _RFM_MEASURES.items()]
    )
    thresholds = (
        compute_rank_ranges(
            values.unpivot([], None, "measure", "value"), "value", ["measure"]
        )
        .groupBy(
            "measure",
            expr(f"1 + {levels} * (first - 1) DIV {max(n_buyers, 1)} AS score"),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def compute_score(measure: str) -> Column:
        value = expr(_RFM_MEASURES[measure])
        scores = [
            when(value >= t.lowest, t.score) for t in thresholds if t.measure == measure
        ]
        return array_max(array(lit(1), *scores))

    return rfm.withColumns(
        {measure: compute_score(measure) for measure in _RFM_MEASURES}
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of first purchase.

    Both windows stay small: each customer or cohort partition has one row per month.
    """
    active_months = (
        lines.filter("quantity > 0 AND invoice_date IS NOT NULL")
        .select("customer_id", month_start("invoice_date").alias("month"))
        .distinct()
    )
    # The whole cohort is active in its first month, so the maximum active count is its size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            expr("INT(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", expr("active_customers / cohort_size"))
    )
