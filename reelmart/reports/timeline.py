"""Customer purchases before and after each review.

Joining reviews directly to purchase lines would fan out to reviews * lines rows for a high-volume
account. Instead, purchases and review dates are unioned and aggregated to one row per customer and
day. Window functions run over that timeline, and the results are joined back to the reviews.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct, unix_date

from reelmart.functions.money import line_amount
from reelmart.operators.joins import splittable_join
from reelmart.operators.pairing import count_pairs
from reelmart.sources.scratch import materialize


def attach_review_dates(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Return one row per review ID, customer and log date, positive if any matching review is."""
    return count_pairs(reviews, logs, ["log_date"], with_cid=True).selectExpr(
        "id_review", "cid", "log_date", "INT(positive_pairs > 0) AS positive_review"
    )


def add_spend_around_reviews(
    dated_reviews: DataFrame, lines: DataFrame, window_days: int = 30
) -> DataFrame:
    """Add the customer's line count and spend for `window_days` before and after each review."""
    measures = {}
    for period, bounds in (("before", (-window_days, -1)), ("after", (1, window_days))):
        window = _customer_day_window().rangeBetween(*bounds)
        for measure in ("lines", "amount"):
            measures[f"{measure}_{period}"] = coalesce(
                F.sum(measure).over(window), lit(0)
            )
    daily_aggs = [
        count("invoice_date").alias("lines"),
        F.sum(line_amount()).alias("amount"),
    ]
    return _add_window_measures(dated_reviews, lines, daily_aggs, measures)


def last_purchase(dated_reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the customer's latest purchase on or before each review date, with no lookback limit."""
    sales = lines.filter("quantity > 0 AND invoice_number IS NOT NULL")
    daily_aggs = [F.max(struct("invoice_date", "invoice_number")).alias("sale")]
    cumulative_window = _customer_day_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _add_window_measures(
        dated_reviews,
        sales,
        daily_aggs,
        {"sale": F.max("sale").over(cumulative_window)},
    ).selectExpr(
        *dated_reviews.columns,
        "sale.invoice_number",
        "sale.invoice_date",
        "datediff(log_date, sale.invoice_date) AS days_since",
    )


def _customer_day_window() -> WindowSpec:
    return Window.partitionBy("cid").orderBy("day")


def _add_window_measures(
    dated_reviews: DataFrame,
    lines: DataFrame,
    daily_aggs: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute window `measures` over the `daily_aggs` of `lines` and join them to the reviews."""
    reviews_with_day = materialize(dated_reviews).withColumn(
        "day", unix_date("log_date")
    )
    purchases = lines.filter("invoice_date IS NOT NULL").selectExpr(
        "*", "customer_id AS cid", "unix_date(DATE(invoice_date)) AS day"
    )
    review_day_measures = (
        purchases.unionByName(
            reviews_with_day.select("cid", "day"), allowMissingColumns=True
        )
        .groupBy("cid", "day")
        .agg(expr("any(invoice_date IS NULL) AS has_review"), *daily_aggs)
        .withColumns(dict(measures))
        .filter("has_review")
        .select("cid", "day", *measures)
    )
    return splittable_join(
        reviews_with_day, review_day_measures, ["cid", "day"]
    ).select(*dated_reviews.columns, *measures)
