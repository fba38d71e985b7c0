"""Predict which customers will buy again next quarter.

The model is trained on the previous quarter, with features as of its start and labels from the
purchases made during it. Data dated on or after the forecast date never affects the predictions.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, to_date

from reelmart.functions.money import line_amount, total
from reelmart.reports.customers import aggregate_review_totals
from reelmart.sources.scratch import materialize

_FEATURES = (
    "ln(recency_days)",
    "ln(tenure_days)",
    "ln(active_days)",
    "log1p(recent_days)",
    "recency_days / tenure_days",
    "log1p(recency_days * active_days / tenure_days)",
    "log1p(least(greatest(spend, 0), 1e15))",
    "log1p(nvl(reviews, 0))",
    "nvl(positive_reviews / reviews, 0)",
)


def forecast_repeat_purchases(
    reviews: DataFrame, lines: DataFrame, as_of: date, horizon_months: int = 3
) -> DataFrame:
    """Predict the `probability` of a repeat purchase within the horizon.

    Covers every customer with a sale before `as_of`. `bought_again` is the actual outcome in
    `lines`, included for evaluation.
    """
    daily_sales = materialize(
        lines.filter("quantity > 0 AND invoice_date IS NOT NULL")
        .groupBy("customer_id", to_date("invoice_date").alias("day"))
        .agg(total(line_amount()).alias("amount"))
    )
    train_start, forecast_start, forecast_end = (
        f"add_months(DATE '{as_of}', {offset * horizon_months})"
        for offset in (-1, 0, 1)
    )
    train_df = materialize(
        _build_feature_snapshot(reviews, daily_sales, train_start, forecast_start)
    )
    customers = _build_feature_snapshot(
        reviews, daily_sales, forecast_start, forecast_end
    )

    num_examples, num_positive = train_df.selectExpr(
        "count(*)", "count_if(bought_again = 1)"
    ).first()
    if 0 < num_positive < num_examples:
        regression = LogisticRegression(
            labelCol="bought_again", regParam=0.01, tol=1e-4
        )
        customers = regression.fit(train_df).transform(customers)
        probability = vector_to_array("probability")[1]
    else:
        # Fall back to a smoothed base rate when the training set is empty or has only one class.
        probability = lit((num_positive + 1) / (num_examples + 2))
    return customers.select(
        "customer_id", probability.alias("probability"), "bought_again"
    )


def _build_feature_snapshot(
    reviews: DataFrame, daily_sales: DataFrame, start: str, end: str
) -> DataFrame:
    """Build `features` from data before `start`, labelled by whether a sale followed before `end`.

    `start` and `end` are SQL date expressions.
    """
    history_filter = f"FILTER (WHERE day < {start})"
    history = daily_sales.groupBy("customer_id").agg(
        expr(f"datediff({start}, max(day) {history_filter}) AS recency_days"),
        expr(f"datediff({start}, min(day) {history_filter}) AS tenure_days"),
        expr(f"count(*) {history_filter} AS active_days"),
        expr(f"count_if(datediff({start}, day) BETWEEN 1 AND 90) AS recent_days"),
        expr(f"round(sum(amount) {history_filter}, 2) AS spend"),
        expr(f"INT(any(day >= {start} AND day < {end})) AS bought_again"),
    )
    review_totals = aggregate_review_totals(
        reviews.filter(f"landed_at < CAST({start} AS TIMESTAMP_NTZ)")
    )
    features = array_to_vector(expr(f"array({', '.join(_FEATURES)})"))
    return (
        history.filter("active_days > 0")
        .join(review_totals, "customer_id", "left")
        .select("customer_id", features.alias("features"), "bought_again")
    )
