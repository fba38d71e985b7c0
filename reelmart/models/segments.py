"""Segment buyers by spending and review behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelmart.reports.customers import (
    aggregate_purchase_totals,
    aggregate_review_totals,
)
from reelmart.session import run_concurrently
from reelmart.sources.scratch import materialize

# Log scaling prevents a single high-volume account from dominating the distances.
# The upper bound only guards against infinite prices.
_FEATURES = """
    array(log1p(invoices), log1p(least(greatest(spend, 0), 1e300)), log1p(reviews), positive_share)
"""


def build_buyer_features(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Return invoice count, spend, review count and positive share per buyer, defaulting to 0."""
    return (
        aggregate_purchase_totals(lines)
        .join(aggregate_review_totals(reviews), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "invoices",
            "nvl(amount_spent, 0) AS spend",
            "nvl(reviews, 0) AS reviews",
            "nvl(positive_reviews / reviews, 0) AS positive_share",
        )
    )


def segment_buyers(
    buyers: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a zero-based `segment` column using k-means on standardised buyer features.

    K-means can converge to a poor local optimum, so the lowest-cost model of `num_runs` is used.
    """
    buyers = materialize(buyers)
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))
    unscaled = buyers.withColumn("raw", array_to_vector(expr(_FEATURES)))
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features")
        .fit(unscaled)
        .transform(unscaled)
    )
    estimators = [
        KMeans(k=num_segments, predictionCol="segment", seed=seed, tol=0.01, maxIter=50)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        buyers.sparkSession,
        *[partial(estimator.fit, scaled) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*buyers.columns, "segment")
