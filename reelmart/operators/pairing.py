"""Join staged reviews to their session logs.

A pair is a review row and a log row with the same `id_review`, so duplicates multiply the number
of pairs. Both sides are pre-aggregated and their counts multiplied to avoid a row explosion.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelmart.operators.joins import splittable_join


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, using a filter that can be pushed down."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def count_reviews(reviews: DataFrame, *keys: str) -> DataFrame:
    """Count `reviews` and `positive_reviews` grouped by `keys`, excluding null keys."""
    return (
        filter_not_null(reviews, *keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("reviews"),
            F.sum("positive_review").alias("positive_reviews"),
        )
    )


def count_logs(logs: DataFrame, *keys: str) -> DataFrame:
    """Count `logs` grouped by `keys`, excluding null keys."""
    return filter_not_null(logs, *keys).groupBy(*keys).agg(count("*").alias("logs"))


def count_pairs(
    reviews: DataFrame,
    logs: DataFrame,
    log_fields: Sequence[str],
    *,
    with_cid: bool = False,
) -> DataFrame:
    """Count `pairs` and `positive_pairs` per `id_review`, `log_fields` and, optionally, `cid`.

    Pairs with a null in any grouping column are excluded.
    """
    review_keys = ["id_review", "cid"] if with_cid else ["id_review"]
    matched = splittable_join(
        count_logs(logs, "id_review", *log_fields),
        count_reviews(reviews, *review_keys),
        ["id_review"],
    )
    return matched.selectExpr(
        *review_keys,
        *log_fields,
        "logs * reviews AS pairs",
        "logs * positive_reviews AS positive_pairs",
    )
