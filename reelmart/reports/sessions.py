"""Review activity by location, time and platform, computed from staged reviews and logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, unix_date, year

from reelmart import schemas
from reelmart.functions.dates import SEASONS, season_of
from reelmart.operators.crowds import Pairing
from reelmart.operators.joins import splittable_join
from reelmart.operators.pairing import count_logs, count_pairs
from reelmart.operators.ranking import most_frequent, get_top_n_per_group


def join_reviews_and_logs(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Inner join reviews and logs on `id_review`. Adaptive query execution handles skewed keys."""
    staged_reviews = reviews.select(*schemas.STAGED_REVIEWS.names)
    return staged_reviews.join(logs.select(*schemas.STAGED_LOGS.names), "id_review")


def get_top_locations(
    reviews: DataFrame, logs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top locations by distinct review count for each year."""
    counts = (
        count_pairs(
            reviews, logs.withColumn("year", year("log_date")), ["year", "location"]
        )
        .groupBy("year", "location")
        .agg(
            expr("count(*) AS reviews"),
            expr("count_if(positive_pairs > 0) AS positive_reviews"),
        )
    )
    ranked = get_top_n_per_group(counts, ["year"], [desc("reviews"), "location"], top_n)
    return ranked.select("year", "rank", "location", "reviews", "positive_reviews")


def get_top_platforms(logs: DataFrame) -> DataFrame:
    """Return each location's most frequent device and OS combination and its share of the logs."""
    return (
        count_logs(logs, "location", "device", "os")
        .groupBy("location")
        .agg(
            most_frequent("logs", "device", "os", "logs").alias("leader"),
            F.sum("logs").alias("location_logs"),
        )
        .select(
            "location", "leader.device", "leader.os", "leader.logs", "location_logs"
        )
        .withColumn("share", expr("logs / location_logs"))
    )


def compute_seasonal_shares(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute each location's positive review share by season; null if a season has no reviews."""
    logs_with_season = logs.filter("log_date IS NOT NULL").withColumn(
        "season", season_of("log_date")
    )
    share_exprs = [
        f"sum(positive_pairs) FILTER (WHERE season = '{season}') "
        f"/ sum(pairs) FILTER (WHERE season = '{season}') AS {season.lower()}_share"
        for season in SEASONS
    ]
    return (
        count_pairs(reviews, logs_with_season, ["location", "season"])
        .groupBy("location")
        .agg(F.sum("pairs").alias("reviews"), *map(expr, share_exprs))
    )


def compute_sentiment_trend(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute rolling 7-day review volume, positive share and prior-week share per device and day.

    The window input is pre-aggregated to one row per device and day, regardless of review volume.
    """
    daily_counts = (
        count_pairs(reviews, logs, ["device", "log_date"])
        .groupBy("device", "log_date")
        .agg(
            F.sum("pairs").alias("reviews"),
            F.sum("positive_pairs").alias("positive_reviews"),
        )
    )
    device_window = Window.partitionBy("device").orderBy("day")
    current_week = device_window.rangeBetween(-6, 0)
    previous_week = device_window.rangeBetween(-13, -7)
    review_count = F.sum("reviews")
    positive_count = F.sum("positive_reviews")
    return daily_counts.withColumn("day", unix_date("log_date")).select(
        *daily_counts.columns,
        review_count.over(current_week).alias("reviews_7d"),
        (positive_count.over(current_week) / review_count.over(current_week)).alias(
            "share_7d"
        ),
        (positive_count.over(previous_week) / review_count.over(previous_week)).alias(
            "previous_share_7d"
        ),
    )


def detect_ip_bursts(
    reviews: DataFrame, logs: DataFrame, min_accounts: int = 3
) -> DataFrame:
    """Find (IP address, date) pairs with reviews from at least `min_accounts` accounts.

    Accounts and reviews are deduplicated on their own keys before counting, which avoids skew by
    spreading the rows of a high-traffic IP, such as a gateway, across all tasks.
    """
    group_keys = ["ip", "log_date"]
    pairing = Pairing.of(reviews, logs, group_keys)
    review_sentiment = pairing.accounts.groupBy("id_review").agg(
        expr("any(positive_reviews > 0) positive")
    )
    review_counts = (
        splittable_join(pairing.values, review_sentiment, ["id_review"])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("reviews"), count_if("positive").alias("positive_reviews")
        )
    )
    return (
        pairing.distinct_accounts(group_keys)
        .join(review_counts, group_keys)
        .filter(col("accounts") >= min_accounts)
        .withColumn("burst_days", count("*").over(Window.partitionBy("ip")))
    )
