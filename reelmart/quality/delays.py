"""Arrival delays per feed, used to decide how long streams and reports wait for late data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from reelmart.operators.pairing import filter_not_null
from reelmart.sources.archive import LOG_FEED, PURCHASE_FEED


def count_delays(staged_logs: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count each feed's dated rows by calendar days between event date and landing date.

    `share_landed` is the cumulative share of rows that landed within that many days. The windows
    run over one row per distinct delay, so their size is bounded by the date range.
    """
    log_delays = _compute_delays(staged_logs, LOG_FEED, "log_date")
    delays = log_delays.union(_compute_delays(purchases, PURCHASE_FEED, "invoice_date"))
    window = Window.partitionBy("feed")
    total = F.sum("landed_rows")
    return (
        delays.groupBy("feed", "days_late")
        .agg(count("*").alias("landed_rows"))
        .withColumn(
            "share_landed", total.over(window.orderBy("days_late")) / total.over(window)
        )
    )


def _compute_delays(df: DataFrame, feed: str, date_column: str) -> DataFrame:
    delay = datediff("landed_at", date_column)
    return filter_not_null(df, date_column).select(
        lit(feed).alias("feed"), delay.alias("days_late")
    )
