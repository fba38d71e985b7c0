"""Deduplication of edited or redelivered reviews and logs to their latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from reelmart.operators.pairing import filter_not_null

# Keep the latest `landed_at`. Break ties on content so the result is independent of arrival order.
REVIEW_PRECEDENCE = ("landed_at", "review_str", "cid")
LOG_PRECEDENCE = ("landed_at", "log")


def get_latest_records(
    df: DataFrame, precedence: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row by `precedence` for each non-null `id_review`. Nulls sort lowest.

    `extra_aggs` are computed over all rows of each id. Unlike a window function, the aggregation
    drops superseded versions before the shuffle, regardless of how many an id has.
    """
    return (
        filter_not_null(df, "id_review")
        .groupBy("id_review")
        .agg(F.max(struct(*precedence)).alias("_winner"), *extra_aggs)
        .select("*", "_winner.*")
        .drop("_winner")
    )
