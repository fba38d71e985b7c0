"""Approximate distinct account counts by location and month, using HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from reelmart.functions.dates import month_start
from reelmart.operators.joins import splittable_join
from reelmart.operators.pairing import filter_not_null

# 2 ** 14 HyperLogLog registers: at most 16 KiB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14


def sketch_accounts(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Build a mergeable `sketch` of reviewer accounts for each location and month.

    Accounts are pre-aggregated per review id before the join with logs to avoid fan-out.
    """
    # Hash the id first, because the sketch would otherwise ignore empty strings.
    sketch_agg = hll_sketch_agg(xxhash64("cid"), REGISTER_BITS).alias("sketch")
    sketches = (
        filter_not_null(reviews, "id_review", "cid")
        .groupBy("id_review")
        .agg(sketch_agg)
    )
    location_months = filter_not_null(logs, "id_review", "location", "log_date").select(
        "id_review", "location", month_start("log_date").alias("log_month")
    )
    return (
        splittable_join(location_months.distinct(), sketches, ["id_review"])
        .groupBy("location", "log_month")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def roll_up_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers over a cube of location and month; null keys mark totals."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("location", "log_month").agg(estimate.alias("reviewers"))
