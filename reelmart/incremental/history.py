"""Customer location history as a Type 2 slowly changing dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, last, lead, row_number, struct, when

from reelmart.operators.crowds import Favourites, Pairing
from reelmart.operators.joins import splittable_join


def build_location_history(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Return one row per customer and period with the same primary location.

    `valid_to` is exclusive, and null for the last period. The windows process one row per customer
    and day, so partition size is bounded by the number of dates, even for very active customers.
    """
    pairing = Pairing.of(reviews, logs, ["log_date", "location"])
    favourites = pairing.favourites(["log_date"], "location")
    daily_locations = (
        _with_class_days(favourites) if favourites.members else favourites.own
    )
    customer_window = Window.partitionBy("cid").orderBy("log_date")
    return _find_location_changes(daily_locations, "cid").select(
        "cid",
        row_number().over(customer_window).alias("version"),
        "best.location",
        col("log_date").alias("valid_from"),
        lead("log_date").over(customer_window).alias("valid_to"),
    )


def _find_location_changes(df: DataFrame, partition_col: str) -> DataFrame:
    """Return the rows whose primary location differs from the previous date in their partition."""
    previous = lag("best.location").over(
        Window.partitionBy(partition_col).orderBy("log_date")
    )
    changes = df.withColumn("previous", previous).filter(
        "best.location IS DISTINCT FROM previous"
    )
    return changes.drop("previous")


def _with_class_days(favourites: Favourites) -> DataFrame:
    """Combine each customer's daily rows with the class-level rows that can start a new period.

    A period can start when the class changes location, or on the first class-level date after a
    customer-level date.
    """
    customer_days = favourites.own
    members = favourites.members
    class_days = favourites.of_classes
    member_days = customer_days.drop("best").join(members, "cid")
    lookup_keys = member_days.select("class", "log_date").distinct()
    calendar = class_days.join(lookup_keys, ["class", "log_date"], "full")
    later_days_window = (
        Window.partitionBy("class")
        .orderBy(desc("log_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    class_day = when(col("best").isNotNull(), struct("log_date", "best"))
    next_class_days = calendar.select(
        "class", "log_date", last(class_day, True).over(later_days_window).alias("next")
    )
    next_member_days = splittable_join(
        member_days, next_class_days.filter("next IS NOT NULL"), ["class", "log_date"]
    )
    class_changes = splittable_join(
        members, _find_location_changes(class_days, "class"), ["class"]
    )
    return (
        customer_days.unionByName(next_member_days.select("cid", "next.*"))
        .unionByName(class_changes.drop("class"))
        .groupBy("cid", "log_date")
        .agg(F.min("best").alias("best"))
    )
