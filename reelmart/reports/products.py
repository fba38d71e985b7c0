"""Product reports. `lines` contains the purchase lines that have a customer ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, to_date, try_divide

from reelmart.functions.money import nan_to_null
from reelmart.operators.pairing import filter_not_null
from reelmart.operators.ranking import most_frequent
from reelmart.sources.scratch import materialize


def build_product_catalog(lines: DataFrame) -> DataFrame:
    """Derive one row per product sold, since the feeds do not include a product table.

    `detail` and `unit_price` are each the mode across sale lines; ties go to the smallest value.
    """
    variants = materialize(
        filter_not_null(lines, "stock_code")
        .filter("quantity > 0")
        .groupBy(
            "stock_code", "detail", nan_to_null(col("unit_price")).alias("unit_price")
        )
        .agg(
            count("*").alias("lines"),
            F.min("invoice_date").alias("first_sale"),
            F.max("invoice_date").alias("last_sale"),
        )
    )
    return (
        variants.groupBy("stock_code")
        .agg(
            F.sum("lines").alias("sale_lines"),
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
        )
        .join(_get_mode_per_product(variants, "detail"), "stock_code", "left")
        .join(_get_mode_per_product(variants, "unit_price"), "stock_code", "left")
    )


def summarize_returns(lines: DataFrame) -> DataFrame:
    """Aggregate sold, returned and unmatched units per product, excluding undated lines.

    A returned unit is unmatched if no sale to that customer on or before that day covers it, which
    indicates a missing sale or a refund for goods never bought. The unmatched count equals the
    customer's maximum cumulative shortfall (returned minus sold), so returns need not be joined
    to sales. The window input is pre-aggregated to one row per customer, product and day.
    """
    group_keys = ["stock_code", "customer_id"]
    daily_units = (
        filter_not_null(lines, "stock_code", "quantity", "invoice_date")
        .groupBy(*group_keys, to_date("invoice_date").alias("day"))
        .agg(
            expr("sum(greatest(quantity, 0)) AS sold"),
            expr("-sum(least(quantity, 0)) AS returned"),
        )
    )
    shortfall = expr("sum(returned - sold)").over(
        Window.partitionBy(*group_keys).orderBy("day")
    )
    return (
        daily_units.withColumn("shortfall", shortfall)
        .groupBy(*group_keys)
        .agg(
            expr("sum(sold) AS sold"),
            expr("sum(returned) AS returned"),
            expr("greatest(max(shortfall), 0) AS unmatched"),
        )
        .groupBy("stock_code")
        .agg(
            *[
                F.sum(measure).alias(f"{measure}_units")
                for measure in ("sold", "returned", "unmatched")
            ]
        )
        .withColumn("return_rate", try_divide("returned_units", "sold_units"))
    )


def _get_mode_per_product(variants: DataFrame, column: str) -> DataFrame:
    return (
        filter_not_null(variants, column)
        .groupBy("stock_code", column)
        .agg(F.sum("lines").alias("lines"))
        .groupBy("stock_code")
        .agg(most_frequent("lines", column)[column].alias(column))
    )
