"""Purchase reconciliation: every raw line must be loaded or dropped for having no customer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_string, lit, raise_error, when

from reelmart.functions.dates import month_start
from reelmart.functions.money import is_valid_customer_id, line_amount, total


def reconcile_purchases(raw_df: DataFrame, typed_df: DataFrame) -> DataFrame:
    """Return raw, dropped and loaded line counts and totals per invoice month.

    Evaluating the result raises an error if any month's line counts do not reconcile.
    """
    month = month_start("invoice_date").alias("invoice_month")
    status = when(is_valid_customer_id(col("customer_id")), "kept").otherwise("dropped")
    lines = raw_df.select(
        month, status.alias("fate"), line_amount().alias("amount")
    ).unionByName(
        typed_df.select(month, lit("stored").alias("fate"), "quantity"),
        allowMissingColumns=True,
    )
    monthly_totals = lines.groupBy("invoice_month").agg(
        expr("count_if(fate != 'stored') AS raw_lines"),
        total("amount").alias("raw_amount"),
        expr("count_if(fate = 'dropped') AS dropped_lines"),
        total(expr("IF(fate = 'dropped', amount, NULL)")).alias("dropped_amount"),
        expr("count_if(fate = 'stored') AS loaded_lines"),
        total("quantity").alias("loaded_units"),
    )
    error_message = format_string(
        "purchases of month %s do not balance: %d raw, %d dropped, %d loaded",
        col("invoice_month").cast("string"),
        "raw_lines",
        "dropped_lines",
        "loaded_lines",
    )
    is_balanced = expr("raw_lines = dropped_lines + loaded_lines")
    return monthly_totals.filter(
        when(is_balanced, True).otherwise(raise_error(error_message))
    )
