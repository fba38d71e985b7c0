"""Shuffle-free transformations that clean raw rows in batch and streaming DataFrames.

Extra columns, such as `landed_at` or `file_id`, pass through unchanged.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, raise_error, when

from reelmart import schemas
from reelmart.functions import money
from reelmart.functions.session_xml import with_log_fields
from reelmart.functions.text import KEYWORD, positive_flag


def flag_reviews(
    reviews: DataFrame, keyword: str = KEYWORD, stop_words: Collection[str] = ()
) -> DataFrame:
    """Replace `review_str` with `positive_review`, which is 1 if the text contains the keyword."""
    flag = positive_flag(col("review_str"), keyword, stop_words)
    return reviews.withColumn("review_str", flag).withColumnRenamed(
        "review_str", "positive_review"
    )


def extract_logs(logs: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the XML document in `log` with its six parsed fields.

    A malformed document yields a row with all six fields null, or fails the job if `strict`.
    """
    parsed = with_log_fields(logs)
    if strict:
        message = concat_ws(" ", lit("unreadable log document for review"), "id_review")
        parsed = parsed.filter(
            when(col("well_formed"), True).otherwise(raise_error(message))
        )
    passthrough_cols = [column for column in logs.columns if column != "log"]
    return parsed.select(*passthrough_cols, *schemas.LOG_FIELDS.names)


def customer_lines(purchases: DataFrame) -> DataFrame:
    """Keep purchase lines with a valid `customer_id` and format the id as an integer string."""
    customer_id = col("customer_id")
    valid_purchases = purchases.filter(money.is_valid_customer_id(customer_id))
    return valid_purchases.withColumn(
        "customer_id", money.format_customer_id(customer_id)
    )


def cast_purchases(purchases: DataFrame) -> DataFrame:
    """Conform purchases to the typed table: require a valid customer and cast to a 32-bit price."""
    price = money.to_stored_price(col("unit_price"))
    return customer_lines(purchases).withColumn("unit_price", price)


def format_purchases_for_export(typed_purchases: DataFrame) -> DataFrame:
    """Select customer, quantity and price, formatting the price as its shortest decimal string."""
    price = money.price_text(col("unit_price"))
    return typed_purchases.select("customer_id", "quantity", price.alias("unit_price"))


def to_exported_lines(purchases: DataFrame) -> DataFrame:
    """Return the rows that loading raw purchases and round-tripping them via CSV would produce."""
    formatted = format_purchases_for_export(cast_purchases(purchases))
    return formatted.select(
        *[formatted[f.name].cast(f.dataType) for f in schemas.EXPORTED_PURCHASES]
    )
