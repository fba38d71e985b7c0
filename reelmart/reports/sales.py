"""Sales by country, season and product. `lines` contains purchase lines that have a customer ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    month,
    percentile_approx,
    when,
)

from reelmart.functions.dates import month_start, season_of
from reelmart.functions.money import line_amount, total
from reelmart.operators.joins import splittable_join
from reelmart.operators.pairing import filter_not_null
from reelmart.operators.ranking import get_top_n_per_group
from reelmart.reports.customers import aggregate_review_totals

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Compute monthly sales and returns per country, with prior-month and year-to-date sales."""
    quantity = col("quantity")
    monthly_totals = (
        filter_not_null(lines, "invoice_date")
        .groupBy("country", month_start("invoice_date").alias("invoice_month"))
        .agg(
            count_distinct("customer_id").alias("customers"),
            count_distinct("invoice_number").alias("invoices"),
            total(when(quantity > 0, line_amount())).alias("sold_amount"),
            total(when(quantity < 0, line_amount())).alias("returned_amount"),
        )
    )
    year = F.year("invoice_month")
    month_window = Window.partitionBy("country").orderBy(
        year * 12 + month("invoice_month")
    )
    ytd_window = Window.partitionBy("country", year).orderBy("invoice_month")
    total_sold = F.sum("sold_amount")
    return monthly_totals.select(
        "*",
        total_sold.over(month_window.rangeBetween(-1, -1)).alias(
            "previous_sold_amount"
        ),
        total_sold.over(ytd_window).alias("year_to_date"),
    )


def get_top_products(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by units sold, net of returns, for each season and year."""
    seasonal_sales = (
        filter_not_null(lines, "stock_code", "quantity", "invoice_date")
        .groupBy(
            F.year("invoice_date").alias("year"),
            season_of("invoice_date").alias("season"),
            "stock_code",
        )
        .agg(F.sum("quantity").alias("units"), total(line_amount()).alias("revenue"))
    )
    ranked = get_top_n_per_group(
        seasonal_sales, ["year", "season"], [desc("units"), "stock_code"], top_n
    )
    return ranked.select("year", "season", "rank", "stock_code", "units", "revenue")


def compute_buyer_sentiment(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each product's distinct buyers and average their shares of positive reviews."""
    purchases = (
        filter_not_null(lines, "stock_code")
        .filter("quantity > 0")
        .select("stock_code", "customer_id")
    )
    positive_shares = aggregate_review_totals(reviews).selectExpr(
        "customer_id", "positive_reviews / reviews AS share"
    )
    return (
        splittable_join(purchases.distinct(), positive_shares, ["customer_id"], "left")
        .groupBy("stock_code")
        .agg(
            count("*").alias("buyers"),
            count("share").alias("reviewing_buyers"),
            avg("share").alias("mean_positive_share"),
        )
    )


def estimate_invoice_quantiles(
    lines: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Count invoices and estimate `QUANTILES` of invoice totals per country.

    `rank_error` bounds the relative rank error of each estimate. The quantile sketches are small
    and are built before the shuffle, so no task has to sort all of a country's invoices.
    """
    estimates = percentile_approx(
        "amount", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        filter_not_null(lines, "invoice_number")
        .groupBy("country", "invoice_number")
        .agg(total(line_amount()).alias("amount"))
        .groupBy("country")
        .agg(
            count("*").alias("invoices"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
