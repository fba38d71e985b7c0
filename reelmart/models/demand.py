"""Weekly demand forecasts per product for the next quarter.

Most products sell too little to estimate their own seasonality, so the forecast is top-down: recent
total weekly units, times last year's seasonal factor for the week, times the product's recent share.
"""

from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    floor,
    least,
    lit,
    percentile,
    posexplode,
    try_divide,
)

from reelmart.functions.dates import wall_clock
from reelmart.operators.pairing import filter_not_null
from reelmart.sources.scratch import materialize

WEEKS, WEEKS_PER_YEAR = 13, 52


def forecast_demand(
    lines: DataFrame,
    start: date,
    half_life_weeks: float = 20,
    cap_quantile: float = 0.999,
) -> DataFrame:
    """Return `forecast_units` and `actual_units` per `week_start` and product sold before `start`.

    Only sales before `start` are used for training. Bulk orders are unlikely to recur, so line
    quantities are capped at the `cap_quantile` quantile. Product shares use exponential decay with
    a half-life of `half_life_weeks`. No seasonal factor is applied without prior-year sales.
    """
    sales = filter_not_null(lines, "stock_code", "invoice_date").filter("quantity > 0")
    history = sales.filter(col("invoice_date") < wall_clock(start))
    quantity_cap = history.agg(percentile("quantity", cap_quantile)).first()[0]
    week = floor(datediff("invoice_date", lit(start)) / 7).alias("week")
    weekly_sales = materialize(
        sales.groupBy("stock_code", week).agg(
            F.sum("quantity").alias("units"),
            F.sum(least("quantity", lit(round(quantity_cap or 0)))).alias(
                "usual_units"
            ),
        )
    )
    recent_sales = weekly_sales.filter(col("week").between(-WEEKS_PER_YEAR - WEEKS, -1))
    total_forecast = _forecast_total_demand(
        dict(recent_sales.groupBy("week").sum("usual_units").collect())
    )

    weight = expr(
        f"sum(IF(week < 0, usual_units * pow(2, week / {half_life_weeks}), NULL))"
    )
    actuals = array(
        *[expr(f"sum(IF(week = {offset}, units, 0))") for offset in range(WEEKS)]
    )
    share = coalesce(try_divide("weight", weekly_sales.agg(weight).scalar()), lit(0.0))
    return (
        weekly_sales.groupBy("stock_code")
        .agg(weight.alias("weight"), actuals.alias("actual"))
        .filter("weight IS NOT NULL")
        .select(
            "stock_code",
            share.alias("share"),
            posexplode("actual").alias("ahead", "actual_units"),
        )
        .select(
            "stock_code",
            date_add(lit(start), 7 * col("ahead")).alias("week_start"),
            (col("share") * lit(total_forecast)[col("ahead")]).alias("forecast_units"),
            "actual_units",
        )
    )


def _forecast_total_demand(units_by_week: dict[int, int]) -> list[float]:
    """Forecast total weekly units across all products from the weeks before week 0.

    The same quarter last year is normalised by its two adjacent quarters, so that a steady trend
    is not mistaken for seasonality.
    """

    def get_quarter_units(start_week: int) -> list[int]:
        return [
            units_by_week.get(week, 0) for week in range(start_week, start_week + WEEKS)
        ]

    level = fmean(get_quarter_units(-WEEKS))
    quarter_before, same_quarter, quarter_after = (
        get_quarter_units(shift * WEEKS - WEEKS_PER_YEAR) for shift in (-1, 0, 1)
    )
    if not any(quarter_before):
        return [level] * WEEKS
    return [
        level * units / fmean(quarter_before + quarter_after) for units in same_quarter
    ]
