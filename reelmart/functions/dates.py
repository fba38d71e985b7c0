"""Log date, season and TIMESTAMP_NTZ helpers, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    substring,
    trunc,
    when,
)

# First and last month of each season. "Autum" is the spelling stored in the warehouse.
SEASON_MONTHS = {"Spring": (3, 5), "Summer": (6, 8), "Autum": (9, 11)}
# Fallback for the remaining months and for null.
DEFAULT_SEASON = "Winter"
SEASONS = (*SEASON_MONTHS, DEFAULT_SEASON)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def season_sql(month_expr: str) -> str:
    """Build the SQL CASE that maps `month_expr` to a season, shared by queries and the catalog."""
    cases = " ".join(
        f"WHEN {month_expr} BETWEEN {first_month} AND {last_month} THEN '{season}'"
        for season, (first_month, last_month) in SEASON_MONTHS.items()
    )
    return f"CASE {cases} ELSE '{DEFAULT_SEASON}' END"


def season_of(date_column: str) -> Column:
    """Return the season for the named date or timestamp column."""
    return expr(season_sql(f"month(`{date_column}`)"))


def parse_log_date(text: Column) -> Column:
    """Parse a date in strict MM-dd-yyyy format, returning null for invalid input."""
    iso_date = concat(substring(text, 7, 4), lit("-"), substring(text, 1, 5))
    return when(text.rlike(r"\A\d\d-\d\d-(?!0000)\d{4}\z"), iso_date.try_cast("date"))


def month_start(date_column: str) -> Column:
    """Truncate the named date or timestamp column to the first day of the month."""
    return trunc(date_column, "month")


def wall_clock(moment: str | date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal for comparison with `landed_at` or `invoice_date`."""
    return lit(str(moment)).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return call_function(
        "div", timestamp - expr(_EPOCH), expr("INTERVAL 1 MICROSECOND")
    )
