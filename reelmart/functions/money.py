"""Column expressions for customer ids, prices and amounts on purchase lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, nanvl, when

_INT64_LIMIT = 2.0**63
# Between these magnitudes the JVM formats a 32-bit float with the fewest digits possible.
_PLAIN_NOTATION_RANGE = (1e-3, 1e7)


def is_valid_customer_id(customer_id: Column) -> Column:
    """Check whether a floating-point customer id fits in a 64-bit integer. NaN is invalid."""
    return (customer_id >= -_INT64_LIMIT) & (customer_id < _INT64_LIMIT)


def format_customer_id(customer_id: Column) -> Column:
    """Format a customer id as a review `cid`, truncating toward zero: 10234.9 becomes '10234'."""
    return customer_id.try_cast("bigint").cast("string")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that sums ignore it."""
    return nanvl(value, lit(None).cast("double"))


def to_stored_price(price: Column) -> Column:
    """Cast a price to the 32-bit float used by the typed purchase table. NaN becomes null."""
    return nan_to_null(price).cast("float")


def price_text(price: Column) -> Column:
    """Format a stored price as the shortest decimal string that round-trips.

    Parsing the result as a double preserves 2.55, whereas a direct cast would give 2.549999952.
    """
    default_text = price.cast("string")
    candidates = [
        format_string(f"%.{decimals}e", price.cast("double")) for decimals in (5, 6, 7)
    ]
    shortest = coalesce(
        *[when(t.try_cast("float") == price, t) for t in candidates], default_text
    )
    is_scientific = (price != 0) & ~F.abs(price).between(*_PLAIN_NOTATION_RANGE)
    return when(is_scientific, shortest).otherwise(default_text)


def line_amount() -> Column:
    """Return `quantity * unit_price`, or null if either is null or the product is NaN."""
    return nan_to_null(col("quantity") * col("unit_price"))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))
