"""Integrity checks for a stored star schema.

The dimensions are views, so restaging the logs reassigns their surrogate keys while the fact table
keeps the old ones. Stale keys usually still resolve, but to the wrong members, so checking for
orphans is not enough.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from reelmart import schemas
from reelmart.operators.joins import splittable_join
from reelmart.plans.dimensions import snapshot_dimensions
from reelmart.plans.facts import MEASURES, MEMBERS, measure_sums, compute_staged_facts
from reelmart.plans.names import TableNames
from reelmart.sources.catalog import identifier

# Compare amounts with a tolerance, since floating-point sums depend on summation order.
_MEASURES_MATCH = """(
    review_count <=> due_review_count AND review_score <=> due_review_score AND (
        amount_spent <=> due_amount_spent
        OR (abs(amount_spent - due_amount_spent) - 1e-6 * abs(due_amount_spent) <= 1e-3) IS TRUE
    )
)"""
# SQL predicates matching the fact rows that violate each check.
VIOLATION_CONDITIONS = {
    "unique_keys": "stored_rows > 1",
    "ids_resolve": " OR ".join(f"{member} IS NULL" for member in MEMBERS),
    "no_missing_rows": "stored_rows IS NULL",
    "no_extra_rows": "due_review_count IS NULL",
    "measures_match": f"stored_rows > 0 AND due_review_count > 0 AND NOT {_MEASURES_MATCH}",
}


def check_star_schema(spark: SparkSession, names: TableNames) -> DataFrame:
    """Count `violations` per `check`, comparing stored facts with facts recomputed from staging."""
    actual = (
        spark.table(identifier(names.facts))
        .groupBy(*schemas.FACT_KEYS.names)
        .agg(count("*").alias("stored_rows"), *measure_sums())
    )
    for dimension, dimension_df in snapshot_dimensions(spark, names).items():
        actual = actual.join(dimension_df, dimension.key, "left")
    expected = compute_staged_facts(spark, names).withColumnsRenamed(
        {m: f"due_{m}" for m in MEASURES}
    )
    count_exprs = [
        f"count_if({condition}) AS {check}"
        for check, condition in VIOLATION_CONDITIONS.items()
    ]
    violation_counts = actual.join(expected, MEMBERS, "full").selectExpr(*count_exprs)
    return violation_counts.unpivot([], None, "check", "violations")


def find_invalid_keys(spark: SparkSession, names: TableNames) -> DataFrame:
    """Return the fact table's composite keys that are duplicated, unresolved or stale.

    For each key, `stored_rows` counts its fact rows, `unresolved_ids` counts its ids that do not
    match exactly one dimension member, and `stale_rows` counts its rows whose measures differ from
    those recomputed from staging. The check is read-only and returns no rows for a valid warehouse.
    """
    actual = spark.table(identifier(names.facts))
    unresolved_exprs = []
    for dimension, dimension_df in snapshot_dimensions(spark, names).items():
        members = dimension_df.groupBy(dimension.key).agg(
            count("*").alias(f"{dimension.name}_members"),
            F.min(dimension.column).alias(dimension.column),
        )
        actual = splittable_join(actual, members, [dimension.key], "left")
        unresolved_exprs.append(f"INT({dimension.name}_members IS DISTINCT FROM 1)")
    expected = compute_staged_facts(spark, names).withColumnsRenamed(
        {m: f"due_{m}" for m in MEASURES}
    )
    is_current = (
        f"unresolved = 0 AND due_review_count IS NOT NULL AND {_MEASURES_MATCH}"
    )
    return (
        actual.withColumn("unresolved", expr(" + ".join(unresolved_exprs)))
        .join(expected, MEMBERS, "left")
        .groupBy(*schemas.FACT_KEYS.names)
        .agg(
            count("*").alias("stored_rows"),
            F.max("unresolved").alias("unresolved_ids"),
            count_if(~expr(is_current)).alias("stale_rows"),
        )
        .filter("stored_rows > 1 OR stale_rows > 0")
    )
