"""The fact table: spend, review score and review count by date, device, location and OS.

Measures are defined over logs joined to reviews on review id and then to purchase lines on
customer, so each review is weighted by its customer's line count. That join fans out to reviews
times lines rows for high-volume customers, so it is never materialized. Because sums distribute
over the joins, each input is pre-aggregated to counts and totals, which are then multiplied.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from reelmart import schemas
from reelmart.functions.money import line_amount
from reelmart.operators.joins import HotKeys, splittable_join
from reelmart.operators.pairing import count_logs, count_reviews
from reelmart.plans.dimensions import snapshot_dimensions
from reelmart.plans.names import TableNames
from reelmart.session import run_concurrently
from reelmart.sources.catalog import identifier, register_external
from reelmart.sources.folders import unique_name
from reelmart.sources.scratch import materialize

MEMBERS = schemas.FACT_MEMBERS.names
MEASURES = schemas.FACT_MEASURES.names


class DestinationNotEmpty(RuntimeError):
    """Raised when the fact table already contains rows and `overwrite` is not set."""


def measure_sums() -> list[Column]:
    """Return a sum expression for each of the three measures, aliased to the measure name."""
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def add_up(facts: DataFrame, by: Sequence[str] = MEMBERS) -> DataFrame:
    """Group facts on the `by` columns and sum the measures."""
    return facts.groupBy(*by).agg(*measure_sums())


def aggregate_customer_totals(lines: DataFrame) -> DataFrame:
    """Return `lines` and `spend` per customer (`cid`). Spend is null if no line has an amount."""
    return lines.groupBy(col("customer_id").alias("cid")).agg(
        count("*").alias("lines"), F.sum(line_amount()).alias("spend")
    )


def compute_review_weights(
    review_counts: DataFrame, totals: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compute one log's contribution to the three measures for each `id_review`."""
    return (
        hot_keys.join(review_counts, totals, ["cid"])
        .groupBy("id_review")
        .agg(
            expr("sum(reviews * spend) AS amount_spent"),
            expr("sum(positive_reviews * lines) AS review_score"),
            expr("sum(reviews * lines) AS review_count"),
        )
    )


def build_review_weights(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Build review weights from staged reviews and exported purchase lines."""
    counts = count_reviews(reviews, "id_review", "cid")
    return compute_review_weights(
        counts, aggregate_customer_totals(lines), HotKeys.of(reviews, "cid")
    )


def count_sessions(logs: DataFrame) -> DataFrame:
    """Count `logs` per review and fact row, excluding logs with a null dimension member."""
    return count_logs(logs, "id_review", *MEMBERS)


def compute_session_measures(sessions: DataFrame, weights: DataFrame) -> DataFrame:
    """Multiply each `count_sessions` row by its review weights to get its fact contribution."""
    joined = splittable_join(sessions, weights, ["id_review"])
    return joined.selectExpr(*MEMBERS, *[f"logs * {m} AS {m}" for m in MEASURES])


def apply_weights(sessions: DataFrame, weights: DataFrame) -> DataFrame:
    """Combine the results of `count_sessions` and `compute_review_weights` into fact rows."""
    return add_up(compute_session_measures(sessions, weights))


def compute_facts_by_member(
    reviews: DataFrame, logs: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute facts from the three staged tables, using natural rather than surrogate keys."""
    return apply_weights(count_sessions(logs), build_review_weights(reviews, lines))


def compute_staged_facts(spark: SparkSession, names: TableNames) -> DataFrame:
    """Run `compute_facts_by_member` on the staged tables in `names`."""
    staged_tables = (names.reviews, names.logs, names.purchases_export)
    return compute_facts_by_member(
        *[spark.table(identifier(name)) for name in staged_tables]
    )


def build_facts(
    spark: SparkSession, names: TableNames, folder: str, *, overwrite: bool = False
) -> DataFrame:
    """Write the fact table from the staged tables and dimensions in `names`, and return it.

    Raises `DestinationNotEmpty` if the table has rows and `overwrite` is not set. Rows are written
    to a new subfolder of `folder`, so the old table stays intact until the write completes.
    """
    exists = spark.catalog.tableExists(names.facts)
    if exists and not overwrite and not spark.table(identifier(names.facts)).isEmpty():
        raise DestinationNotEmpty(f"{names.facts} already holds rows")
    write_facts(spark, names, f"{folder}/data-{unique_name()}")
    return spark.table(identifier(names.facts))


def write_facts(spark: SparkSession, names: TableNames, path: str) -> None:
    """Write the facts to `path` and register it as the fact table's location.

    Surrogate keys are joined last, after aggregating to one row per fact.
    """
    facts, snapshots = run_concurrently(
        spark,
        lambda: materialize(compute_staged_facts(spark, names)),
        lambda: snapshot_dimensions(spark, names),
    )
    for dimension, dimension_df in snapshots.items():
        facts = facts.join(dimension_df, dimension.column)
    facts.select(*schemas.FACTS.names).write.parquet(path)
    register_external(spark, names.facts, path, schemas.FACTS)


def resolve_facts(spark: SparkSession, names: TableNames) -> DataFrame:
    """Return the stored facts with surrogate keys resolved to dimension values, plus the season."""
    facts = spark.table(identifier(names.facts))
    for dimension, dimension_df in snapshot_dimensions(spark, names).items():
        facts = facts.join(dimension_df, dimension.key)
    return facts.select("log_date", "season", "device", "location", "os", *MEASURES)


def compare_facts(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return resolved fact rows that were 'added' in `new_facts` or whose review count 'changed'."""
    previous = old_facts.selectExpr(*MEMBERS, *[f"{m} AS old_{m}" for m in MEASURES])
    change_type = when(col("old_review_count").isNull(), "added").otherwise("changed")
    return (
        new_facts.join(previous, MEMBERS, "left")
        .filter("review_count IS DISTINCT FROM old_review_count")
        .select(
            *MEMBERS,
            change_type.alias("change"),
            *MEASURES,
            *[f"old_{m}" for m in MEASURES],
        )
    )
