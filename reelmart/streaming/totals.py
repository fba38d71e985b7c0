"""Running aggregates that handle late-arriving data. Each batch upserts only changed rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from reelmart import schemas
from reelmart.functions.money import line_amount, total
from reelmart.operators.lookup import near_keys
from reelmart.plans import facts
from reelmart.plans.cleaning import customer_lines, extract_logs
from reelmart.session import run_concurrently
from reelmart.sources.scratch import held
from reelmart.streaming.runtime import StreamRunner

DAILY_COUNTS_TABLE = "daily_log_counts"
CUSTOMER_SPEND_TABLE = "customer_spend"
REVENUE_TABLE = "revenue_windows"
LATE_LINES_TABLE = "revenue_lines_set_aside"
FACTS_TABLE = "streamed_facts"

REVIEW_WEIGHTS_SCHEMA = schemas.struct(
    schemas.struct(id_review=schemas.STRING), schemas.FACT_MEASURES
)
REVENUE_WINDOWS_SCHEMA = schemas.struct(
    window_start=schemas.DATE,
    country=schemas.STRING,
    purchase_lines=schemas.BIGINT,
    revenue=schemas.DOUBLE,
)
LATE_LINES_SCHEMA = schemas.struct(schemas.LANDED_PURCHASES, customer_id=schemas.STRING)

_WINDOW_KEYS = ("window_start", "country")


def count_daily_logs(
    streams: StreamRunner, logs: DataFrame, late_after_days: int = 2
) -> StreamingQuery:
    """Maintain total and late log counts per date, device and OS in `DAILY_COUNTS_TABLE`.

    There is no watermark because no log may be dropped, so state grows with the number of dates.
    """
    is_late = datediff("landed_at", "log_date") > late_after_days
    keys = ["log_date", "device", "os"]
    counts = (
        extract_logs(logs)
        .groupBy(*keys)
        .agg(count("*").alias("logs"), count_if(is_late).alias("late_logs"))
    )
    return streams.upsert(counts, DAILY_COUNTS_TABLE, keys)


def total_customer_spend(streams: StreamRunner, purchases: DataFrame) -> StreamingQuery:
    """Maintain each customer's line count, spend and last purchase in `CUSTOMER_SPEND_TABLE`."""
    totals = (
        customer_lines(purchases)
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_lines"),
            F.sum(line_amount()).alias("amount_spent"),
            F.max("invoice_date").alias("last_purchase"),
        )
    )
    return streams.upsert(totals, CUSTOMER_SPEND_TABLE, ["customer_id"])


def total_revenue(
    streams: StreamRunner,
    purchases: DataFrame,
    days: int = 7,
    max_delay_hours: int = 168,
) -> StreamingQuery:
    """Maintain sliding-window revenue per country in `REVENUE_TABLE`.

    A window of `days` days starts every midnight. Lines with no invoice date, or that land more
    than `max_delay_hours` after it, go to `LATE_LINES_TABLE`. Lateness is computed per line
    because a single future-dated line would advance a watermark past all on-time lines.
    """
    revenue_table = streams.store.keyed_table(
        REVENUE_TABLE, REVENUE_WINDOWS_SCHEMA, _WINDOW_KEYS
    )
    late_lines_table = streams.store.batch_table(LATE_LINES_TABLE, LATE_LINES_SCHEMA)
    is_on_time = f"landed_at - INTERVAL {max_delay_hours} HOURS <= invoice_date"

    def write_batch(lines: DataFrame, batch_label: str) -> bool:
        increments = _aggregate_window_revenue(lines.filter(is_on_time), days)
        write_tasks = (
            partial(revenue_table.merge, increments, batch_label, _sum_revenue),
            partial(
                late_lines_table.append,
                lines.filter(f"({is_on_time}) IS NOT TRUE"),
                batch_label,
            ),
        )
        return any(run_concurrently(streams.store.spark, *write_tasks))

    return streams.each_batch(customer_lines(purchases), REVENUE_TABLE, write_batch)


def total_facts(
    streams: StreamRunner, logs: DataFrame, reviews: DataFrame, lines: DataFrame
) -> StreamingQuery:
    """Maintain `FACTS_TABLE` from incoming logs, given staged reviews and exported lines.

    On the first run, reviews and lines are aggregated into one stored row per review ID. Each
    batch then needs only one join, and restarts see the same snapshot of reviews and purchases.
    Weights are sorted by ID and facts by date, so a batch reads only the pages it needs.
    """
    facts_table = streams.store.keyed_table(
        FACTS_TABLE, schemas.FACTS_BY_MEMBER, facts.MEMBERS
    )
    weights_table = streams.store.batch_table(
        f"{FACTS_TABLE}_weights", REVIEW_WEIGHTS_SCHEMA, "id_review"
    )
    if not weights_table.labels():
        weights_table.append(facts.build_review_weights(reviews, lines))

    def write_batch(batch_df: DataFrame, batch_label: str) -> bool:
        with held(facts.count_sessions(batch_df)) as session_counts:
            increments = facts.apply_weights(
                session_counts,
                near_keys(weights_table.read(), session_counts, "id_review"),
            )
            return facts_table.merge(increments, batch_label, facts.add_up)

    return streams.each_batch(extract_logs(logs), FACTS_TABLE, write_batch)


def _aggregate_window_revenue(lines: DataFrame, days: int) -> DataFrame:
    """Sum revenue per window and country, pre-aggregating by day to explode fewer rows."""
    daily_totals = lines.groupBy(to_date("invoice_date").alias("day"), "country").agg(
        count("*").alias("purchase_lines"), total(line_amount()).alias("revenue")
    )
    window_starts = explode(array(*[date_sub("day", offset) for offset in range(days)]))
    return _sum_revenue(daily_totals.withColumn("window_start", window_starts))


def _sum_revenue(parts: DataFrame) -> DataFrame:
    sums = [F.sum(measure).alias(measure) for measure in ("purchase_lines", "revenue")]
    return parts.groupBy(*_WINDOW_KEYS).agg(*sums)
