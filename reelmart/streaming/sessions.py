"""Streaming sessionization of reviews by account.

The sessions table serves as the stream's state. No watermark closes a session, so an out-of-order
review can still extend or merge adjacent sessions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from reelmart import schemas
from reelmart.functions.dates import epoch_micros, wall_clock
from reelmart.operators.pairing import filter_not_null
from reelmart.plans.cleaning import flag_reviews
from reelmart.sources.scratch import held
from reelmart.streaming.events import MICROS_PER_HOUR, period
from reelmart.streaming.runtime import StreamRunner

SESSIONS_TABLE = "review_sessions"
SESSIONS_SCHEMA = schemas.struct(
    cid=schemas.STRING,
    first_landed_at=schemas.TIMESTAMP,
    last_landed_at=schemas.TIMESTAMP,
    reviews=schemas.BIGINT,
    positive_reviews=schemas.BIGINT,
)
_SESSION_AGGREGATES = (
    "min(first_landed_at) AS first_landed_at",
    "max(last_landed_at) AS last_landed_at",
    "sum(reviews) AS reviews",
    "sum(positive_reviews) AS positive_reviews",
)


def track_sessions(
    streams: StreamRunner, reviews: DataFrame, gap_hours: int = 2
) -> StreamingQuery:
    """Maintain `SESSIONS_TABLE`, grouping reviews that land at most `gap_hours` apart.

    Each batch reads only the sessions within the gap of its landing time range. A session merged
    into an earlier one remains as a zero-review tombstone, which `read_all_sessions` filters out.
    """
    table = streams.store.keyed_table(
        SESSIONS_TABLE, SESSIONS_SCHEMA, ["first_landed_at", "cid"]
    )
    gap = f"INTERVAL {gap_hours} HOURS"

    def write_batch(batch_df: DataFrame, batch_label: str) -> bool:
        if table.versions.has(batch_label):
            return False
        with held(_preaggregate_reviews(batch_df, gap_hours)) as partial_sessions:
            start, end = partial_sessions.selectExpr(
                f"STRING(min(first_landed_at) - {gap})",
                f"STRING(max(last_landed_at) + {gap})",
            ).first()
            if start is None:
                return True
            # A session's end time never decreases, so this filter cannot expose a stale version.
            candidates = table.versions.snapshot().filter(
                (col("last_landed_at") >= wall_clock(start))
                & (col("first_landed_at") <= wall_clock(end))
            )
            existing_sessions = table.newest(
                candidates.join(partial_sessions, "cid", "left_semi")
            ).filter("reviews > 0")
            return table.upsert(
                _compute_session_updates(existing_sessions, partial_sessions, gap),
                batch_label,
            )

    return streams.each_batch(
        flag_reviews(filter_not_null(reviews, "cid")), SESSIONS_TABLE, write_batch
    )


def read_all_sessions(streams: StreamRunner) -> DataFrame:
    """Return the current sessions, including those that are still open."""
    return streams.store.read(SESSIONS_TABLE).filter("reviews > 0")


def _preaggregate_reviews(reviews: DataFrame, gap_hours: int) -> DataFrame:
    """Aggregate reviews into partial sessions by account and gap-sized time bucket.

    An account's reviews in one bucket always share a session. They are combined before the
    shuffle, so even a skewed account's row count is bounded by the number of buckets.
    """
    single_review_sessions = reviews.select(
        "cid", "landed_at", "landed_at", lit(1), "positive_review"
    )
    return (
        single_review_sessions.toDF(*SESSIONS_SCHEMA.names)
        .withColumn("micros", epoch_micros(col("first_landed_at")))
        .groupBy("cid", period("micros", gap_hours * MICROS_PER_HOUR))
        .agg(*map(expr, _SESSION_AGGREGATES))
        .select(*SESSIONS_SCHEMA.names)
    )


def _compute_session_updates(
    existing_sessions: DataFrame, partial_sessions: DataFrame, gap: str
) -> DataFrame:
    """Return new and extended sessions, plus tombstones for existing sessions merged into them."""
    account_window = Window.partitionBy("cid").orderBy("first_landed_at", "is_new")
    previous_end = F.max("last_landed_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("cid", "session")

    def sum_on_first_row(column: str):
        return (
            when(col("begins"), F.sum(column).over(session_window))
            .otherwise(0)
            .alias(column)
        )

    return (
        existing_sessions.withColumn("is_new", lit(False))
        .unionByName(partial_sessions.withColumn("is_new", lit(True)))
        .withColumn(
            "begins",
            ~(col("first_landed_at") <= previous_end + expr(gap)).eqNullSafe(True),
        )
        .withColumn("session", count_if("begins").over(account_window))
        .select(
            "cid",
            "first_landed_at",
            F.max("last_landed_at").over(session_window).alias("last_landed_at"),
            sum_on_first_row("reviews"),
            sum_on_first_row("positive_reviews"),
            (F.max("is_new").over(session_window) & expr("begins OR NOT is_new")).alias(
                "changes"
            ),
        )
        .filter("changes")
    )
