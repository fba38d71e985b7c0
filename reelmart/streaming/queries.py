"""Run the streaming jobs by replaying a full archive as incoming files.

The 2021 files arrive first. The job processes them and stops; then the remaining files arrive,
and the job restarts from its checkpoint.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmart.operators.partitions import repartition_by_keys
from reelmart.plans.cleaning import to_exported_lines, flag_reviews
from reelmart.session import run_concurrently
from reelmart.sources.archive import LOG_FEED, PURCHASE_FEED, REVIEW_FEED, Archive
from reelmart.sources.replay import YEAR_END, deliveries
from reelmart.sources.store import Store
from reelmart.sources.tables import BATCH_COLUMN
from reelmart.streaming import matching, sessions, staging, totals
from reelmart.streaming.alerts import MissingLogAlerts
from reelmart.streaming.runtime import (
    StreamingArchive,
    StreamRunner,
    small_file_defaults,
)

# Maps each table name to its input batches, in arrival order.
Arrivals = Mapping[str, Sequence[DataFrame]]


def stream_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the sentiment of each incoming review and store it exactly once."""
    store = _replay(
        spark,
        staging.stage_review_stream,
        _split_feeds_by_year(spark, data_dir, REVIEW_FEED),
    )
    return store.read(staging.REVIEWS_TABLE)


def stream_log_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming logs, deduplicating any that are redelivered."""
    store = _replay(
        spark, staging.stage_log_stream, _split_feeds_by_year(spark, data_dir, LOG_FEED)
    )
    return store.read(staging.LOGS_TABLE).drop(BATCH_COLUMN)


def stream_purchase_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each purchase file once, in file ID order, and return the typed table."""
    files = Archive(spark, data_dir).files.filter(f"feed = '{PURCHASE_FEED}'")
    midpoint_id = files.selectExpr(
        "nvl(min(file_id) DIV 2 + max(file_id) DIV 2, 0)"
    ).first()[0]
    store = Store.temporary(spark)
    landing_zone = StreamingArchive(spark, store.folder("inbox"))
    for batch_df in (
        files.filter(files.file_id <= midpoint_id),
        files.filter(files.file_id > midpoint_id),
    ):
        partitioned_df = repartition_by_keys(
            batch_df.select("file_id", "csv_text"), "file_id"
        )
        partitioned_df.write.mode("append").partitionBy("file_id").text(
            f"{landing_zone.folder}/{PURCHASE_FEED}"
        )
        with small_file_defaults(spark):
            file_stream = landing_zone.csv_files(PURCHASE_FEED)
            staging.load_purchase_stream(
                StreamRunner(store), file_stream
            ).awaitTermination()
    return store.read(staging.PURCHASES_TABLE).drop(BATCH_COLUMN)


def stream_log_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day and platform, updating past days when logs arrive late."""
    store = _replay(
        spark, totals.count_daily_logs, _split_feeds_by_year(spark, data_dir, LOG_FEED)
    )
    return store.read(totals.DAILY_COUNTS_TABLE)


def stream_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running purchase totals per customer."""
    store = _replay(
        spark,
        totals.total_customer_spend,
        _split_feeds_by_year(spark, data_dir, PURCHASE_FEED),
    )
    return store.read(totals.CUSTOMER_SPEND_TABLE)


def stream_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day revenue per country, excluding lines over a week late."""
    store = _replay(
        spark,
        totals.total_revenue,
        _split_feeds_by_year(spark, data_dir, PURCHASE_FEED),
    )
    return store.read(totals.REVENUE_TABLE)


def stream_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the fact table, keyed by dimension members, from the log stream."""
    archive = Archive(spark, data_dir)
    job = partial(
        totals.total_facts,
        reviews=flag_reviews(archive.reviews),
        lines=to_exported_lines(archive.purchases),
    )
    return _replay(spark, job, _split_feeds_by_year(spark, data_dir, LOG_FEED)).read(
        totals.FACTS_TABLE
    )


def stream_review_log_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to the logs with the same ID that landed within a week of it."""
    store = _replay(
        spark,
        matching.match_streams,
        _split_feeds_by_year(spark, data_dir, REVIEW_FEED, LOG_FEED),
    )
    return store.read(matching.MATCHES_TABLE).drop(BATCH_COLUMN)


def stream_reviews_without_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each review whose log did not land within a week of it."""

    def start_alerts(
        streams: StreamRunner, reviews: DataFrame, logs: DataFrame
    ) -> StreamingQuery:
        return MissingLogAlerts(streams).start(reviews, logs)

    store = _replay(
        spark,
        start_alerts,
        _split_feeds_by_year(spark, data_dir, REVIEW_FEED, LOG_FEED),
    )
    monitor = MissingLogAlerts(StreamRunner(store))
    monitor.close()
    return monitor.alerts.read()


def stream_review_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's reviews with a two-hour gap, including open sessions."""
    store = _replay(
        spark,
        sessions.track_sessions,
        _split_feeds_by_year(spark, data_dir, REVIEW_FEED),
    )
    return sessions.read_all_sessions(StreamRunner(store))


def _split_feeds_by_year(spark: SparkSession, data_dir: str, *feeds: str) -> Arrivals:
    return {
        feed: deliveries(Archive(spark, data_dir).read(feed), [YEAR_END])
        for feed in feeds
    }


def _replay(spark: SparkSession, job: Callable, batches_by_table: Arrivals) -> Store:
    """Write one batch per table at a time, running `job` to completion after each round."""
    store = Store.temporary(spark)
    landing_zone = StreamingArchive(spark, store.folder("inbox"))
    for batches in zip(*batches_by_table.values()):
        write_tasks = [
            partial(batch_df.write.parquet, landing_zone.path(table), "append")
            for table, batch_df in zip(batches_by_table, batches)
        ]
        run_concurrently(spark, *write_tasks)
        job(
            StreamRunner(store), *map(landing_zone.read, batches_by_table)
        ).awaitTermination()
    return store
