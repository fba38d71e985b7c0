"""Command for starting or resuming a streaming job."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmart.cli.options import (
    add_command,
    add_job_choice,
    add_store_options,
    open_store,
)
from reelmart.plans.cleaning import to_exported_lines, flag_reviews
from reelmart.sources.archive import PURCHASE_FEED
from reelmart.streaming import matching, sessions, staging, totals
from reelmart.streaming.alerts import MissingLogAlerts
from reelmart.streaming.runtime import (
    StreamingArchive,
    StreamRunner,
    small_file_defaults,
)


def _reviews(streams: StreamRunner, inbox: StreamingArchive) -> StreamingQuery:
    """Flag and stage reviews."""
    return staging.stage_review_stream(streams, inbox.reviews)


def _logs(streams: StreamRunner, inbox: StreamingArchive) -> StreamingQuery:
    """Deduplicate and stage logs."""
    return staging.stage_log_stream(streams, inbox.logs)


def _start_purchase_files(
    streams: StreamRunner, inbox: StreamingArchive
) -> StreamingQuery:
    """Load CSV files from the inbox's user_purchase directory into the typed table."""
    return staging.load_purchase_stream(streams, inbox.csv_files(PURCHASE_FEED))


def _start_daily_counts(
    streams: StreamRunner, inbox: StreamingArchive
) -> StreamingQuery:
    """Count sessions per day and platform."""
    return totals.count_daily_logs(streams, inbox.logs)


def _start_customer_spend(
    streams: StreamRunner, inbox: StreamingArchive
) -> StreamingQuery:
    """Maintain running purchase totals per customer."""
    return totals.total_customer_spend(streams, inbox.purchases)


def _start_revenue(streams: StreamRunner, inbox: StreamingArchive) -> StreamingQuery:
    """Maintain seven-day revenue per country and quarantine lines that arrive too late."""
    return totals.total_revenue(streams, inbox.purchases)


def _start_facts(streams: StreamRunner, inbox: StreamingArchive) -> StreamingQuery:
    """Update facts from logs, using a snapshot of reviews and purchases taken on first start."""
    archive = inbox.landed()
    purchase_lines = to_exported_lines(archive.purchases)
    return totals.total_facts(
        streams, inbox.logs, flag_reviews(archive.reviews), purchase_lines
    )


def _start_review_log_matches(
    streams: StreamRunner, inbox: StreamingArchive
) -> StreamingQuery:
    """Join each review to the logs that arrive within a week of it."""
    return matching.match_streams(streams, inbox.reviews, inbox.logs)


def _start_missing_log_alerts(
    streams: StreamRunner, inbox: StreamingArchive
) -> StreamingQuery:
    """Emit an alert for each review with no matching log within a week."""
    return MissingLogAlerts(streams).start(inbox.reviews, inbox.logs)


def _sessions(streams: StreamRunner, inbox: StreamingArchive) -> StreamingQuery:
    """Group each account's reviews into sessions."""
    return sessions.track_sessions(streams, inbox.reviews)


JOBS = {
    "reviews": _reviews,
    "logs": _logs,
    "purchase-files": _start_purchase_files,
    "daily-counts": _start_daily_counts,
    "customer-spend": _start_customer_spend,
    "revenue": _start_revenue,
    "facts": _start_facts,
    "matches": _start_review_log_matches,
    "missing-logs": _start_missing_log_alerts,
    "sessions": _sessions,
}


def stream(spark: SparkSession, options: Namespace) -> None:
    """Process feed files as they arrive. Restart a job with the same root to resume it."""
    streams = StreamRunner(open_store(spark, options), options.interval)
    inbox = StreamingArchive(spark, options.inbox, options.max_files)
    with small_file_defaults(spark):
        JOBS[options.job](streams, inbox).awaitTermination()


def add_commands(subparsers) -> None:
    """Register the `stream` subcommand."""
    parser = add_command(subparsers, "stream", stream)
    add_job_choice(parser, JOBS)
    parser.add_argument(
        "--inbox", required=True, help="archive folder in which files arrive"
    )
    parser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    parser.add_argument("--max-files", type=int, help="files per feed and micro-batch")
    add_store_options(parser)
