"""Alerts for reviews with no matching session log within the wait window.

A stream-stream outer join would compute every match only to discard it, and would delay alerts
while either feed is idle. Instead, each micro-batch stores only its own rows and evaluates the
reviews whose wait window has just expired, based on the latest log landing time.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from reelmart import schemas
from reelmart.operators.pairing import filter_not_null
from reelmart.session import run_concurrently
from reelmart.sources.scratch import held
from reelmart.streaming import events
from reelmart.streaming.events import UNBOUNDED_SPAN, EMPTY_SPAN, Span
from reelmart.streaming.matching import WAIT_HOURS
from reelmart.streaming.runtime import StreamRunner

ALERTS_TABLE = "reviews_without_log"
WITHDRAWN_TABLE = "reviews_without_log_withdrawn"
_ID_SCHEMA = schemas.struct(id_review=schemas.STRING)
ALERTS_SCHEMA = schemas.struct(
    _ID_SCHEMA, cid=schemas.STRING, landed_at=schemas.TIMESTAMP
)
_CLOSED = "closed"


class MissingLogAlerts:
    """Appends a review to `ALERTS_TABLE` if no log with its ID lands within `wait_hours` of it.

    A review's wait window expires once any log lands after the window's end. If a late-arriving
    log invalidates an alert, that alert is appended to `WITHDRAWN_TABLE`.
    """

    def __init__(self, streams: StreamRunner, wait_hours: int = WAIT_HOURS):
        self.alerts = streams.store.batch_table(ALERTS_TABLE, ALERTS_SCHEMA)
        self.withdrawn = streams.store.batch_table(WITHDRAWN_TABLE, ALERTS_SCHEMA)
        self._reviews = events.EventLog(
            streams.store, ALERTS_TABLE, "reviews", ALERTS_SCHEMA
        )
        self._logs = events.EventLog(streams.store, ALERTS_TABLE, "logs", _ID_SCHEMA)
        self._streams = streams
        self._wait = wait_hours * events.MICROS_PER_HOUR

    def start(self, reviews: DataFrame, logs: DataFrame) -> StreamingQuery:
        """Start or resume the alert query on the review and log streams."""
        if self.alerts.has(_CLOSED):
            raise RuntimeError("these alerts were closed, so their stream cannot go on")
        events_df = events.union_feed_events(
            reviews=reviews.select(*ALERTS_SCHEMA.names),
            logs=logs.select("id_review", "landed_at"),
        )
        return self._streams.each_batch(
            filter_not_null(events_df, "id_review"), ALERTS_TABLE, self._advance
        )

    def close(self) -> None:
        """Flush pending alerts. Call only once the query has stopped and no more input will arrive."""
        pending_span = Span(self._logs.latest() - self._wait, UNBOUNDED_SPAN.last)
        logs = self._logs.read(pending_span.widened(self._wait))
        self.alerts.append(
            self._match(self._reviews.read(pending_span), logs, "left_anti"), _CLOSED
        )

    def _advance(self, batch_df: DataFrame, label: str) -> bool:
        with held(batch_df):
            spans = events.get_spans_by_feed(batch_df)
            append_tasks = [
                partial(event_log.add, batch_df, label, spans)
                for event_log in (self._reviews, self._logs)
            ]
            new_reviews, new_logs = run_concurrently(
                self._streams.store.spark, *append_tasks
            )
            expired_span = Span(
                self._logs.latest(label) - self._wait,
                self._logs.latest() - self._wait - 1,
            )

            lookup_span = spans.get("logs", EMPTY_SPAN).widened(self._wait)
            if lookup_span.first < expired_span.first:
                self._withdraw(
                    Span(
                        lookup_span.first, min(lookup_span.last, expired_span.first - 1)
                    ),
                    new_logs,
                    label,
                )

            expired_reviews = self._reviews.read(expired_span, label).union(
                new_reviews.filter(f"micros <= {expired_span.last}")
            )
            earliest = min(expired_span.first, spans.get("reviews", EMPTY_SPAN).first)
            logs = self._logs.read(
                Span(earliest, expired_span.last).widened(self._wait)
            )
            return self.alerts.append(
                self._match(expired_reviews, logs, "left_anti"), label
            )

    def _withdraw(self, evaluated_span: Span, late_logs: DataFrame, label: str) -> None:
        previous_logs = self._logs.read(evaluated_span.widened(self._wait), label)
        alerted_reviews = self._match(
            self._reviews.read(evaluated_span, label), previous_logs, "left_anti"
        )
        self.withdrawn.append(
            self._match(alerted_reviews, late_logs, "left_semi"), label
        )

    def _match(self, reviews: DataFrame, logs: DataFrame, how: str) -> DataFrame:
        """Join reviews to logs within the wait window.

        Only the first and last log per ID and time bucket affect the result, so each review is
        compared with at most six logs.
        """
        boundary_logs = (
            logs.groupBy("id_review", events.period("micros", self._wait))
            .agg(expr("array_distinct(array(min(micros), max(micros))) AS ends"))
            .selectExpr("id_review", "explode(ends) AS micros")
        )
        return events.join_within(reviews, boundary_logs, self._wait, how)
