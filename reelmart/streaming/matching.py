"""Join the review and log streams, regardless of the order in which their files arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmart import schemas
from reelmart.operators.pairing import filter_not_null
from reelmart.plans.cleaning import extract_logs, flag_reviews
from reelmart.session import run_concurrently
from reelmart.sources.scratch import held
from reelmart.streaming import events
from reelmart.streaming.runtime import StreamRunner

MATCHES_TABLE = "review_log_matches"
WAIT_HOURS = 168

_SESSION_SCHEMA = schemas.struct(
    log_date=schemas.DATE,
    device=schemas.STRING,
    os=schemas.STRING,
    location=schemas.STRING,
)
_ID_SCHEMA = schemas.struct(id_review=schemas.STRING)
_REVIEWS_SCHEMA = schemas.struct(
    schemas.STAGED_REVIEWS, review_landed_at=schemas.TIMESTAMP
)
_LOGS_SCHEMA = schemas.struct(
    _ID_SCHEMA, _SESSION_SCHEMA, log_landed_at=schemas.TIMESTAMP
)
MATCHES_SCHEMA = schemas.struct(
    _ID_SCHEMA, schemas.STAGED_REVIEWS, _SESSION_SCHEMA, _REVIEWS_SCHEMA, _LOGS_SCHEMA
)


def match_streams(
    streams: StreamRunner,
    reviews: DataFrame,
    logs: DataFrame,
    wait_hours: int = WAIT_HOURS,
) -> StreamingQuery:
    """Join reviews and logs by ID within `wait_hours` and append the matches to `MATCHES_TABLE`.

    Text and XML are parsed into fields first. A match is written by the micro-batch that receives
    its second row. Each micro-batch reads only events within `wait_hours` of its landing times.
    """
    store = streams.store
    wait_micros = wait_hours * events.MICROS_PER_HOUR
    matches_table = store.batch_table(MATCHES_TABLE, MATCHES_SCHEMA)
    review_history = events.EventLog(store, MATCHES_TABLE, "reviews", _REVIEWS_SCHEMA)
    log_history = events.EventLog(store, MATCHES_TABLE, "logs", _LOGS_SCHEMA)

    def process_batch(batch_df: DataFrame, label: str) -> bool:
        with held(batch_df):
            spans = events.get_spans_by_feed(batch_df)
            append_tasks = [
                partial(event_log.add, batch_df, label, spans)
                for event_log in (review_history, log_history)
            ]
            new_reviews, new_logs = run_concurrently(store.spark, *append_tasks)
            lookup_spans = {
                feed: span.widened(wait_micros) for feed, span in spans.items()
            }
            candidate_logs = log_history.read(
                lookup_spans.get("reviews", events.EMPTY_SPAN)
            )
            previous_reviews = review_history.read(
                lookup_spans.get("logs", events.EMPTY_SPAN), except_batch=label
            )
            matched_df = events.join_within(
                new_reviews, candidate_logs, wait_micros
            ).union(events.join_within(previous_reviews, new_logs, wait_micros))
            return matches_table.append(matched_df, label)

    events_df = events.union_feed_events(
        reviews=flag_reviews(filter_not_null(reviews, "id_review")),
        logs=extract_logs(filter_not_null(logs, "id_review")).select(
            "id_review", "landed_at", *_SESSION_SCHEMA.names
        ),
    )
    timestamped_df = events_df.selectExpr(
        "*", "landed_at AS review_landed_at", "landed_at AS log_landed_at"
    )
    return streams.each_batch(timestamped_df, MATCHES_TABLE, process_batch)
