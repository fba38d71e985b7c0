"""Streaming ingestion of reviews, logs and purchase files into staging tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from reelmart import schemas
from reelmart.functions.text import fingerprint
from reelmart.ingest import records
from reelmart.operators.partitions import spread
from reelmart.plans.cleaning import extract_logs, flag_reviews, cast_purchases
from reelmart.session import run_concurrently
from reelmart.sources.archive import PURCHASE_FEED
from reelmart.sources.scratch import held
from reelmart.streaming.runtime import StreamRunner

REVIEWS_TABLE = "streamed_reviews"
LOGS_TABLE = "streamed_logs"
PURCHASES_TABLE = "streamed_purchases"
PURCHASE_QUARANTINE_TABLE = "streamed_purchases_quarantine"


def stage_review_stream(streams: StreamRunner, reviews: DataFrame) -> StreamingQuery:
    """Flag each incoming review and append it to `REVIEWS_TABLE`."""
    return streams.append(flag_reviews(reviews), REVIEWS_TABLE)


def stage_log_stream(streams: StreamRunner, logs: DataFrame) -> StreamingQuery:
    """Append logs to `LOGS_TABLE`, deduplicated by ID and document with no lateness limit.

    `dropDuplicates` would shuffle every copy of a document to one task, whereas an aggregation
    combines them map-side. A document is new if it has only appeared in the current batch.
    """
    table = streams.store.batch_table(LOGS_TABLE, schemas.STAGED_LOGS)
    fingerprinted_logs = logs.withColumns(
        {"document": fingerprint(col("log")), "batch_time": current_timestamp()}
    )
    deduplicated_logs = (
        extract_logs(fingerprinted_logs)
        .groupBy("document", *schemas.STAGED_LOGS.names)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    return streams.each_batch(
        deduplicated_logs.filter("is_new"), LOGS_TABLE, table.append
    )


def load_purchase_stream(streams: StreamRunner, files: DataFrame) -> StreamingQuery:
    """Load incoming purchase files into `PURCHASES_TABLE` and quarantine invalid records."""
    schema = schemas.struct(schemas.FILE_ID, schemas.TYPED_PURCHASES)
    purchases_table = streams.store.batch_table(PURCHASES_TABLE, schema)
    quarantine_table = streams.store.batch_table(
        PURCHASE_QUARANTINE_TABLE, records.QUARANTINE_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> bool:
        raw_df = spread(records.split_records(batch_df, PURCHASE_FEED))
        with held(records.validate_records(raw_df, PURCHASE_FEED)) as validated_df:
            write_tasks = (
                partial(
                    purchases_table.append,
                    cast_purchases(records.get_valid_records(validated_df)),
                    batch_label,
                ),
                partial(
                    quarantine_table.append, records.rejected(validated_df), batch_label
                ),
            )
            return any(run_concurrently(streams.store.spark, *write_tasks))

    return streams.each_batch(files, PURCHASES_TABLE, write_batch)
