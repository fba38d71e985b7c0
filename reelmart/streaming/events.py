"""Stream event history, stored so that each micro-batch reads only the time range it needs.

A watermark drops late rows, which occur whenever the files of one delivery are split across
micro-batches. Instead, each batch is stored once and labeled with its landing time range. Reads
skip batches outside the requested range, while out-of-order rows can still match older batches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.functions.dates import epoch_micros
from reelmart.sources.store import Store

MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class Span:
    """An inclusive range of landing times from `first` to `last`, in epoch microseconds."""

    first: int
    last: int

    def widened(self, micros: int) -> "Span":
        return Span(self.first - micros, self.last + micros)

    def overlaps(self, other: "Span") -> bool:
        return max(self.first, other.first) <= min(self.last, other.last)


UNBOUNDED_SPAN = Span(-(2**62), 2**62)
EMPTY_SPAN = Span(UNBOUNDED_SPAN.last, UNBOUNDED_SPAN.first)


def union_feed_events(**feeds: DataFrame) -> DataFrame:
    """Union feeds into one stream, adding the `feed` name and the landing time as `micros`."""
    combined_df, *other_dfs = (
        df.withColumn("feed", lit(name)) for name, df in feeds.items()
    )
    for other_df in other_dfs:
        combined_df = combined_df.unionByName(other_df, allowMissingColumns=True)
    return combined_df.withColumn("micros", epoch_micros(col("landed_at")))


def get_spans_by_feed(events: DataFrame) -> dict[str, Span]:
    """Return the landing time range of each feed present in the batch."""
    bounds = events.groupBy("feed").agg(F.min("micros"), F.max("micros")).collect()
    return {feed: Span(first, last) for feed, first, last in bounds}


def period(micros: str, length: int) -> Column:
    """Return the time bucket index of column `micros`, for buckets of `length` microseconds."""
    return expr(f"({micros} - pmod({micros}, {length})) DIV {length}")


def join_within(
    reviews: DataFrame, logs: DataFrame, wait: int, how: str = "inner"
) -> DataFrame:
    """Join reviews and logs with the same `id_review` that are at most `wait` microseconds apart.

    The time bucket is part of the join key, so a review is compared only with logs in its own and
    the two adjacent buckets. Adaptive query execution handles skewed IDs.
    """
    bucket = period("log_micros", wait)
    bucketed_logs = logs.withColumnsRenamed(
        {"id_review": "log_id", "micros": "log_micros"}
    ).withColumn("log_period", explode(array(bucket - 1, bucket, bucket + 1)))
    is_match = expr(f"log_id = id_review AND abs(log_micros - micros) <= {wait}")
    return reviews.join(
        bucketed_logs, is_match & (col("log_period") == period("micros", wait)), how
    )


class EventLog:
    """The stored events of one feed, with the columns of `schema` plus `micros`."""

    def __init__(self, store: Store, table_prefix: str, feed: str, schema: StructType):
        table_schema = schemas.struct(schema, micros=schemas.BIGINT)
        self._table = store.batch_table(f"{table_prefix}_{feed}", table_schema)
        self._feed = feed

    def add(self, events: DataFrame, label: str, spans: dict[str, Span]) -> DataFrame:
        """Idempotently append this feed's rows from a batch, and return them."""
        feed_events = events.filter(col("feed") == self._feed).select(
            *self._table.schema.names
        )
        if span := spans.get(self._feed):
            self._table.append(feed_events, f"{label}@{span.first}@{span.last}")
        return feed_events

    def read(self, span: Span, except_batch: str | None = None) -> DataFrame:
        """Read the events that landed within `span`."""
        labels = {
            label
            for label, batch_span in self._spans(except_batch).items()
            if batch_span.overlaps(span)
        }
        return self._table.read(labels).filter(
            col("micros").between(span.first, span.last)
        )

    def latest(self, except_batch: str | None = None) -> int:
        """Return the latest stored landing time."""
        return max(
            (span.last for span in self._spans(except_batch).values()),
            default=EMPTY_SPAN.last,
        )

    def _spans(self, except_batch: str | None) -> dict[str, Span]:
        parsed_labels = (
            (label, *label.rsplit("@", 2)) for label in self._table.labels()
        )
        return {
            label: Span(int(first), int(last))
            for label, batch_label, first, last in parsed_labels
            if batch_label != except_batch
        }
