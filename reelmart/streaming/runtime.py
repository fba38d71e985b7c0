"""Streaming file sources and a query runner with exactly-once output.

A stream's checkpoint lives in the same store as its output table, and the two must be kept
together. Restarting a job on the same store resumes it from that checkpoint.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_substr,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from reelmart.sources.archive import TABLES, Archive
from reelmart.sources.catalog import identifier
from reelmart.sources.folders import Folder
from reelmart.sources.store import Store

STREAM_DEFAULTS = {
    # State grows with customers and documents, so it is kept on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the metrics would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SKIP_EMPTY_BATCHES_CONF = STREAM_DEFAULTS | {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamingArchive(Archive):
    """An archive that reads each table's directory as a streaming file source.

    Files are processed oldest first, with at most `max_files` per table in each micro-batch.
    """

    max_files: int | None = None

    def landed(self) -> Archive:
        """Return a batch view of the files that have landed so far."""
        return Archive(self.spark, self.folder)

    def read(self, table: str) -> DataFrame:
        return (
            self._reader(self.path(table))
            .schema(TABLES[table])
            .parquet(self.path(table))
        )

    def csv_files(self, feed: str) -> DataFrame:
        """Stream the `.csv` and `.txt` files under `<folder>/<feed>` with the `files` schema.

        A file named `17.csv`, or in a `file_id=17` directory, gets ID 17. For any other file, the
        ID is a hash of its parent directory name and file name.
        """
        feed_dir = f"{self.folder}/{feed}"
        path = col("_metadata.file_path")
        parsed_id = regexp_substr(
            path, lit(r"(?<=/file_id=)-?\d+(?=/[^/]+$)|(?<=/)\d+(?=\.\w+$)")
        )
        file_id = coalesce(
            parsed_id.try_cast("bigint"), xxhash64(substring_index(path, "/", -2))
        )
        reader = self._reader(feed_dir).options(
            pathGlobFilter="*.{csv,txt}", recursiveFileLookup=True
        )
        return reader.text(feed_dir, wholetext=True).select(
            file_id.alias("file_id"),
            lit(feed).alias("feed"),
            col("value").alias("csv_text"),
        )

    def _reader(self, source_dir: str) -> DataStreamReader:
        Folder(self.spark, source_dir).create()
        options = {"maxFilesPerTrigger": self.max_files} if self.max_files else {}
        return self.spark.readStream.options(**options)


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that write to `store`.

    With a trigger `interval` such as "1 minute", queries keep running. Without one, they process
    all available data and stop.
    """

    store: Store
    interval: str | None = None

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint directory for the stream `name`."""
        return self.store.folder(f"checkpoints/{name}")

    def append(self, df: DataFrame, table: str) -> StreamingQuery:
        """Append to a Parquet table through Spark's file sink."""
        path = Folder(self.store.spark, self.store.folder(table)).absolute()
        with self._writer(df, table) as writer:
            return writer.toTable(
                identifier(self.store.name(table)), "parquet", path=path
            )

    def upsert(
        self, aggregated_df: DataFrame, table: str, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert the rows of a streaming aggregation that change in each micro-batch."""
        target_table = self.store.keyed_table(
            table, aggregated_df.schema.toNullable(), keys
        )
        return self.each_batch(aggregated_df, table, target_table.upsert)

    def each_batch(
        self, df: DataFrame, name: str, write_fn: Callable[[DataFrame, str], bool]
    ) -> StreamingQuery:
        """Call `write_fn` with each micro-batch's new or updated rows and a batch label.

        A batch retried after a failure keeps the same label. `write_fn` returns False if it has
        already committed that label.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not write_fn(batch_df, f"micro-batch-{batch_id}"):
                # State is only committed when the batch is evaluated, so force a no-op write.
                batch_df.write.format("noop").mode("append").save()

        # In update mode, no-data batches produce no output, and state eviction can be deferred.
        with self._writer(df, name, _SKIP_EMPTY_BATCHES_CONF) as writer:
            return writer.outputMode("update").foreachBatch(write_batch).start()

    @contextmanager
    def _writer(
        self, df: DataFrame, name: str, defaults: Mapping[str, str] = STREAM_DEFAULTS
    ) -> Iterator[DataStreamWriter]:
        spark = df.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.option("checkpointLocation", self.checkpoint(name))
        # Stateful streams run without adaptive execution and keep their initial partition count.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with _START_LOCK, _temporary_defaults(spark, {**defaults, **shuffle_conf}):
            yield writer.trigger(**trigger)


def small_file_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply defaults that scale a stream's task count with data size rather than file count.

    Otherwise Spark lists each file or directory in a separate task, several times per batch, and
    reads only 32 files per task. File sources read these settings from the session at runtime,
    so the context must stay open for the lifetime of the stream.
    """
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * parallelism
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }
    return _temporary_defaults(spark, defaults)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set any unset config keys. A stream copies the session config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
