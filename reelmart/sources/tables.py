"""Parquet tables with atomic, idempotent writes.

Each write goes to its own folder, is committed to a journal and is then registered as a partition
of a regular catalog table. Every write has a label and is skipped if that label is already in the
journal, which makes deliveries and micro-batches safe to retry.
"""

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.operators.joins import null_safe_join_condition
from reelmart.operators.lookup import near_keys
from reelmart.sources.catalog import (
    create_view,
    identifier,
    location,
    drop_external_table,
)
from reelmart.sources.folders import Folder, unique_name
from reelmart.sources.journal import JournalEntry, Journal
from reelmart.sources.scratch import held

BATCH_COLUMN = "batch"
# Lookups read whole Parquet pages, so keep pages small for sorted tables.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


class BatchTable:
    """An external table with the given `schema`, partitioned by batch number.

    Opening it creates the table if needed and syncs the catalog with the journal, so it recovers
    from both a crash between the two updates and the loss of an in-memory catalog. Setting
    `sorted_by` sorts each file by that column, which lets `near_keys` skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.schema = schema
        self._sorted_by = sorted_by
        self._journal = Journal(spark, folder)
        self._registered: set[int] = set()
        if spark.catalog.tableExists(name):
            partitions = spark.sql(f"SHOW PARTITIONS {identifier(name)}").collect()
            self._registered = {int(row.partition.split("=")[1]) for row in partitions}
            if max(self._registered, default=0) > len(self._journal.entries()):
                raise ValueError(
                    f"{name} holds batches that were not written to {folder}"
                )
        else:
            self._create(name)
        self._update_catalog()

    def labels(self) -> list[str]:
        """Return the labels of all batches ever committed, oldest first."""
        return [entry.label for entry in self._journal.entries()]

    def has(self, label: str) -> bool:
        """Return whether a batch with this label was ever committed."""
        return self._journal.find(label) is not None

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the batches with the given `labels`.

        The result excludes later appends and stays valid until the table is overwritten.
        """
        batch_numbers = [
            e.number for e in self._live() if labels is None or e.label in labels
        ]
        df = self.spark.table(identifier(self.name))
        if labels is None and batch_numbers:
            return df.filter(
                f"{BATCH_COLUMN} BETWEEN {batch_numbers[0]} AND {batch_numbers[-1]}"
            ).drop(BATCH_COLUMN)
        return df.filter(df[BATCH_COLUMN].isin(batch_numbers)).drop(BATCH_COLUMN)

    def snapshot(self) -> DataFrame:
        """Read current rows with batch numbers directly from files, so the result stays valid."""
        reader = self.spark.read.schema(self.schema)
        batches = [
            reader.parquet(entry.folder).selectExpr(
                "*", f"{entry.number} AS {BATCH_COLUMN}"
            )
            for entry in self._live()
        ]
        if not batches:
            return self.spark.table(identifier(self.name)).limit(0)
        return reduce(DataFrame.union, batches)

    def append(self, rows: DataFrame, label: str | None = None) -> bool:
        """Append `rows`. Skips the write and returns False if `label` is already committed."""
        return self._write(rows, label or unique_name(), replaces=False)

    def replace(self, rows: DataFrame, label: str | None = None) -> bool:
        """Overwrite the table with `rows`. Returns False if `label` is already committed."""
        return self._write(rows, label or unique_name(), replaces=True)

    def live_batches(self) -> int:
        """Return the number of live (not superseded) batches."""
        return len(self._live())

    def folders(self) -> list[str]:
        """Return the folders of the live batches."""
        return [entry.folder for entry in self._live()]

    def superseded_folders(self) -> list[str]:
        """Return the folders the table no longer reads, for a retention policy to expire."""
        live_folders = set(self.folders())
        return [
            entry.folder
            for entry in self._journal.entries()
            if entry.folder not in live_folders
        ]

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given table folders with a direct file scan."""
        return self.spark.read.schema(self.schema).parquet(*folders)

    def write_parts(self, rows: DataFrame, part: Column) -> list[str]:
        """Write `rows` partitioned by `part`. The returned folders are uncommitted until `restate`."""
        folder = self._journal.fresh_folder()
        cast_columns = [rows[field.name].cast(field.dataType) for field in self.schema]
        rows.select(*cast_columns, part.alias("part")).write.partitionBy(
            "part"
        ).parquet(folder)
        names = Folder(self.spark, folder).names()
        return [f"{folder}/{name}" for name in names if name.startswith("part=")]

    def restate(self, folders: Sequence[str]) -> None:
        """Replace the table's contents with the given folders. At least one is required.

        The catalog cannot add and drop partitions atomically, so a staging table is swapped in by
        renaming. Readers may briefly find the table missing, but never see both old and new rows.
        """
        self._journal.restate(f"restated-{unique_name()}", folders)
        staging_table = f"{self.name}_{unique_name()}"
        live_entries = self._live()
        self._create(staging_table)
        self._add_partitions(staging_table, live_entries)
        drop_external_table(self.spark, self.name)
        self.spark.sql(
            f"ALTER TABLE {identifier(staging_table)} RENAME TO {identifier(self.name)}"
        )
        self._registered = {entry.number for entry in live_entries}

    def _write(self, rows: DataFrame, label: str, replaces: bool) -> bool:
        if is_new := not self.has(label):
            folder = self._journal.fresh_folder()
            rows = rows.select(*self.schema.names).to(self.schema)
            if self._sorted_by:
                rows = rows.sortWithinPartitions(self._sorted_by)
            rows.write.options(
                **(_SMALL_PAGE_OPTIONS if self._sorted_by else {})
            ).parquet(folder)
            self._journal.record(label, folder, replaces)
        self._update_catalog()
        return is_new

    def _live(self) -> list[JournalEntry]:
        entries = self._journal.entries()
        start = max((i for i, entry in enumerate(entries) if entry.replaces), default=0)
        return entries[start:]

    def _create(self, name: str) -> None:
        Folder(self.spark, self.folder).create()
        self.spark.sql(
            f"CREATE TABLE {identifier(name)} ({self.schema.toDDL()}, {BATCH_COLUMN} INT) USING parquet "
            f"PARTITIONED BY ({BATCH_COLUMN}) {location(self.spark, self.folder)}"
        )

    def _add_partitions(self, name: str, entries: Sequence[JournalEntry]) -> None:
        clauses = [
            f"PARTITION ({BATCH_COLUMN} = {entry.number}) {location(self.spark, entry.folder)}"
            for entry in entries
        ]
        self.spark.sql(
            f"ALTER TABLE {identifier(name)} ADD IF NOT EXISTS {' '.join(clauses)}"
        )

    def _update_catalog(self) -> None:
        live_entries = self._live()
        batch_numbers = {entry.number for entry in live_entries}
        if new_entries := [
            entry for entry in live_entries if entry.number not in self._registered
        ]:
            self._add_partitions(self.name, new_entries)
        if superseded := sorted(self._registered - batch_numbers):
            clauses = ", ".join(
                f"PARTITION ({BATCH_COLUMN} = {number})" for number in superseded
            )
            self.spark.sql(
                f"ALTER TABLE {identifier(self.name)} DROP IF EXISTS {clauses}"
            )
        self._registered = batch_numbers


class KeyedTable:
    """A merge-on-read table with one row per key. Key comparison is null-safe.

    An upsert appends only the changed rows to `<name>_versions`; the view `name` exposes the
    latest version of each key. Batches are compacted into one when they exceed `max_batches`.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        max_batches: int = 32,
    ):
        self.name = name
        self.keys = list(keys)
        self._max_batches = max_batches
        self.versions = BatchTable(
            spark, f"{name}_versions", folder, schema, sorted_by=keys[0]
        )
        key_list = ", ".join(map(identifier, keys))
        self._age = f"row_number() OVER (PARTITION BY {key_list} ORDER BY {BATCH_COLUMN} DESC) AS _age"
        create_view(
            spark,
            name,
            f"SELECT {', '.join(map(identifier, schema.names))} "
            f"FROM (SELECT *, {self._age} FROM {identifier(self.versions.name)}) WHERE _age = 1",
        )

    def labels(self) -> list[str]:
        return self.versions.labels()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later upserts."""
        versions = self.versions.snapshot()
        return (
            self.newest(versions)
            if self.versions.live_batches() > 1
            else versions.drop(BATCH_COLUMN)
        )

    def upsert(self, rows: DataFrame, label: str) -> bool:
        """Upsert `rows` (one per key). Returns False if `label` is already committed."""
        is_new = self.versions.append(rows, label)
        if self.versions.live_batches() > self._max_batches:
            self.versions.replace(self.read(), f"compacted-{unique_name()}")
        return is_new

    def merge(
        self, rows: DataFrame, label: str, combine: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Merge `rows` (one per key) with the matching stored rows using `combine`, then upsert.

        Only the Parquet pages near those keys are read, and only those keys' versions are sorted.
        """
        if self.versions.has(label) or not self.versions.live_batches():
            return self.upsert(rows, label)
        with held(rows):
            stored_df = near_keys(self.versions.snapshot(), rows, self.keys[0])
            matched_df = stored_df.join(
                rows, null_safe_join_condition(stored_df, rows, self.keys), "left_semi"
            )
            return self.upsert(
                combine(self.newest(matched_df).unionByName(rows)), label
            )

    def newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest row for each key in a subset of `self.versions.snapshot()`."""
        return (
            versions.selectExpr("*", self._age)
            .filter("_age = 1")
            .drop(BATCH_COLUMN, "_age")
        )
