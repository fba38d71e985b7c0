"""Exactly-once file loading, with a ledger of record counts by outcome for each file."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from reelmart import schemas
from reelmart.functions.money import is_valid_customer_id
from reelmart.ingest import records
from reelmart.operators.partitions import spread
from reelmart.plans.cleaning import cast_purchases
from reelmart.session import run_concurrently
from reelmart.sources.archive import PURCHASE_FEED
from reelmart.sources.store import Store

NO_CUSTOMER = "no_customer"
LOADED = "loaded"
OUTCOMES = (records.WRONG_FIELD_COUNT, records.UNREADABLE_VALUES, NO_CUSTOMER, LOADED)

CLAIMS_SCHEMA = schemas.struct(schemas.FILE_ID, feed=schemas.STRING)
LEDGER_SCHEMA = schemas.struct(
    CLAIMS_SCHEMA, **dict.fromkeys(("records", *OUTCOMES), schemas.BIGINT)
)
STORED_SCHEMAS = records.FEED_SCHEMAS | {PURCHASE_FEED: schemas.TYPED_PURCHASES}


class FileLoader:
    """Maintains one table per feed, plus `file_quarantine` and `file_ledger`, in a store.

    A run first claims its files under a batch label, then appends to every table under that label,
    committing the ledger last. An interrupted run is resumed by the next one, whose input must
    include the claimed files. Tables that have already committed the label are skipped.
    """

    def __init__(self, store: Store):
        self.tables = {
            feed: store.batch_table(feed, schemas.struct(schemas.FILE_ID, schema))
            for feed, schema in STORED_SCHEMAS.items()
        }
        self.quarantine = store.batch_table(
            "file_quarantine", records.QUARANTINE_SCHEMA
        )
        self.ledger = store.batch_table("file_ledger", LEDGER_SCHEMA)
        self._claims = store.batch_table("file_claims", CLAIMS_SCHEMA)

    def load(self, files: DataFrame) -> DataFrame:
        """Load any of `files` that have not been loaded yet and return the full ledger."""
        input_files = files.select(*CLAIMS_SCHEMA.names)
        for label in self._open_claims():
            if (
                not self._claims.read([label])
                .join(input_files, "file_id", "left_anti")
                .isEmpty()
            ):
                raise ValueError(
                    "files of an interrupted load are missing from the input"
                )
        unclaimed = input_files.join(self._claims.read(), "file_id", "left_anti")
        if not unclaimed.isEmpty():
            self._claims.append(unclaimed)
        for label in self._open_claims():
            self._append_records(files, label)
            self.ledger.append(self._count_stored(label), label)
        return self.ledger.read()

    def _open_claims(self) -> list[str]:
        committed_labels = set(self.ledger.labels())
        return [
            label for label in self._claims.labels() if label not in committed_labels
        ]

    def _append_records(self, files: DataFrame, label: str) -> None:
        claimed = spread(files).join(self._claims.read([label]), "file_id", "left_semi")
        validated = {
            feed: records.validate_records(records.split_records(claimed, feed), feed)
            for feed in self.tables
        }
        no_customer_reason = when(
            is_valid_customer_id(col("customer_id")), None
        ).otherwise(NO_CUSTOMER)
        validated[PURCHASE_FEED] = validated[PURCHASE_FEED].withColumn(
            "reason", coalesce("reason", no_customer_reason)
        )
        accepted = {
            feed: records.get_valid_records(df) for feed, df in validated.items()
        }
        accepted[PURCHASE_FEED] = cast_purchases(accepted[PURCHASE_FEED])
        quarantined = reduce(DataFrame.union, map(records.rejected, validated.values()))
        run_concurrently(
            files.sparkSession,
            partial(self.quarantine.append, quarantined, label),
            *[
                partial(self.tables[feed].append, df, label)
                for feed, df in accepted.items()
            ],
        )

    def _count_stored(self, label: str) -> DataFrame:
        """Build a batch's ledger rows from its stored records. Unknown feeds get null counts."""
        stored = [table.read([label]) for table in self.tables.values()]
        outcomes = reduce(
            DataFrame.union,
            [df.select("file_id", lit(LOADED)) for df in stored],
            self.quarantine.read([label]).select("file_id", "reason"),
        )
        counts = outcomes.groupBy("file_id").agg(
            count("*").alias("records"),
            *[
                expr(f"count_if(reason = '{outcome}') AS {outcome}")
                for outcome in OUTCOMES
            ],
        )
        default_count = when(col("feed").isin(*self.tables), 0)
        filled = {
            column: coalesce(column, default_count) for column in ("records", *OUTCOMES)
        }
        return (
            self._claims.read([label])
            .join(counts, "file_id", "left")
            .withColumns(filled)
        )
