"""Incremental merge of new and late-arriving logs into a staged table partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from reelmart import schemas
from reelmart.functions.dates import month_start
from reelmart.operators.joins import null_safe_join_condition
from reelmart.plans.cleaning import extract_logs
from reelmart.sources.catalog import identifier, location
from reelmart.sources.folders import Folder
from reelmart.sources.scratch import materialize
from reelmart.sources.store import Store

MONTHLY_LOGS_SCHEMA = schemas.struct(schemas.STAGED_LOGS, log_month=schemas.DATE)


class MonthlyLogs:
    """Deduplicated staged logs, partitioned by month. Rows without a date use the null partition.

    A merge only appends files, and only to partitions with new rows. It deduplicates against the
    stored rows, so it is idempotent and safe to retry after a failure.
    """

    def __init__(self, store: Store, name: str = "logs_by_month"):
        self._store, self._name = store, name
        spark = store.spark
        table = identifier(store.name(name))
        if not spark.catalog.tableExists(table):
            Folder(spark, store.folder(name)).create()
            spark.sql(
                f"CREATE TABLE {table} ({MONTHLY_LOGS_SCHEMA.toDDL()}) USING parquet "
                f"PARTITIONED BY (log_month) {location(spark, store.folder(name))}"
            )
            spark.catalog.recoverPartitions(table)

    def read(self) -> DataFrame:
        """Read all partitions of the table."""
        return self._store.read(self._name)

    def month_sizes(self) -> DataFrame:
        """Return a materialized snapshot of the row count (`rows`) for each month."""
        return materialize(
            self.read().groupBy("log_month").agg(count("*").alias("rows"))
        )

    def merge(self, raw_logs: DataFrame) -> None:
        """Stage the raw logs and insert the rows not already stored, regardless of their date."""
        staged = extract_logs(raw_logs).withColumn("log_month", month_start("log_date"))
        new_rows = staged.select(*MONTHLY_LOGS_SCHEMA.names).distinct()
        if not self.read().isEmpty():
            new_rows = materialize(new_rows)
            stored = self._stored_in_months_of(new_rows)
            new_rows = new_rows.join(
                stored,
                null_safe_join_condition(new_rows, stored, MONTHLY_LOGS_SCHEMA.names),
                "left_anti",
            )
        # Rebalancing writes one file for a small month and still splits a large one across tasks.
        rebalanced = new_rows.hint("rebalance", "log_month")
        rebalanced.write.insertInto(
            identifier(self._store.name(self._name)), overwrite=False
        )

    def _stored_in_months_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions for the months in `df`, which are few enough to collect."""
        months = [row.log_month for row in df.select("log_month").distinct().collect()]
        month_col = col("log_month")
        null_month_filter = month_col.isNull() if None in months else lit(False)
        return self.read().filter(
            month_col.isin([m for m in months if m]) | null_month_filter
        )


def compare_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `month_sizes` snapshots, returning rows before, added and after per month."""
    combined = before.selectExpr("log_month", "rows AS old", "0L AS new").union(
        after.selectExpr("log_month", "0L", "rows")
    )
    return combined.groupBy("log_month").agg(
        expr("sum(old) AS rows_before"),
        expr("sum(new - old) AS rows_added"),
        expr("sum(new) AS rows_after"),
    )
