"""Output storage for a job: a catalog database and its root folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.sources.catalog import create_database, identifier, register_external
from reelmart.sources.folders import Folder, unique_name
from reelmart.sources.scratch import create_scratch_folder
from reelmart.sources.tables import BatchTable, KeyedTable


class Store:
    """The tables of `database`, each stored in its own folder under `root`."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        create_database(spark, database, self.root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch folder. Its files are deleted on exit."""
        return cls(
            spark, f"scratch_{unique_name()}", create_scratch_folder(spark, "store")
        )

    def name(self, table: str) -> str:
        """Return the database-qualified name of `table`."""
        return f"{self.database}.{table}"

    def folder(self, name: str) -> str:
        """Return the path of `name` under the store's root."""
        return f"{self.root}/{name}"

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table or view."""
        name = identifier(self.name(table))
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def batch_table(
        self, table: str, schema: StructType, sorted_by: str | None = None
    ) -> BatchTable:
        """Open or create a table that is written in atomic batches."""
        return BatchTable(
            self.spark, self.name(table), self.folder(table), schema, sorted_by
        )

    def keyed_table(
        self, table: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Open or create a table with one row per key."""
        return KeyedTable(
            self.spark, self.name(table), self.folder(table), schema, keys
        )

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Write `df` as `table` and read it back. A failed write leaves the old table intact."""
        folder = self.folder(f"{table}/data-{unique_name()}")
        df.write.parquet(folder)
        register_external(self.spark, self.name(table), folder, df.schema)
        return self.spark.table(identifier(self.name(table)))

    def publish_split(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Write several tables in one pass over `df`.

        `destination` gives each row's target table, and `columns_by_table` each table's columns.
        """
        folder = self.folder(f"{next(iter(columns_by_table))}/split-{unique_name()}")
        all_columns = dict.fromkeys(
            column for columns in columns_by_table.values() for column in columns
        )
        df.select(*all_columns, destination.alias("table")).write.partitionBy(
            "table"
        ).parquet(folder)
        for table, columns in columns_by_table.items():
            partition_path = f"{folder}/table={table}"
            Folder(self.spark, partition_path).create()
            schema = StructType([df.schema[column] for column in columns])
            register_external(self.spark, self.name(table), partition_path, schema)
