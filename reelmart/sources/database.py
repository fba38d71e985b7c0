"""Parallel JDBC reads and writes for tables in an external relational database."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, reflect, xxhash64

from reelmart.sources.folders import unique_name
from reelmart.sources.scratch import materialize

# Fetch and insert rows in batches, and keep timestamps timezone-naive.
_DEFAULT_PROPERTIES = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}
_ROW_COLUMN = "landing_row"
_DRAW_COLUMN = "landing_draw"


@dataclass(frozen=True)
class Database:
    """A database at a JDBC `url`, accessed with at most `connections` concurrent connections.

    `properties` holds Spark JDBC data source options, such as `user` and `password`.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel, split into equal ranges of the timestamp `partition_column`.

        The bounds query and column pruning are both pushed down to the database.
        """
        reader = self.spark.read
        properties = self._properties()
        [column] = self._quoted([partition_column])
        bounds_query = f"(SELECT min({column}) AS earliest, max({column}) AS latest FROM {table}) bounds"
        earliest, latest = reader.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        if earliest == latest or self.connections == 1:
            return reader.jdbc(self.url, table, properties=properties)
        stride = (latest - earliest) / self.connections
        boundaries = [
            f"{{ts '{earliest + stride * i}'}}" for i in range(1, self.connections)
        ]
        predicates = [
            f"{column} IS NULL OR {column} < {boundaries[0]}",
            *[
                f"{column} >= {start} AND {column} < {end}"
                for start, end in pairwise(boundaries)
            ],
            f"{column} >= {boundaries[-1]}",
        ]
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Atomically append `df` to a table, creating the table if needed.

        Tasks commit independently, so they write to a staging table that one statement then copies.
        A task retried after its commit writes duplicates. To deduplicate, each row has a stable ID
        and each write of it a random attempt ID, and only the lowest attempt ID per row is copied.
        """
        numbered_df = materialize(
            df.withColumn(_ROW_COLUMN, monotonically_increasing_id())
        )
        # Spark's built-in random functions return the same values when a task is retried.
        attempt_id = xxhash64(reflect(lit("java.util.UUID"), lit("randomUUID")))
        staged_df = numbered_df.withColumn(_DRAW_COLUMN, attempt_id)
        staging_table = f"{table}_{unique_name()}"
        self._write(staged_df.drop(_ROW_COLUMN, _DRAW_COLUMN).limit(0), table)
        self._write(staged_df.limit(0), staging_table)
        try:
            self._write(staged_df, staging_table)
            self._execute(self._copy_statement(staging_table, table, df.columns))
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _copy_statement(
        self, staging_table: str, table: str, columns: list[str]
    ) -> str:
        row_id, attempt_id, *quoted_columns = self._quoted(
            [_ROW_COLUMN, _DRAW_COLUMN, *columns]
        )
        column_list = ", ".join(quoted_columns)
        return f"""
            INSERT INTO {table} ({column_list})
            SELECT {column_list}
            FROM {staging_table}
            JOIN (
                SELECT {row_id} AS kept_row, min({attempt_id}) AS kept_draw FROM {staging_table} GROUP BY {row_id}
            ) kept ON {row_id} = kept_row AND {attempt_id} = kept_draw
        """

    def _properties(self) -> dict[str, str]:
        return _DEFAULT_PROPERTIES | dict(self.properties)

    def _write(self, df: DataFrame, table: str) -> None:
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, table, "append", self._properties())

    def _connect(self):
        """Open a driver-side connection, since Spark's JDBC source cannot run arbitrary SQL."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _quoted(self, columns: list[str]) -> list[str]:
        with closing(self._connect()) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return [f"{quote}{column}{quote}" for column in columns]

    def _execute(self, statement: str) -> None:
        with closing(self._connect()) as connection:
            connection.createStatement().executeUpdate(statement)
