"""Jobs that load raw purchase files into the typed table and export it for the warehouse.

The typed table can be stored in the Spark catalog or in an external database.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    lit,
    map_filter,
    nvl,
)

from reelmart import schemas
from reelmart.functions.money import is_valid_customer_id
from reelmart.plans.cleaning import format_purchases_for_export, cast_purchases
from reelmart.plans.names import TableNames
from reelmart.sources.catalog import identifier, register_external
from reelmart.sources.csv_feeds import (
    CsvSettings,
    convert_fields,
    read_feed,
    read_fields,
)
from reelmart.sources.database import Database
from reelmart.sources.tables import BatchTable


def open_typed_table(
    spark: SparkSession, table: str, folder: str | None = None
) -> BatchTable:
    """Open or create the typed purchase table, by default under its database's location."""
    if folder is None:
        database, _, name = table.rpartition(".")
        db_uri = spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri
        folder = f"{unquote(db_uri)}/{name}"
    return BatchTable(spark, table, folder, schemas.TYPED_PURCHASES)


def load_purchases(
    spark: SparkSession,
    input_file: str,
    table: str,
    *,
    folder: str | None = None,
    load_id: str | None = None,
    settings: CsvSettings = CsvSettings(),
) -> DataFrame:
    """Append CSV purchase lines that have a valid customer, and return the full typed table.

    The load is atomic and fails on any malformed record. Loading a file twice duplicates its
    rows unless both loads use the same `load_id`.
    """
    typed_table = open_typed_table(spark, table, folder)
    typed_table.append(read_lines(spark, input_file, settings), load_id)
    return typed_table.read()


def count_markers(
    spark: SparkSession, input_file: str, settings: CsvSettings
) -> DataFrame:
    """Count the lines a load would drop or keep, per `column_name` and null `marker`.

    `dropped_lines` counts lines without a valid customer id; `loaded_lines` counts the rest.
    """
    schema = schemas.RAW_PURCHASES
    raw_values = create_map(
        *[x for name in schema.names for x in (lit(name), nvl(name, lit("")))]
    )
    markers = map_filter(
        raw_values, lambda _, value: value.isin(*settings.null_markers)
    )
    fields = read_fields(spark, input_file, schema, settings).withColumn(
        "markers", markers
    )
    is_loaded = is_valid_customer_id(col("customer_id")).eqNullSafe(True)
    return (
        convert_fields(fields, schema, settings)
        .select("customer_id", explode("markers").alias("column_name", "marker"))
        .groupBy("column_name", "marker")
        .agg(
            count_if(~is_loaded).alias("dropped_lines"),
            count_if(is_loaded).alias("loaded_lines"),
        )
    )


def load_into_database(
    database: Database,
    input_file: str,
    table: str,
    *,
    settings: CsvSettings = CsvSettings(),
) -> None:
    """Like `load_purchases`, but append to a typed table in an external database."""
    database.append(read_lines(database.spark, input_file, settings), table)


def export_purchases(
    spark: SparkSession,
    typed_table: str,
    output_path: str,
    *,
    table: str = TableNames.purchases_export,
    database: Database | None = None,
) -> DataFrame:
    """Export customer, quantity and price to CSV with a header, and return the external table.

    `typed_table` is read from `database` if one is given. Fails if `output_path` exists.
    """
    if database is None:
        purchases = spark.table(identifier(typed_table))
    else:
        # Some databases return a 32-bit price as a double.
        purchases = database.read(typed_table, "invoice_date").to(
            schemas.TYPED_PURCHASES
        )
    writer = format_purchases_for_export(purchases).write.mode("errorifexists")
    writer.csv(output_path, header=True, compression="none")
    register_export(spark, table, output_path)
    return spark.table(identifier(table))


def register_export(spark: SparkSession, table: str, folder: str) -> None:
    """Register a folder of exported purchase lines as the external table `table`."""
    register_external(
        spark, table, folder, schemas.EXPORTED_PURCHASES, "csv", {"header": "true"}
    )


def read_lines(spark: SparkSession, path: str, settings: CsvSettings) -> DataFrame:
    """Read purchase lines from a CSV file and conform them to the typed table."""
    return cast_purchases(read_feed(spark, path, schemas.RAW_PURCHASES, settings))
