"""Register databases, external tables and views in the session catalog without deleting data."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reelmart.sources.folders import Folder


def identifier(name: str) -> str:
    """Quote an optionally qualified name as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def literal(text: str) -> str:
    """Quote a SQL string literal, escaping `$` to prevent `${name}` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def location(spark: SparkSession, folder: str) -> str:
    """Return the SQL LOCATION clause for a folder."""
    return f"LOCATION {literal(Folder(spark, folder).absolute())}"


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database at `folder` if it does not already exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(name)} {location(spark, folder)}"
    )


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view."""
    spark.sql(f"CREATE OR REPLACE VIEW {identifier(name)} AS {query}")


def register_external(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Register a fully written folder as the external table `name`.

    If the table exists with the same schema and format, its location is updated atomically, so
    readers see either the old files or the new ones. If the schema or format differs, the table
    is dropped and recreated. The old files are never deleted.
    """
    if spark.catalog.tableExists(name):
        schema_matches = (
            spark.table(name).schema.simpleString() == schema.simpleString()
        )
        if schema_matches and _get_external_format(spark, name) == file_format:
            spark.sql(f"ALTER TABLE {identifier(name)} SET {location(spark, folder)}")
            return
        drop_external_table(spark, name)
    path = Folder(spark, folder).absolute()
    spark.catalog.createTable(
        identifier(name), path, file_format, schema, **(options or {})
    )


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Raise for a managed table to avoid deleting its data."""
    if not spark.catalog.tableExists(name):
        return
    if _get_external_format(spark, name) is None:
        raise ValueError(
            f"{name} exists and is not an external table, so it is left alone"
        )
    spark.sql(f"DROP TABLE {identifier(name)}")


def _get_external_format(spark: SparkSession, name: str) -> str | None:
    metadata_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {identifier(name)}").collect()
    metadata = {row.col_name: row.data_type for row in metadata_rows}
    return (
        metadata.get("Provider", "").lower()
        if metadata.get("Type") == "EXTERNAL"
        else None
    )
