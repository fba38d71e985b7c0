"""Batch commands for the star schema: individual jobs, full build and refresh."""

import os
import tomllib
from argparse import ArgumentParser, Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from reelmart import schemas
from reelmart.cli.options import add_command
from reelmart.functions.text import KEYWORD
from reelmart.plans import purchases, staging
from reelmart.plans.compaction import TARGET_FILE_BYTES, compact_by_month
from reelmart.plans.erasure import ErasureIncomplete, erase_customers
from reelmart.plans.names import TableNames
from reelmart.plans.stages import RunPolicy
from reelmart.plans.warehouse import STAGES, Warehouse, WarehouseConfig
from reelmart.quality.integrity import check_star_schema
from reelmart.sources.csv_feeds import COMMON_NULL_MARKERS, CsvSettings
from reelmart.sources.database import Database

# Read credentials from the environment because command-line arguments are visible to other users.
CREDENTIAL_ENV_VARS = {
    "user": "REELMART_JDBC_USER",
    "password": "REELMART_JDBC_PASSWORD",
}


def store_reviews(spark: SparkSession, options: Namespace) -> None:
    """Write raw review records from CSV to Parquet unchanged."""
    paths = options.input_file, options.output_path
    staging.store_records(
        spark, *paths, schemas.RAW_REVIEWS, _build_csv_settings(options)
    )


def store_logs(spark: SparkSession, options: Namespace) -> None:
    """Write raw log records from CSV to Parquet unchanged."""
    paths = options.input_file, options.output_path
    staging.store_records(spark, *paths, schemas.RAW_LOGS, _build_csv_settings(options))


def stage_reviews(spark: SparkSession, options: Namespace) -> None:
    """Load reviews from CSV into a staging table, flagging the positive ones."""
    staging.stage_reviews(
        spark, keyword=options.keyword, **_build_staging_kwargs(options)
    )


def stage_logs(spark: SparkSession, options: Namespace) -> None:
    """Load session logs from CSV into a staging table, extracting their XML fields."""
    staging.stage_logs(spark, strict=options.strict, **_build_staging_kwargs(options))


def load_purchases(spark: SparkSession, options: Namespace) -> None:
    """Atomically append purchase lines from a CSV file to the typed table."""
    load_kwargs = {
        "input_file": options.input_file,
        "table": options.typed_table,
        "settings": _build_csv_settings(options),
    }
    if database := _build_database(spark, options):
        if options.load_id:
            raise SystemExit(
                "--load-id is recorded only for a typed table in the catalog"
            )
        purchases.load_into_database(database, **load_kwargs)
    else:
        purchases.load_purchases(
            spark, folder=options.folder, load_id=options.load_id, **load_kwargs
        )


def count_markers(spark: SparkSession, options: Namespace) -> None:
    """Count the purchase lines a load would drop or keep, per column and null marker."""
    counts = purchases.count_markers(
        spark, options.input_file, _build_csv_settings(options)
    )
    for row in sorted(counts.collect()):
        print("{} {!r}: {} dropped, {} loaded".format(*row))


def compact_purchases(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in the typed purchase table by invoice month."""
    table = purchases.open_typed_table(spark, options.typed_table, options.folder)
    compact_by_month(table, options.target_bytes)


def export_purchases(spark: SparkSession, options: Namespace) -> None:
    """Export customer, quantity and price from the typed table to CSV and register the output."""
    database = _build_database(spark, options)
    if options.folder:
        purchases.open_typed_table(spark, options.typed_table, options.folder)
    purchases.export_purchases(
        spark,
        options.typed_table,
        options.output_path,
        table=options.table,
        database=database,
    )


def build(spark: SparkSession, options: Namespace) -> None:
    """Build the star schema from the three raw files, or resume an interrupted build."""
    _build_warehouse(spark, options).build(options.only)


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the warehouse in place and count the added or changed fact rows.

    The old tables stay in use until the new fact table is complete.
    """
    warehouse = _build_warehouse(spark, options)
    warehouse.refresh(options.build_id)
    warehouse.changes().groupBy("change").count().show()


def erase(spark: SparkSession, options: Namespace) -> None:
    """Erase customers and their purchases, reviews and logs, then restate dimensions and facts.

    If superseded directories from earlier runs still contain their rows, list them and fail.
    """
    try:
        erase_customers(
            _build_warehouse(spark, options), spark.read.parquet(options.customers)
        )
    except ErasureIncomplete as exc:
        raise SystemExit(str(exc)) from None


def check(spark: SparkSession, options: Namespace) -> None:
    """Validate the fact table against the dimension and staging tables; fail on any violation."""
    warehouse = _build_warehouse(spark, options)
    warehouse.register()
    checks = check_star_schema(spark, warehouse.names).collect()
    for row in checks:
        print(f"{row.check}: {row.violations} violations")
    if any(row.violations for row in checks):
        raise SystemExit("the warehouse is inconsistent; refresh it")


def add_commands(subparsers) -> None:
    """Register the batch subcommands."""
    for name, handler in {
        "store-reviews": store_reviews,
        "store-logs": store_logs,
    }.items():
        store_parser = add_command(subparsers, name, handler)
        _add_input_options(store_parser)
        _add_output_options(store_parser)

    reviews_parser = add_command(subparsers, "stage-reviews", stage_reviews)
    _add_staging_options(reviews_parser, TableNames.reviews)
    reviews_parser.add_argument(
        "--keyword", default=KEYWORD, help="token that makes a review positive"
    )

    logs_parser = add_command(subparsers, "stage-logs", stage_logs)
    _add_staging_options(logs_parser, TableNames.logs)
    logs_parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable document"
    )

    load_parser = add_command(subparsers, "load-purchases", load_purchases)
    _add_input_options(load_parser)
    _add_typed_table_options(load_parser)
    load_parser.add_argument(
        "--load-id", help="a load whose id was used before adds nothing"
    )

    count_parser = add_command(subparsers, "count-markers", count_markers)
    _add_input_options(count_parser)
    count_parser.set_defaults(null_markers=COMMON_NULL_MARKERS)

    compact_parser = add_command(subparsers, "compact-purchases", compact_purchases)
    _add_typed_table_options(compact_parser, in_database=False)
    compact_parser.add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, help="of a file"
    )

    export_parser = add_command(subparsers, "export-purchases", export_purchases)
    _add_typed_table_options(export_parser)
    _add_output_options(export_parser, TableNames.purchases_export)

    build_parser = add_command(subparsers, "build", build)
    _add_warehouse_options(build_parser)
    build_parser.add_argument(
        "--only", nargs="+", choices=STAGES, default=STAGES, help="stages to run"
    )

    refresh_parser = add_command(subparsers, "refresh", refresh)
    _add_warehouse_options(refresh_parser)
    refresh_parser.add_argument(
        "--build-id", help="give a failed refresh's id again to resume it"
    )

    erase_parser = add_command(subparsers, "erase", erase)
    _add_warehouse_options(erase_parser)
    erase_parser.add_argument(
        "--customers", required=True, help="Parquet table with a customer_id"
    )

    _add_warehouse_options(add_command(subparsers, "check", check))


def _add_input_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input-file",
        "--input_file",
        required=True,
        help="headered CSV file, folder or glob",
    )
    parser.add_argument(
        "--null-markers",
        nargs="*",
        help="fields that mean missing; alone, NA, NULL and the like",
    )
    parser.add_argument(
        "--timestamp-format", help="pattern of the times, unless ISO 8601"
    )
    parser.add_argument(
        "--single-line",
        dest="multiline",
        action="store_false",
        help="no field holds a line break, which saves a pass over a large file",
    )


def _add_output_options(parser: ArgumentParser, table: str | None = None) -> None:
    parser.add_argument(
        "--output-path",
        "--output_path",
        required=True,
        help="folder to write; must not exist",
    )
    if table:
        parser.add_argument(
            "--table", default=table, help="name to register the folder under"
        )


def _add_staging_options(parser: ArgumentParser, table: str) -> None:
    _add_input_options(parser)
    _add_output_options(parser, table)
    parser.add_argument(
        "--file-format",
        choices=("avro", "parquet", "orc"),
        help="default: Avro where available",
    )


def _add_typed_table_options(parser: ArgumentParser, in_database: bool = True) -> None:
    parser.add_argument(
        "--typed-table", required=True, help="name of the typed purchase table"
    )
    location_group = parser.add_mutually_exclusive_group()
    location_group.add_argument(
        "--folder", help="where its files lie, unless in its database's folder"
    )
    if in_database:
        location_group.add_argument(
            "--jdbc-url", help="the outside database that holds it"
        )


def _add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--config", required=True, type=Path, help="TOML file of paths and names"
    )


def _build_csv_settings(options: Namespace) -> CsvSettings:
    markers = (
        ()
        if options.null_markers is None
        else options.null_markers or COMMON_NULL_MARKERS
    )
    return CsvSettings(markers, options.timestamp_format, options.multiline)


def _build_staging_kwargs(options: Namespace) -> dict:
    names = ("input_file", "output_path", "table", "file_format")
    return {name: getattr(options, name) for name in names} | {
        "settings": _build_csv_settings(options)
    }


def _build_database(spark: SparkSession, options: Namespace) -> Database | None:
    env_values = {
        key: os.getenv(env_var) for key, env_var in CREDENTIAL_ENV_VARS.items()
    }
    credentials = {key: value for key, value in env_values.items() if value}
    return Database(spark, options.jdbc_url, credentials) if options.jdbc_url else None


def _build_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    settings = tomllib.loads(options.config.read_text(encoding="utf-8"))
    names = settings.pop("names", {})
    policy = settings.pop("policy", {})
    for feed in ("reviews_csv", "logs_csv", "purchases_csv"):
        settings[feed] = CsvSettings(**settings.get(feed, {}))
    config = WarehouseConfig(names=TableNames(**names), **settings)
    return Warehouse(spark, config, RunPolicy(**policy))
