"""Entry points that run each warehouse job on a full archive in its own temporary store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart import schemas
from reelmart.operators.partitions import spread
from reelmart.plans import dimensions
from reelmart.plans.cleaning import (
    to_exported_lines,
    extract_logs,
    flag_reviews,
    cast_purchases,
)
from reelmart.plans.facts import build_facts
from reelmart.plans.names import TableNames
from reelmart.plans.purchases import export_purchases, load_purchases, open_typed_table
from reelmart.plans.replayed import create_warehouse, create_warehouse_from_archive
from reelmart.plans.staging import stage, stage_logs, stage_reviews
from reelmart.plans.warehouse import Warehouse
from reelmart.session import run_concurrently
from reelmart.sources import replay
from reelmart.sources.archive import Archive
from reelmart.sources.store import Store


def review_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the reviews from CSV, each flagged as positive or not."""
    store, names = _create_empty_store(spark)
    csv_path = replay.as_csv(Archive(spark, data_dir).reviews, schemas.RAW_REVIEWS)
    return stage_reviews(spark, csv_path, store.folder("reviews"), table=names.reviews)


def log_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the session logs from CSV, with six fields extracted from each XML document."""
    store, names = _create_empty_store(spark)
    csv_path = replay.as_csv(Archive(spark, data_dir).logs, schemas.RAW_LOGS)
    return stage_logs(spark, csv_path, store.folder("logs"), table=names.logs)


def purchase_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchase lines with a valid customer from CSV into an empty typed table."""
    _, names = _create_empty_store(spark)
    csv_path = replay.as_csv(Archive(spark, data_dir).purchases, schemas.RAW_PURCHASES)
    return load_purchases(spark, csv_path, names.purchases_typed)


def purchase_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customer, quantity and price from the typed table to CSV and read them as a table."""
    store, names = _create_empty_store(spark)
    typed_table = open_typed_table(spark, names.purchases_typed)
    typed_table.append(spread(cast_purchases(Archive(spark, data_dir).purchases)))
    return export_purchases(
        spark, typed_table.name, store.folder("export"), table=names.purchases_export
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with surrogate keys assigned in sorted order."""
    return _build_dimension(spark, data_dir, dimensions.LOCATION)


def dim_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the operating system dimension, with surrogate keys assigned in sorted order."""
    return _build_dimension(spark, data_dir, dimensions.OS)


def dim_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device dimension, with surrogate keys assigned in sorted order."""
    return _build_dimension(spark, data_dir, dimensions.DEVICE)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with the day, month, year and season of each log date."""
    return _build_dimension(spark, data_dir, dimensions.DATE)


def facts_movie_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, keyed by the surrogate keys of the four dimensions."""
    store, names = _create_empty_store(spark)
    archive = Archive(spark, data_dir)
    lines = to_exported_lines(archive.purchases)
    reviews = flag_reviews(archive.reviews.drop("landed_at"))

    def stage_dimensions() -> None:
        stage(
            extract_logs(archive.logs.drop("landed_at")),
            store.folder("logs"),
            names.logs,
        )
        dimensions.create_dimensions(spark, names)

    run_concurrently(
        spark,
        stage_dimensions,
        partial(stage, reviews, store.folder("reviews"), names.reviews),
        partial(stage, lines, store.folder("purchases"), names.purchases_export),
    )
    return build_facts(spark, names, store.folder("facts"))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from three CSV feeds and return its facts with dimension values."""
    warehouse = create_warehouse_from_archive(spark, data_dir)
    warehouse.build()
    return warehouse.facts()


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a build after loading purchases and reviews, resume it, and return control totals."""
    stopped = create_warehouse_from_archive(spark, data_dir)
    stopped.build(only=["load_purchases", "stage_reviews"])
    restarted = Warehouse(spark, stopped.config)
    restarted.build()
    return restarted.control_totals()


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from data landed by mid-2022, refresh with all data, and return the changed facts."""
    store = Store.temporary(spark)
    archive = Archive(spark, data_dir)
    feeds = (archive.reviews, archive.logs, archive.purchases)
    earlier_feeds, later_feeds = zip(
        *(replay.deliveries(feed, [replay.MID_YEAR]) for feed in feeds)
    )
    warehouse = create_warehouse(store)
    replay.write_feeds_as_csv(*earlier_feeds, store.folder("raw/earlier"))
    warehouse.build()
    replay.write_feeds_as_csv(*later_feeds, store.folder("raw/later"))
    warehouse.refresh()
    return warehouse.changes()


def _create_empty_store(spark: SparkSession) -> tuple[Store, TableNames]:
    store = Store.temporary(spark)
    return store, TableNames().in_database(store.database)


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension: dimensions.Dimension
) -> DataFrame:
    store, names = _create_empty_store(spark)
    logs = Archive(spark, data_dir).logs.drop("landed_at")
    stage(extract_logs(logs), store.folder("logs"), names.logs)
    dimensions.create_dimension(spark, dimension, names)
    return dimension.read(spark, names)
