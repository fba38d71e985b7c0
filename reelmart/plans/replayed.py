"""Factories for warehouses whose raw files are replayed from the archive."""

from pyspark.sql import SparkSession

from reelmart.plans.warehouse import Warehouse, WarehouseConfig
from reelmart.sources import replay
from reelmart.sources.archive import Archive
from reelmart.sources.store import Store


def create_warehouse(store: Store) -> Warehouse:
    """Create a warehouse in `store` that reads every batch under the store's `raw` folder."""
    paths = [store.folder(f"raw/*/{feed}") for feed in ("reviews", "logs", "purchases")]
    config = WarehouseConfig(
        *paths, root=store.folder("warehouse"), database=store.database
    )
    return Warehouse(store.spark, config)


def create_warehouse_from_archive(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary, unbuilt warehouse with the full archive as its raw input."""
    store = Store.temporary(spark)
    archive = Archive(spark, data_dir)
    replay.write_feeds_as_csv(
        archive.reviews, archive.logs, archive.purchases, store.folder("raw/all")
    )
    return create_warehouse(store)
