"""The raw layer: a folder with one Parquet table per feed and per side input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmart import schemas

REVIEW_FEED = "movie_reviews"
LOG_FEED = "log_reviews"
PURCHASE_FEED = "user_purchase"
DELIVERED_FILES = "raw_files"
TABLES = {
    REVIEW_FEED: schemas.LANDED_REVIEWS,
    LOG_FEED: schemas.LANDED_LOGS,
    PURCHASE_FEED: schemas.LANDED_PURCHASES,
    DELIVERED_FILES: schemas.DELIVERED_FILES,
    "review_labels": schemas.REVIEW_LABELS,
    "stop_words": schemas.STOP_WORDS,
}


@dataclass(frozen=True)
class Archive:
    """Reader for all ingested data, stored as `<folder>/<table>.parquet` files or folders."""

    spark: SparkSession
    folder: str

    @property
    def reviews(self) -> DataFrame:
        return self.read(REVIEW_FEED)

    @property
    def logs(self) -> DataFrame:
        return self.read(LOG_FEED)

    @property
    def purchases(self) -> DataFrame:
        return self.read(PURCHASE_FEED)

    @property
    def files(self) -> DataFrame:
        """Unparsed CSV files as delivered, one per row."""
        return self.read(DELIVERED_FILES)

    @property
    def labels(self) -> DataFrame:
        """Manual labels indicating whether the reviewer liked the film."""
        return self.read("review_labels")

    @property
    def stop_words(self) -> DataFrame:
        return self.read("stop_words")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table listed in `TABLES` using its declared schema."""
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))
