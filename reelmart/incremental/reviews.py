"""Upserts that keep the latest version of each review as updates and duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart import schemas
from reelmart.functions.text import positive_flag
from reelmart.operators.versions import REVIEW_PRECEDENCE, get_latest_records
from reelmart.sources.store import Store

CURRENT_REVIEWS_SCHEMA = schemas.struct(
    id_review=schemas.STRING,
    cid=schemas.STRING,
    positive_review=schemas.INT,
    first_landed_at=schemas.TIMESTAMP,
    landed_at=schemas.TIMESTAMP,
    review_str=schemas.STRING,
)


class CurrentReviews:
    """Table with one row per review id. Upserts are idempotent and order-independent.

    The review text is stored as the tiebreaker between versions with the same `landed_at`.
    """

    def __init__(self, store: Store, name: str = "reviews_current"):
        self.table = store.keyed_table(name, CURRENT_REVIEWS_SCHEMA, ["id_review"])

    def upsert(self, batch: DataFrame, label: str) -> None:
        """Atomically upsert a batch of landed reviews. Rows without an id are dropped."""
        updates = _get_latest_versions(
            batch.withColumn("first_landed_at", col("landed_at"))
        )
        self.table.merge(updates, label, _get_latest_versions)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    first_landed_at = F.min("first_landed_at").alias("first_landed_at")
    latest = get_latest_records(versions, REVIEW_PRECEDENCE, first_landed_at)
    return latest.withColumn("positive_review", positive_flag(col("review_str")))
