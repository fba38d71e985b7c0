"""Replay archived data in the jobs' input formats, for backfills and test runs.

Rows are not modified, only split into deliveries by `landed_at` or written out as files.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.functions.dates import wall_clock
from reelmart.operators.partitions import spread
from reelmart.session import run_concurrently
from reelmart.sources.csv_feeds import write_feed
from reelmart.sources.scratch import create_scratch_folder

# Cutoff dates for the first two deliveries; the third contains the remaining rows.
YEAR_END = "2022-01-01"
MID_YEAR = "2022-07-01"
DELIVERY_CUTOFFS = (YEAR_END, MID_YEAR)


def deliveries(
    feed: DataFrame, cuts: Sequence[str] = DELIVERY_CUTOFFS
) -> list[DataFrame]:
    """Split a feed by `landed_at` into consecutive deliveries, starting a new one at each cutoff."""
    landed_at = col("landed_at")
    delivery_dfs = []
    remaining_df = feed
    for cutoff in cuts:
        delivery_dfs.append(remaining_df.filter(landed_at < wall_clock(cutoff)))
        remaining_df = feed.filter(landed_at >= wall_clock(cutoff))
    return [*delivery_dfs, remaining_df]


def as_csv(feed: DataFrame, schema: StructType, path: str | None = None) -> str:
    """Write a feed as raw CSV files, by default to a scratch folder, and return the output path."""
    path = path or f"{create_scratch_folder(feed.sparkSession, 'raw')}/csv"
    write_feed(spread(feed.select(*schema.names), enough=0.5), path, schema)
    return path


def write_feeds_as_csv(
    reviews: DataFrame, logs: DataFrame, purchases: DataFrame, root: str
) -> None:
    """Write the three feeds to the `reviews`, `logs` and `purchases` folders under `root`."""
    run_concurrently(
        reviews.sparkSession,
        partial(as_csv, purchases, schemas.RAW_PURCHASES, f"{root}/purchases"),
        partial(as_csv, reviews, schemas.RAW_REVIEWS, f"{root}/reviews"),
        partial(as_csv, logs, schemas.RAW_LOGS, f"{root}/logs"),
    )
