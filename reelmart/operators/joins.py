"""Join helpers that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from reelmart.sources.scratch import materialize

# Broadcast threshold: about 100 MB in memory for a table with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000
ROWS_PER_SLICE = 1_000
MAX_SLICES = 8_192


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> list[Column]:
    """Build a join condition on `columns` that treats nulls as equal."""
    return [left[column].eqNullSafe(right[column]) for column in columns]


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it has at most `max_rows` rows.

    Larger tables fall back to a shuffle join, where Spark splits skewed partitions.
    """
    materialized = materialize(df)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def splittable_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution (AQE) can split.

    Spark splits a skewed join only if both inputs come directly from a shuffle, which is not true
    of a side just aggregated by the join key. Adding the key's hash to the join keys forces a new
    shuffle on that side. A side that turns out to be small is still broadcast.
    """
    key_hash = F.hash(*on)
    hashed_sides = [side.withColumn("_key_hash", key_hash) for side in (left, right)]
    return (
        hashed_sides[0].join(hashed_sides[1], [*on, "_key_hash"], how).drop("_key_hash")
    )


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of the column `key` and the number of salt buckets for each.

    `slices` has two numeric columns and at most `MAX_HOT_KEYS` rows, and is broadcast. Any key cut
    off by that limit has under 1/`MAX_HOT_KEYS` of the rows. Salting affects only a join's
    partition balance, never its result.
    """

    key: str
    slices: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SLICE
    ) -> "HotKeys":
        """Detect hot keys, scanning only `key`. `df` should be cheap to read, like the raw feed."""
        slice_count_sql = (
            f"least(ceil(count / {rows_per_slice}), {MAX_SLICES}) AS hot_slices"
        )
        hot_key_counts = (
            df.groupBy(xxhash64(key).alias("hot_hash"))
            .count()
            .filter(f"count > {rows_per_slice}")
            .orderBy(desc("count"), "hot_hash")
            .limit(MAX_HOT_KEYS)
        )
        return cls(key, hot_key_counts.selectExpr("hot_hash", slice_count_sql))

    def salt(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Add `salt_column`, assigning each row to one of its key's salt buckets.

        The salt is a hash of the row, so it is deterministic across task retries.
        Aggregate exact duplicates into counts first, or they all land in the same bucket.
        """
        columns_sql = ", ".join(f"`{name}`" for name in df.columns)
        return self._sliced(
            df, f"pmod(xxhash64({columns_sql}), nvl(hot_slices, 1)) AS {salt_column}"
        )

    def copy(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key, numbered in `salt_column`."""
        return self._sliced(
            df, f"explode(sequence(0L, nvl(hot_slices, 1) - 1)) AS {salt_column}"
        )

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted inner or left join with `lookup_df`, which has one row per key."""
        salted = self.salt(skewed_df, "_slice")
        replicated = self.copy(lookup_df, "_slice")
        return salted.join(replicated, [*on, "_slice"], how).drop("_slice")

    def _sliced(self, df: DataFrame, salt_sql: str) -> DataFrame:
        is_hot = expr(f"xxhash64(`{self.key}`) = hot_hash")
        with_slice_counts = df.join(broadcast(self.slices), is_hot, "left")
        return with_slice_counts.selectExpr("* EXCEPT (hot_hash, hot_slices)", salt_sql)
