"""Join accounts to log values without a many-to-many row explosion on hot review ids.

An id is hot (`crowded`) if it has both many accounts and many log values, such as a default id
sent by a faulty client. Accounts or values with the same hot ids form an equivalence class, and
those ids are joined once per class. All other ids are joined directly, which multiplies the row
count by at most `CROWD`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    least,
    lit,
    xxhash64,
)

from reelmart.operators.joins import splittable_join
from reelmart.operators.pairing import count_logs, count_reviews
from reelmart.operators.ranking import most_frequent
from reelmart.session import run_concurrently
from reelmart.sources.scratch import materialize

CROWD = 32
_JOIN_KEYS = ["id_review"]


@dataclass(frozen=True)
class Pairing:
    """Review counts per id and account, log counts per id and value, and the hot ids, if any."""

    accounts: DataFrame
    values: DataFrame
    crowded: DataFrame | None

    @classmethod
    def of(
        cls, reviews: DataFrame, logs: DataFrame, log_fields: Sequence[str]
    ) -> "Pairing":
        """Pre-aggregate staged reviews and logs, dropping rows with a null id, account or field."""
        counts = count_reviews(reviews, *_JOIN_KEYS, "cid"), count_logs(
            logs, *_JOIN_KEYS, *log_fields
        )
        sides = run_concurrently(
            reviews.sparkSession, *[partial(materialize, side) for side in counts]
        )
        frequent_ids = [
            side.groupBy(_JOIN_KEYS)
            .count()
            .filter(f"count > {CROWD}")
            .select(_JOIN_KEYS)
            for side in sides
        ]
        hot_ids = materialize(frequent_ids[0].join(frequent_ids[1], _JOIN_KEYS))
        return cls(*sides, None if hot_ids.isEmpty() else hot_ids)

    def distinct_accounts(self, group_keys: Sequence[str]) -> DataFrame:
        """Count distinct `accounts` per `group_keys`, which must list all the log fields."""
        direct_pairs = self._direct_pairs().select(*group_keys, "cid").distinct()
        hot_counts = None
        if self.crowded:
            members, class_hot_ids = self._classes(self.values, group_keys)
            class_accounts = (
                self.accounts.join(class_hot_ids, _JOIN_KEYS)
                .select("class", "cid")
                .distinct()
            )
            with_class = splittable_join(direct_pairs, members, group_keys, "left")
            direct_pairs = with_class.join(
                class_accounts, ["class", "cid"], "left_anti"
            )
            class_counts = class_accounts.groupBy("class").count()
            hot_counts = splittable_join(members, class_counts, ["class"]).select(
                *group_keys, "count"
            )
        counts = direct_pairs.selectExpr(*group_keys, "1L AS count")
        counts = counts.union(hot_counts) if hot_counts else counts
        return counts.groupBy(*group_keys).agg(F.sum("count").alias("accounts"))

    def favourites(self, group_keys: Sequence[str], field: str) -> "Favourites":
        """Find the `field` value with the most pairs per account and `group_keys`.

        Ties are broken by the smallest value.
        """
        top_value = most_frequent("pairs", field).alias("best")
        pair_count = F.sum(col("reviews") * col("logs")).alias("pairs")
        direct_counts = (
            self._direct_pairs().groupBy("cid", *group_keys, field).agg(pair_count)
        )
        if not self.crowded:
            return Favourites(direct_counts.groupBy("cid", *group_keys).agg(top_value))

        members, class_hot_ids = self._classes(self.accounts, ["cid"], "reviews")
        class_counts = materialize(
            self.values.join(class_hot_ids, _JOIN_KEYS)
            .groupBy("class", *group_keys, field)
            .agg(pair_count)
        )
        class_favourites = materialize(
            class_counts.groupBy("class", *group_keys).agg(top_value)
        )
        account_candidates = (
            splittable_join(direct_counts, members, ["cid"], "left")
            .withColumn("class", coalesce("class", concat(lit("only "), "cid")))
            .join(
                class_counts.withColumnRenamed("pairs", "shared"),
                ["class", *group_keys, field],
                "left",
            )
            .withColumn("pairs", expr("pairs + nvl(shared, 0)"))
            .groupBy("cid", "class", *group_keys)
            .agg(top_value)
        )
        class_candidates = class_favourites.withColumnRenamed("best", "rival")
        account_favourites = splittable_join(
            account_candidates, class_candidates, ["class", *group_keys], "left"
        ).select("cid", *group_keys, least("best", "rival").alias("best"))
        return Favourites(account_favourites, members, class_favourites)

    def _direct_pairs(self) -> DataFrame:
        values = (
            self.values.join(self.crowded, _JOIN_KEYS, "left_anti")
            if self.crowded
            else self.values
        )
        return splittable_join(values, self.accounts, _JOIN_KEYS)

    def _classes(
        self, side: DataFrame, member_keys: Sequence[str], *weight_columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the `class` of each member that has hot ids, and the hot ids of each class.

        A class is identified by a 128-bit hash of its ids and their weights.
        """
        hot_rows = side.join(self.crowded, _JOIN_KEYS, "left_semi")
        hash_parts = [
            F.hex(bit_xor(xxhash64(lit(seed), *_JOIN_KEYS, *weight_columns)))
            for seed in (0, 1)
        ]
        members = materialize(
            hot_rows.groupBy(*member_keys).agg(
                concat_ws(":", *hash_parts).alias("class")
            )
        )
        with_class = splittable_join(hot_rows, members, member_keys)
        return (
            members,
            with_class.select("class", *_JOIN_KEYS, *weight_columns).distinct(),
        )


@dataclass(frozen=True)
class Favourites:
    """Each account's most frequent value, stored as the `best` struct from `most_frequent`.

    `own` holds the result wherever the account has a pair through a non-hot id. Otherwise, look up
    the account's class in `members` and use that class's result from `of_classes`.
    """

    own: DataFrame
    members: DataFrame | None = None
    of_classes: DataFrame | None = None
