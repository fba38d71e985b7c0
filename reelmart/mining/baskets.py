"""Product baskets built from invoices, with exact co-occurrence counts.

Pair generation is quadratic in basket size, so baskets have two representations. An ordinary basket
has at most `LARGE_BASKET_THRESHOLD` lines, which bounds the work per line, and is stored as one
array. A large basket keeps one row per product, is never collected into a single task, and is only
expanded into the pairs a result needs. No basket is truncated or dropped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    sort_array,
)

from reelmart.operators.joins import splittable_join
from reelmart.operators.pairing import filter_not_null
from reelmart.operators.partitions import spread, repartition_by_keys
from reelmart.sources.catalog import literal
from reelmart.sources.scratch import materialize

LARGE_BASKET_THRESHOLD = 1_024
TILE_SIDE = 256

_MAX_BROADCAST_BASKETS = 500_000
_MAX_LISTED_PRODUCTS = 10_000


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size.

    `ordinary` has a sorted `products` array. `large` has `basket` and `product`, or is None.
    """

    ordinary: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls, lines: DataFrame, max_ordinary_lines: int = LARGE_BASKET_THRESHOLD
    ) -> "Baskets":
        """Build one basket per invoice from its distinct products with a positive quantity."""
        items = (
            filter_not_null(lines, "invoice_number", "stock_code")
            .filter("quantity > 0")
            .selectExpr("invoice_number AS basket", "stock_code AS product")
        )
        sizes = items.groupBy("basket").count()
        large_ids = materialize(
            sizes.filter(col("count") > max_ordinary_lines).select("basket")
        )
        large = None
        if num_large := large_ids.count():
            large_ids = (
                broadcast(large_ids)
                if num_large <= _MAX_BROADCAST_BASKETS
                else large_ids
            )
            large = materialize(items.join(large_ids, "basket", "left_semi").distinct())
            items = items.join(large_ids, "basket", "left_anti")
        products = sort_array(collect_set("product")).alias("products")
        return cls(
            spread(materialize(items.groupBy("basket").agg(products).drop("basket"))),
            large,
        )

    def count(self) -> int:
        """Return the total number of ordinary and large baskets."""
        num_large = (
            0 if self.large is None else self.large.select("basket").distinct().count()
        )
        return self.ordinary.count() + num_large

    def product_counts(self) -> DataFrame:
        """Count the `baskets` that contain each `product`."""
        items = self.ordinary.select(explode("products").alias("product"))
        if self.large is not None:
            items = items.union(self.large.select("product"))
        return items.groupBy("product").agg(F.count("*").alias("baskets"))

    def without_rare(self, min_baskets: int) -> "Baskets":
        """Prune products in fewer than `min_baskets` baskets, as no frequent itemset contains them.

        This is only an optimisation, so it is skipped if too many products remain for an IN list.
        """
        frequent = self.product_counts().filter(col("baskets") >= min_baskets)
        product_ids = (
            frequent.limit(_MAX_LISTED_PRODUCTS + 1).toArrow()["product"].to_pylist()
        )
        if len(product_ids) > _MAX_LISTED_PRODUCTS:
            return self
        is_frequent = f"product IN ({', '.join(map(literal, product_ids)) or 'NULL'})"
        frequent_products = expr(f"filter(products, product -> {is_frequent})")
        large = None if self.large is None else self.large.filter(is_frequent)
        return Baskets(self.ordinary.select(frequent_products.alias("products")), large)

    def ordinary_pairs(self) -> DataFrame:
        """Count the ordinary `baskets` that contain each product pair `a` < `b`.

        Pairs are aggregated map-side as they are generated, in the task that holds the basket.
        """
        return _count_pairs(
            self.ordinary.selectExpr(
                "products", "posexplode(products) AS (place, a)"
            ).selectExpr(
                "a", "explode(slice(products, place + 2, size(products))) AS b"
            )
        )

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return product pairs `a` < `b` in at least `min_baskets` baskets, with their counts.

        A pair can qualify through large baskets alone only if each product is in that many large
        baskets. Every other qualifying pair also occurs in an ordinary basket, so it only needs a
        lookup against the large baskets.
        """
        pairs = self.ordinary_pairs()
        if self.large is not None:
            pairs = materialize(pairs)
            frequent_flags = self.large.groupBy("product").agg(
                (F.count("*") >= min_baskets).alias("often")
            )
            large_items = materialize(
                splittable_join(self.large, frequent_flags, ["product"])
            )
            pairs = (
                pairs.union(_match_pairs_in_large_baskets(pairs, large_items))
                .union(count_tiled_pairs(large_items.filter("often").drop("often")))
                .groupBy("a", "b")
                .agg(F.sum("baskets").alias("baskets"))
            )
        return pairs.filter(col("baskets") >= min_baskets)


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row of `pairs` twice: unchanged, and with `a` and `b` swapped."""
    other_cols = [column for column in pairs.columns if column not in ("a", "b")]
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", *other_cols)


def count_tiled_pairs(items: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Count pairs from distinct (`basket`, `product`) rows, in tiles of about `side` by `side`.

    Each basket's upper-triangular tiles, including the diagonal, are distributed across tasks.
    """
    block_counts = items.groupBy("basket").agg(ceil(F.count("*") / side).alias("width"))
    blocks = (
        splittable_join(items, block_counts, ["basket"])
        .groupBy("basket", "width", expr("pmod(xxhash64(product), width) AS strip"))
        .agg(collect_list("product").alias("products"))
        .selectExpr(
            "basket", "strip", "explode(sequence(0, width - 1)) AS facing", "products"
        )
    )
    tile_keys = ["basket", "row", "column"]
    row_blocks = blocks.toDF("basket", "row", "column", "firsts").filter(
        "row <= column"
    )
    column_blocks = blocks.toDF("basket", "column", "row", "seconds").filter(
        "row <= column"
    )
    return _count_pairs(
        repartition_by_keys(row_blocks, *tile_keys)
        .join(column_blocks, tile_keys)
        .selectExpr("row = column AS diagonal", "explode(firsts) AS a", "seconds")
        .selectExpr("diagonal", "a", "explode(seconds) AS b")
        .filter("a < b OR NOT diagonal")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )


def _match_pairs_in_large_baskets(
    pairs: DataFrame, large_items: DataFrame
) -> DataFrame:
    """Count the large baskets that contain each pair, unless both products are flagged `often`.

    The join starts from the infrequent product, or from the lower id if both are infrequent.
    """
    infrequent_items = large_items.filter("NOT often").selectExpr(
        "product AS a", "basket"
    )
    other_items = large_items.selectExpr("product AS b", "basket", "often")
    matches = (
        symmetrise_pairs(pairs.select("a", "b"))
        .join(infrequent_items, "a")
        .join(other_items, ["b", "basket"])
    )
    deduplicated = matches.filter("often OR a < b")
    return _count_pairs(
        deduplicated.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("baskets"))
