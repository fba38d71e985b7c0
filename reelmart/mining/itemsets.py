"""Association rules and frequent itemset mining over product baskets."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from reelmart.mining.baskets import Baskets
from reelmart.operators.joins import splittable_join
from reelmart.sources.scratch import materialize


def mine_pair_rules(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Return the confidence and lift of a -> b for each pair in at least `min_baskets` baskets."""
    product_counts = baskets.product_counts()
    pairs = baskets.without_rare(min_baskets).frequent_pairs(min_baskets)
    for side in ("a", "b"):
        pairs = splittable_join(
            pairs, product_counts.toDF(side, f"holding_{side}"), [side]
        )
    return pairs.selectExpr(
        "a AS stock_code_a",
        "b AS stock_code_b",
        "baskets",
        "baskets / holding_a AS confidence",
        f"baskets / holding_a * {baskets.count()} / holding_b AS lift",
    )


def mine_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 10, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return all itemsets of two or more products that meet both `min_baskets` and `min_support`.

    Itemsets grow one product at a time. For each sorted `prefix`, a basket is projected onto the
    remaining products known to be frequent with it, so the search space shrinks quickly. Unlike an
    FP-tree, which holds all baskets of a product in one task, each level is a join and a count.
    """
    basket_count = baskets.count()
    min_count = max(min_baskets, math.ceil(basket_count * min_support))
    baskets = baskets.without_rare(min_count)
    pairs = materialize(baskets.frequent_pairs(min_count))
    levels = [pairs.selectExpr("array(a) AS prefix", "b AS product", "baskets")]
    empty_prefix = "CAST(array() AS ARRAY<STRING>) AS prefix"
    transactions = _baskets_to_arrays(baskets, pairs).selectExpr(
        empty_prefix, "products", "1L AS baskets"
    )
    projections = _extend_prefixes(transactions)
    while not levels[-1].isEmpty():
        grouped = _extend_prefixes(
            _prune_infrequent_items(projections, levels[-1])
        ).groupBy("prefix", "products")
        projections = materialize(grouped.agg(F.sum("baskets").alias("baskets")))
        support_counts = (
            projections.selectExpr("prefix", "explode(products) AS product", "baskets")
            .groupBy("prefix", "product")
            .agg(F.sum("baskets").alias("baskets"))
        )
        levels.append(materialize(support_counts.filter(col("baskets") >= min_count)))
    return reduce(DataFrame.union, levels).selectExpr(
        "array_append(prefix, product) AS stock_codes",
        "baskets",
        f"baskets / {basket_count} AS support",
    )


def _baskets_to_arrays(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Return all baskets as arrays, pruning large ones to the products in a frequent pair.

    There are at most (mean basket size / minimum support) such products.
    """
    if baskets.large is None:
        return baskets.ordinary
    paired_products = pairs.selectExpr("explode(array(a, b)) AS product").distinct()
    grouped = baskets.large.join(paired_products, "product", "left_semi").groupBy(
        "basket"
    )
    large_arrays = grouped.agg(expr("sort_array(collect_list(product)) AS products"))
    return baskets.ordinary.union(large_arrays.drop("basket"))


def _prune_infrequent_items(
    projections: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Filter each projected basket to the products that are frequent with its prefix."""
    extensions = frequent_itemsets.groupBy("prefix").agg(
        collect_list("product").alias("options")
    )
    matched = splittable_join(
        projections, extensions.filter("size(options) > 1"), ["prefix"]
    )
    return matched.selectExpr(
        "prefix", "array_intersect(products, options) AS products", "baskets"
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each product in turn, keeping the products after it as the suffix."""
    return (
        projections.selectExpr("*", "posexplode(products) AS (place, product)")
        .filter("place + 1 < size(products)")
        .selectExpr(
            "array_append(prefix, product) AS prefix",
            "slice(products, place + 2, size(products)) AS products",
            "baskets",
        )
    )
