"""Weighted PageRank of products in the co-purchase graph.

Ordinary baskets are aggregated into weighted edges once. A large basket would form a clique, so it
is modelled as an auxiliary node, called a pool: each product sends rank to the pool and receives
the total minus its own contribution. Nodes get numeric ids because numeric join keys are several
times cheaper than strings.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, monotonically_increasing_id

from reelmart.mining.baskets import Baskets, symmetrise_pairs, count_tiled_pairs
from reelmart.operators.joins import splittable_join
from reelmart.sources.scratch import materialize

# Up to this many products and pools, scores are broadcast and the edges are never shuffled.
MAX_BROADCAST_NODES = 200_000
_ITERATIONS_PER_CHECKPOINT = 2

JoinFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def rank_products(
    baskets: Baskets,
    iterations: int = 20,
    damping: float = 0.85,
    max_broadcast: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return the `neighbours` count and PageRank `score` of each co-purchased product.

    Scores sum to 1. An edge's weight is the number of baskets that contain both products.
    """
    edges = symmetrise_pairs(materialize(baskets.ordinary_pairs()))
    pools = None if baskets.large is None else _build_basket_pools(baskets.large)
    products = materialize(
        _compute_degrees(edges, pools).withColumn("id", monotonically_increasing_id())
    )
    num_products = max(products.count(), 1)
    num_nodes = (
        num_products
        if pools is None
        else num_products + pools.select("basket").distinct().count()
    )
    join_fn = _broadcast_join if num_nodes <= max_broadcast else splittable_join
    transitions = _build_transitions(edges, pools, products, join_fn)

    scores = products.select("id", lit(1 / num_products).alias("score"))
    damped_score = (1 - damping) / num_products + damping * col("score")
    for iteration in range(1, iterations + 1):
        for links in transitions:
            contributions = join_fn(links, scores, ["id"]).selectExpr(
                "target AS id", "score * share AS flow"
            )
            scores = contributions.groupBy("id").agg(F.sum("flow").alias("score"))
        scores = scores.withColumn("score", damped_score)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return products.join(scores, "id").selectExpr(
        "a AS stock_code", "neighbours", "score"
    )


def _broadcast_join(
    rows: DataFrame, per_node: DataFrame, on: Sequence[str]
) -> DataFrame:
    return rows.join(broadcast(per_node), list(on))


def _build_basket_pools(large_items: DataFrame) -> DataFrame:
    """Return a negative `basket` id, product `a` and the count of `others` for each pool member."""
    sizes = (
        large_items.groupBy("basket")
        .agg(expr("count(*) - 1 AS others"))
        .filter("others > 0")
    )
    pool_ids = materialize(sizes.withColumn("id", -1 - monotonically_increasing_id()))
    members = splittable_join(large_items, pool_ids, ["basket"])
    return materialize(members.selectExpr("id AS basket", "product AS a", "others"))


def _build_transitions(
    edges: DataFrame,
    pools: DataFrame | None,
    products: DataFrame,
    join_fn: JoinFunction,
) -> list[DataFrame]:
    """Build one iteration's transitions. In each, `id` sends a `share` of its score to `target`."""
    edges_with_target = join_fn(
        edges, products.selectExpr("a AS b", "id AS target"), ["b"]
    )
    links = join_fn(edges_with_target, products, ["a"]).selectExpr(
        "id", "target", "baskets / strength AS share"
    )
    if pools is None:
        return [materialize(links)]
    members = join_fn(pools, products, ["a"])
    product_to_pool = members.selectExpr("id", "basket", "1 / strength")
    self_corrections = members.selectExpr("id", "id", "-1 / strength")
    pool_to_product = members.selectExpr("basket AS id", "id AS target", "1D AS share")
    self_loops = products.selectExpr("id", "id", "1D")
    return [
        materialize(links.union(product_to_pool).union(self_corrections)),
        materialize(pool_to_product.union(self_loops)),
    ]


def _compute_degrees(edges: DataFrame, pools: DataFrame | None) -> DataFrame:
    """Compute the degree (`neighbours`) and weighted degree (`strength`) of each product `a`."""
    partial_degrees = edges.selectExpr("a", "1L AS neighbours", "baskets AS strength")
    if pools is not None:
        partial_degrees = partial_degrees.union(_compute_pool_degrees(edges, pools))
    return partial_degrees.groupBy("a").agg(
        *[F.sum(name).alias(name) for name in ("neighbours", "strength")]
    )


def _compute_pool_degrees(edges: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute the pools' contribution to `_compute_degrees` without enumerating product pairs.

    Products in exactly the same pools share a signature (`kind`) and the same pool neighbours, so
    only signatures are paired. Neighbours also linked by an edge are subtracted to avoid double
    counting.
    """
    signature_expr = "concat_ws(':', bit_xor(xxhash64(basket)), bit_xor(xxhash64(1, basket))) AS kind"
    signatures = materialize(pools.groupBy("a").agg(expr(signature_expr)))
    signature_counts = signatures.groupBy(col("kind").alias("other_kind")).count()
    pool_signatures = (
        pools.join(signatures, "a").selectExpr("basket", "kind AS product").distinct()
    )
    signature_pairs = materialize(
        symmetrise_pairs(count_tiled_pairs(pool_signatures))
        .selectExpr("a AS kind", "b AS other_kind")
        .union(signature_counts.select("other_kind", "other_kind"))
    )
    neighbour_counts = (
        signature_pairs.join(signature_counts, "other_kind")
        .groupBy("kind")
        .agg(F.sum("count").alias("met"))
    )
    double_counted = (
        edges.join(signatures.toDF("b", "other_kind"), "b")
        .groupBy("a", "other_kind")
        .count()
        .join(signatures, "a")
        .join(signature_pairs, ["kind", "other_kind"], "left_semi")
    )
    return (
        splittable_join(signatures, neighbour_counts, ["kind"])
        .selectExpr("a", "met - 1 AS neighbours", "0L AS strength")
        .union(double_counted.selectExpr("a", "-count", "0L"))
        .union(pools.selectExpr("a", "0L", "others"))
    )
