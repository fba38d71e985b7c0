"""Recommend products by clustering customers with similar purchase histories.

Each cluster (the `taste` column) is a probability distribution over products. The model is a
mixture of multinomials fitted by hard expectation-maximisation, which alternates between assigning
customers to their most likely cluster and counting purchases per cluster. Both steps use partial
aggregation before the shuffle, so popular products do not cause skew, and no customer is ever
scored against the whole catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelmart.functions.dates import wall_clock
from reelmart.functions.money import total
from reelmart.operators.joins import splittable_join
from reelmart.operators.ranking import add_cumulative_weights, get_top_n_per_group
from reelmart.sources.scratch import materialize

# Total smoothing pseudo-count per cluster, distributed by overall product popularity.
_PRIOR_PURCHASES = 50


def get_purchases_before(lines: DataFrame, cutoff: str) -> DataFrame:
    """Return distinct customer-product pairs from sales dated before `cutoff`."""
    sales = lines.filter("quantity > 0 AND stock_code IS NOT NULL")
    earlier_sales = sales.filter(col("invoice_date") < wall_clock(cutoff))
    return earlier_sales.select("customer_id", "stock_code").distinct()


def recommend(
    purchases: DataFrame, top_n: int = 10, num_clusters: int = 12, iterations: int = 5
) -> DataFrame:
    """Return each customer's `top_n` unpurchased products by probability in their cluster."""
    # Co-locate each customer's rows in one file so their sums are complete before each shuffle.
    purchases = materialize(purchases.hint("rebalance", "customer_id"))
    initial_assignments = purchases.withColumn(
        "taste", F.expr(f"pmod(xxhash64(customer_id), {num_clusters})")
    )
    model = _fit_clusters(initial_assignments, num_clusters)
    for _ in range(iterations - 1):
        assignments = splittable_join(
            purchases, _assign_clusters(purchases, model, num_clusters), ["customer_id"]
        )
        model = _fit_clusters(assignments, num_clusters)

    # The first (owned + top_n) ranked products always include `top_n` the customer has not bought.
    candidates = (
        _assign_clusters(purchases, model, num_clusters)
        .selectExpr(
            "customer_id", "taste", f"explode(sequence(1, owned + {top_n})) AS position"
        )
        .join(_rank_cluster_products(model), ["taste", "position"])
        .join(purchases, ["customer_id", "stock_code"], "left_anti")
    )
    recommendations = get_top_n_per_group(
        candidates, ["customer_id"], ["position"], top_n
    )
    return recommendations.select("customer_id", "rank", "stock_code", "score")


def _fit_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Estimate each product's log probability per cluster, as the array `log_chances` (M-step)."""
    count_exprs = {
        f"taste_{cluster}": F.expr(f"count_if(taste = {cluster})")
        for cluster in range(num_clusters)
    }
    counts = materialize(
        assignments.groupBy("stock_code").agg(
            count("*").alias("owners"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
    )
    totals = counts.agg(
        *[total(name).alias(name) for name in ("owners", *count_exprs)]
    ).first()
    prior = f"{_PRIOR_PURCHASES} * owners / {totals.owners}"
    log_probs = [
        f"ln(({name} + {prior}) / {totals[name] + _PRIOR_PURCHASES})"
        for name in count_exprs
    ]
    return counts.selectExpr(
        "stock_code", f"array({', '.join(log_probs)}) AS log_chances"
    )


def _assign_clusters(
    purchases: DataFrame, model: DataFrame, num_clusters: int
) -> DataFrame:
    """Return each customer's maximum-likelihood cluster and purchased product count (E-step)."""
    log_likelihoods = ", ".join(
        f"sum(log_chances[{cluster}])" for cluster in range(num_clusters)
    )
    best_cluster = "INT(array_position(fits, array_max(fits)) - 1)"
    return (
        purchases.join(model, "stock_code")
        .groupBy("customer_id")
        .agg(F.expr(f"array({log_likelihoods}) AS fits"), F.expr("count(*) AS owned"))
        .selectExpr("customer_id", f"{best_cluster} AS taste", "owned")
    )


def _rank_cluster_products(model: DataFrame) -> DataFrame:
    """Assign each product a `position` within each cluster by descending probability (`score`)."""
    exploded = model.selectExpr(
        "stock_code", "posexplode(log_chances) AS (taste, log_chance)"
    )
    sort_key = "struct(-log_chance AS cost, stock_code) AS value"
    return add_cumulative_weights(
        exploded.selectExpr("taste", sort_key, "1 AS weight"), ["taste"]
    ).selectExpr("taste", "position", "value.stock_code", "exp(-value.cost) AS score")
