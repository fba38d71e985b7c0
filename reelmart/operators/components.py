"""Connected components of a graph of any diameter.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). In practice it converges in a logarithmic number of iterations, and the edge count
never exceeds that of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart.operators.joins import splittable_join
from reelmart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its component's `root` (smallest node).

    Root nodes have no row of their own in the output.
    """
    endpoints = ", ".join(f"`{column}`" for column in edges.columns)
    pointers = materialize(
        edges.selectExpr(
            f"greatest({endpoints}) AS node",
            f"least({endpoints}) AS root",
            "true AS moved",
        )
        .filter("node != root")
        .distinct()
    )
    while not pointers.filter("moved").isEmpty():
        pointers = materialize(_merge_roots(_jump_pointers(pointers)))
    return pointers.drop("moved")


def _min_root_per_node(pointers: DataFrame, node_alias: str) -> DataFrame:
    return pointers.groupBy(col("node").alias(node_alias)).agg(
        F.min("root").alias("lowest")
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Repoint each node to the smallest node that its current root points to, if any."""
    return splittable_join(
        pointers, _min_root_per_node(pointers, "root"), ["root"], "left"
    ).selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _merge_roots(pointers: DataFrame) -> DataFrame:
    """Keep each node's smallest root and repoint its other roots to that one."""
    return (
        splittable_join(pointers, _min_root_per_node(pointers, "node"), ["node"])
        .selectExpr(
            "IF(root = lowest, node, root) AS node",
            "lowest AS root",
            "moved OR root != lowest AS moved",
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
