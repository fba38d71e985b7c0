"""Link similar members within groups of any size, without materializing all pairs.

Only connectivity matters, so each task returns a spanning forest of its matches, and members
already known to be connected are not compared again. Edges have the columns `node` and `root`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr

from reelmart.operators.components import connected_components
from reelmart.operators.joins import broadcast_if_small, splittable_join
from reelmart.operators.partitions import repartition_by_keys
from reelmart.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000
# Above this many unsettled blocks, prefiltering a group is cheaper than processing its tiles.
SCREEN_ABOVE_BLOCKS = 8
_EDGES_SCHEMA = "node long, root long"

# Takes rows sorted by `tile` and `node`, and yields batches of matching (left, right) row indices.
Matcher = Callable[[pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]]


def find_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Triggers a count of the edges. Graphs with up to `edges_per_task` edges are processed in a
    single task; larger ones use iterative joins.
    """
    edges = materialize(edges.select("node", "root"))
    if edges.count() > edges_per_task:
        return connected_components(edges)

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            endpoints = np.stack(
                [
                    column.to_numpy()
                    for column in pa.Table.from_batches(edge_batches).columns
                ]
            )
            union_find = UnionFind(endpoints.ravel())
            union_find.unite(*np.arange(endpoints.size).reshape(endpoints.shape))
            yield union_find.edges()

    return materialize(edges.coalesce(1).mapInArrow(run_union_find, _EDGES_SCHEMA))


def with_roots(df: DataFrame, roots: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col` with the root of each `id` from `find_components`, defaulting to `id`."""
    root_lookup = roots.select(col("node").alias("id"), col("root").alias(output_col))
    return df.join(root_lookup, "id", "left").withColumn(
        output_col, coalesce(output_col, "id")
    )


def assign_tiles(members: DataFrame) -> DataFrame:
    """Add `tiles` so that any two members of a `group` share a tile unless both are `settled`.

    A member's `load` is the fraction of a block it occupies. A group's settled and unsettled
    members are hashed by `id` into separate blocks, and a tile is a pair of blocks. Fully settled
    groups are dropped. For groups with few unsettled members, the cost is linear in group size.
    """
    block_counts = broadcast_if_small(
        members.groupBy("group")
        .agg(
            expr(
                "ceil(sum(IF(settled, 0, CAST(load AS decimal(9, 8))))) AS open_blocks"
            ),
            expr(
                "ceil(sum(IF(settled, CAST(load AS decimal(9, 8)), 0))) AS settled_blocks"
            ),
        )
        .filter("open_blocks > 0")
        .selectExpr(
            "group", "CAST(open_blocks AS long)", "CAST(settled_blocks AS long)"
        )
    )
    block_expr = """IF(settled, open_blocks + pmod(xxhash64(id, group), settled_blocks),
                pmod(xxhash64(id, group), open_blocks))"""
    max_paired_block = (
        "IF(settled, open_blocks, greatest(open_blocks + settled_blocks, 2)) - 1"
    )
    tiles_expr = f"""transform(array_remove(sequence(0L, {max_paired_block}), block),
                    other -> xxhash64(group, least(block, other), greatest(block, other)))"""
    return (
        splittable_join(members, block_counts, ["group"])
        .withColumn("block", expr(block_expr))
        .select(*members.columns, expr(tiles_expr).alias("tiles"))
    )


def link_tiles(df: DataFrame, matcher: Matcher) -> DataFrame:
    """Run `matcher` on each tile and return edges connecting the nodes of matching rows."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            union_find = UnionFind(table["node"].to_numpy())
            for left, right in matcher(table):
                union_find.unite(left, right)
            yield union_find.edges()

    tiled = df.withColumn("tile", explode("tiles")).drop("tiles")
    return (
        repartition_by_keys(tiled, "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(link_partition, _EDGES_SCHEMA)
    )


class UnionFind:
    """Vectorized union-find over a column of node ids, addressed by row index."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._of_row = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components of each pair of rows."""
        pair_roots = self._roots[self._of_row[np.stack([left_rows, right_rows])]]
        while (pair_roots := pair_roots[:, pair_roots[0] != pair_roots[1]]).size:
            np.minimum.at(self._roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents
            pair_roots = self._roots[pair_roots]

    def edges(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the smallest node in its component."""
        roots = self._nodes[self._roots]
        return pa.record_batch({"node": self._nodes, "root": roots}).filter(
            self._nodes != roots
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that split only at tile boundaries."""
    buffered = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_tile_start)])
            buffered = []
        elif buffered and buffered[-1]["tile"][0].as_py() != tiles[0]:
            yield pa.Table.from_batches(buffered)
            buffered = []
        buffered.append(batch.slice(last_tile_start))
    if buffered:
        yield pa.Table.from_batches(buffered)
