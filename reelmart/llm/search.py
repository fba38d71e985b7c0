"""Exact top-k inner-product search, implemented as a Voronoi-partitioned kNN join.

The algorithm follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce"
(2012). Queries and data are partitioned by nearest pivot. Per-cell statistics bound the search
radius of each cell's queries, and a data row is replicated only to the query groups whose bounds
include it. Each tile of queries and data is searched in one task, and the results are merged.

Distances are computed on the unit sphere, after adding a coordinate that gives all data rows the
same norm, so a higher inner product means a smaller distance. Scores themselves are exact integers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.arrays import (
    list_array_to_ragged,
    lengths_to_offsets,
    ragged_to_list_array,
)
from reelmart.operators.partitions import repartition_by_keys
from reelmart.operators.ranking import get_top_n_per_group
from reelmart.sources.scratch import materialize

# Added to every bound so that rounding errors can add candidates but never prune them.
_BOUND_TOLERANCE = 1e-5
_SCORES_PER_BATCH = 1 << 21
# Inner products are stored as `carry` * 2 ** 64 + `score`, so those over 64 bits rank exactly.
_HITS_SCHEMA = "query_id long, vec_id long, carry decimal(38, 0), score long"
_HITS_ARROW_SCHEMA = pa.schema(
    dict(
        query_id=pa.int64(),
        vec_id=pa.int64(),
        carry=pa.decimal128(38),
        score=pa.int64(),
    )
)


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings that affect performance but not the result.

    At most `pivots` pivots are fitted on `sample_rows` data rows. A tile has about
    `queries_per_tile` queries and `data_per_tile` data rows.
    """

    pivots: int = 1_024
    sample_rows: int = 16_384
    queries_per_tile: int = 8_192
    data_per_tile: int = 8_192


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `vector`, mapping each component x of `embedding` to floor(scale * x).

    Drops null vectors and vectors with a component that is null, is not finite, or overflows
    64 bits once scaled.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    return vectors.filter(
        forall(scaled, lambda x: (x >= -(2.0**63)) & (x < 2.0**63))
    ).select("vec_id", transform(scaled, lambda x: floor(x)).alias("vector"))


def top_k(
    queries: DataFrame, data: DataFrame, k: int, layout: SearchLayout = SearchLayout()
) -> DataFrame:
    """Find the `k` data vectors with the highest inner product for each query.

    Both inputs need a `vec_id` and an integer `vector`, as produced by `quantize`; other columns
    are ignored. Returns `query_id`, `rank` (1-based), `vec_id` and `score`.

    A query never matches its own id, and ties are broken by the smaller id. Shorter vectors are
    zero-padded. Rows with a null id or vector are dropped. Rows that share an id are deduplicated,
    keeping the best score. A query with fewer than `k` candidates returns all of them. A score
    that overflows 64 bits is ranked correctly but returned as null.
    """
    queries, data = (
        df.selectExpr("CAST(vec_id AS long)", "CAST(vector AS array<long>)").dropna()
        for df in (queries, data)
    )
    tiled_queries, tiled_data = plan_tiles(queries, data, k, layout)
    tile_keys = ["group", "query_block", "data_block"]
    hits = (
        repartition_by_keys(tiled_queries, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(repartition_by_keys(tiled_data, *tile_keys).groupBy(*tile_keys))
        .applyInArrow(
            lambda query_table, data_table: _search_tile(query_table, data_table, k),
            _HITS_SCHEMA,
        )
        .groupBy("query_id", "vec_id")
        .agg(F.max(struct("carry", "score")).alias("product"))
    )
    top_hits = get_top_n_per_group(hits, ["query_id"], [desc("product"), "vec_id"], k)
    score = when(col("product.carry") == 0, col("product.score"))
    return top_hits.select("query_id", "rank", "vec_id", score.alias("score"))


@dataclass(frozen=True)
class Voronoi:
    """A Voronoi partitioning of the unit sphere. `radius` is the largest norm of any data row."""

    pivots: np.ndarray
    radius: float

    @classmethod
    def fit(
        cls, queries: DataFrame, data: DataFrame, layout: SearchLayout
    ) -> "Voronoi":
        """Initialise pivots from a sample and refine them with a few k-means iterations."""
        norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x, 2)))"
        width, radius = (
            data.selectExpr("size(vector) AS width", f"{norm_expr} AS norm")
            .union(queries.selectExpr("size(vector)", "0D"))
            .agg(F.max("width"), F.max("norm"))
            .first()
        )
        single_cell = cls(np.zeros((1, (width or 0) + 1)), radius or 1.0)
        sample = (
            data.orderBy(xxhash64("vec_id"), "vector")
            .limit(layout.sample_rows)
            .toArrow()
        )
        if not len(sample):
            return single_cell
        points = single_cell.on_sphere(sample["vector"], as_query=False)
        pivots = points[: min(layout.pivots, math.ceil(len(points) / 16))]
        for _ in range(4):
            cells = _pairwise_distances(points, pivots).argmin(axis=1)
            sums = np.zeros_like(pivots)
            counts = np.bincount(cells, minlength=len(pivots))
            np.add.at(sums, cells, points)
            pivots = sums[counts > 0] / counts[counts > 0, None]
        return cls(pivots, single_cell.radius)

    def on_sphere(self, vectors: pa.Array, as_query: bool) -> np.ndarray:
        """Map vectors onto the unit sphere.

        Queries are normalised. Data rows are divided by `radius` and given an extra coordinate
        that brings them to unit norm.
        """
        points = _to_matrix(vectors, self.pivots.shape[1]).astype(float)
        if as_query:
            return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
        points /= self.radius
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return points

    def measure(
        self, batches: Iterator[pa.RecordBatch], as_query: bool
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield bounded batches of rows with their distances to all pivots."""
        batch_size = _SCORES_PER_BATCH // max(self.pivots.shape) + 1
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                rows = batch.slice(start, batch_size)
                yield rows, _pairwise_distances(
                    self.on_sphere(rows["vector"], as_query), self.pivots
                )

    def assign(self, vectors: DataFrame, as_query: bool) -> DataFrame:
        """Add each row's `cell` and its `distance` to that cell's pivot."""

        def assign_nearest_pivot(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, distances in self.measure(batches, as_query):
                rows = rows.append_column("cell", pa.array(distances.argmin(axis=1)))
                yield rows.append_column("distance", pa.array(distances.min(axis=1)))

        return vectors.mapInArrow(
            assign_nearest_pivot,
            "vec_id long, vector array<long>, cell long, distance double",
        )


@dataclass(frozen=True)
class PruningBounds:
    """Distance bounds for the query cells, derived from cell statistics and ordered by group.

    Every query in `cells[i]` is within `spread[i]` of its pivot and within `reach[i]` of its
    k-th nearest neighbour. Group g starts at index `group_starts[g]`.
    """

    cells: np.ndarray
    spread: np.ndarray
    reach: np.ndarray
    apart: np.ndarray
    group_starts: np.ndarray
    query_blocks: list[int]
    data_blocks: list[int]

    def group_of_cells(self) -> list[int]:
        """Return the query group of each cell."""
        groups = np.zeros(self.apart.shape[1], int)
        indices = np.arange(len(self.cells))
        groups[self.cells] = np.searchsorted(self.group_starts, indices, "right") - 1
        return groups.tolist()

    def needed(self, distances: np.ndarray) -> np.ndarray:
        """Return a (data row, query group) candidate mask from the rows' distances to all pivots.

        A row is pruned for a cell if it is too far from the cell's pivot, or too far beyond the
        hyperplane that separates that pivot from its own.
        """
        own_cells = distances.argmin(axis=1)
        cell_distances = distances[:, self.cells]
        in_ball = cell_distances <= self.spread + self.reach + _BOUND_TOLERANCE
        squared_distance_gap = (
            cell_distances**2 - distances.min(axis=1, keepdims=True) ** 2
        )
        near_plane = (
            squared_distance_gap
            <= 2 * (self.apart.T[own_cells] + _BOUND_TOLERANCE) * self.reach
            + _BOUND_TOLERANCE
        )
        return np.logical_or.reduceat(in_ball & near_plane, self.group_starts, axis=1)


def _compute_bounds(
    pivots: np.ndarray,
    queries: DataFrame,
    data: DataFrame,
    k: int,
    layout: SearchLayout,
) -> PruningBounds | None:
    """Compute pruning bounds from rows assigned to cells, or return None if there are no queries.

    Only aggregates and at most k + 1 distances per cell are collected to the driver.
    """
    agg_exprs = count("*").alias("rows"), F.max("distance").alias("spread")
    query_stats = queries.groupBy("cell").agg(*agg_exprs).toArrow()
    if not len(query_stats):
        return None
    pivot_distances = _pairwise_distances(pivots, pivots)
    query_stats = query_stats.take(
        _nearest_neighbour_order(pivot_distances, query_stats["cell"].to_numpy())
    )
    query_cells, n_queries, query_radii = (
        column.to_numpy() for column in query_stats.columns
    )
    cell_distances = pivot_distances[query_cells]

    # Keep k + 1 ids because one of them may be the query's own.
    nearest_per_id = data.groupBy("vec_id").agg(
        F.min(struct("distance", "cell")).alias("place")
    )
    nearest_per_cell = get_top_n_per_group(
        nearest_per_id.select("place.*"), ["cell"], ["distance"], k + 1
    ).toArrow()
    upper_bounds = (
        cell_distances[:, nearest_per_cell["cell"].to_numpy()]
        + nearest_per_cell["distance"].to_numpy()
    )
    search_radii = query_radii + (
        np.partition(upper_bounds, k, axis=1)[:, k]
        if len(nearest_per_cell) > k
        else np.inf
    )

    data_stats = data.groupBy("cell").agg(*agg_exprs).toArrow()
    data_cells, n_data, data_radii = (
        column.to_numpy() for column in data_stats.columns
    )
    overlaps = (
        cell_distances[:, data_cells] - data_radii
        <= (query_radii + search_radii)[:, None] + _BOUND_TOLERANCE
    )
    group_ids = lengths_to_offsets(n_queries)[:-1] // layout.queries_per_tile
    group_starts = np.unique(group_ids, return_index=True)[1]
    query_rows = np.add.reduceat(n_queries, group_starts)
    data_rows = np.logical_or.reduceat(overlaps, group_starts) @ n_data
    query_blocks = np.maximum(np.round(query_rows / layout.queries_per_tile), 1).astype(
        int
    )
    data_blocks = data_rows // layout.data_per_tile + 1
    return PruningBounds(
        query_cells,
        query_radii,
        search_radii,
        cell_distances,
        group_starts,
        query_blocks.tolist(),
        data_blocks.tolist(),
    )


def plan_tiles(
    queries: DataFrame, data: DataFrame, k: int, layout: SearchLayout
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and data to their tiles, keyed by `group`, `query_block`, `data_block`."""
    # Ties go to the smaller id, so only the first k + 1 duplicates of a vector can be returned.
    candidates = get_top_n_per_group(
        data.distinct(), ["vector"], ["vec_id"], k + 1
    ).drop("rank")
    queries = materialize(queries.distinct())
    data = materialize(candidates)
    voronoi = Voronoi.fit(queries, data, layout)
    assigned_queries = voronoi.assign(queries, as_query=True)
    bounds = _compute_bounds(
        voronoi.pivots,
        assigned_queries,
        voronoi.assign(data, as_query=False),
        k,
        layout,
    )
    if bounds is None:
        tile_columns = dict.fromkeys(["group", "query_block", "data_block"], lit(0))
        return queries.withColumns(tile_columns), data.limit(0).withColumns(
            tile_columns
        )

    def route_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, distances in voronoi.measure(batches, as_query=False):
            is_candidate = bounds.needed(distances)
            groups = ragged_to_list_array(
                is_candidate.nonzero()[1], lengths_to_offsets(is_candidate.sum(axis=1))
            )
            yield rows.append_column("groups", groups)

    def lookup(values: list[int], index_col: str) -> Column:
        return expr(f"BIGINT(array({', '.join(map(str, values))})[INT({index_col})])")

    def assign_blocks(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        block_counts = {
            "query_block": bounds.query_blocks,
            "data_block": bounds.data_blocks,
        }
        return df.select(
            "vec_id",
            "vector",
            "group",
            pmod(
                xxhash64("vec_id", "vector"), lookup(block_counts[hashed_col], "group")
            ).alias(hashed_col),
            explode(
                sequence(lit(0), lookup(block_counts[exploded_col], "group") - 1)
            ).alias(exploded_col),
        )

    grouped_queries = assigned_queries.withColumn(
        "group", lookup(bounds.group_of_cells(), "cell")
    )
    routed_data = data.mapInArrow(
        route_to_groups, "vec_id long, vector array<long>, groups array<long>"
    )
    return (
        assign_blocks(grouped_queries, "query_block", "data_block"),
        assign_blocks(
            routed_data.withColumn("group", explode("groups")),
            "data_block",
            "query_block",
        ),
    )


def _search_tile(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return the top-k candidates for each query within a single tile."""
    hit_tables = [_HITS_ARROW_SCHEMA.empty_table()]
    if len(queries) and len(data):
        data = data.sort_by("vec_id")
        data_ids, id_starts = np.unique(data["vec_id"].to_numpy(), return_index=True)
        data_matrix = _to_matrix(data["vector"])
        query_matrix = _to_matrix(queries["vector"], data_matrix.shape[1])[
            :, : data_matrix.shape[1]
        ]
        # Doubles multiply much faster, and are exact as long as every sum stays below 2 ** 53.
        if (
            math.prod(
                np.linalg.norm(matrix, axis=1).max()
                for matrix in (query_matrix, data_matrix)
            )
            < 2**52
        ):
            query_matrix, data_matrix = query_matrix.astype(float), data_matrix.astype(
                float
            )
        batch_size = _SCORES_PER_BATCH // len(data_matrix) + 1
        for start in range(0, len(query_matrix), batch_size):
            scores = _inner_products(
                query_matrix[start : start + batch_size], data_matrix
            )
            if len(data_ids) < len(data_matrix):
                scores = np.maximum.reduceat(scores, id_starts, axis=1)
            hit_tables.append(
                _select_top_hits(
                    queries["vec_id"][start : start + batch_size].to_numpy(),
                    data_ids,
                    scores,
                    k,
                )
            )
    return pa.concat_tables(hit_tables)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using Python integers where int64 could overflow."""
    scores = left @ right.T
    if scores.dtype == np.int64:
        may_overflow = (
            np.outer(*(np.linalg.norm(matrix, axis=1) for matrix in (left, right)))
            >= 2**62
        )
        for row in np.flatnonzero(may_overflow.any(axis=1)):
            scores = scores.astype(object, copy=False)
            scores[row, may_overflow[row]] = right[may_overflow[row]].astype(
                object
            ) @ left[row].astype(object)
    return scores


def _select_top_hits(
    query_ids: np.ndarray, data_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Select the top k + 1 hits for each query, then drop self-matches."""
    n_hits = min(k + 1, len(data_ids))
    cutoff = np.partition(scores, -n_hits, axis=1)[:, [-n_hits]]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    max_ties = n_hits - is_above.sum(axis=1, keepdims=True)
    rows, columns = (
        is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= max_ties)
    ).nonzero()
    top_scores = scores[rows, columns]
    carry = np.zeros(len(rows), np.int64)
    if top_scores.dtype == object:
        carry = (top_scores + 2**63) >> 64
        top_scores = top_scores - (carry << 64)
        carry = pa.array(carry.tolist(), pa.decimal128(38))
    hits = [query_ids[rows], data_ids[columns], carry, top_scores.astype(np.int64)]
    return (
        pa.table(hits, _HITS_ARROW_SCHEMA.names)
        .cast(_HITS_ARROW_SCHEMA)
        .filter(hits[0] != hits[1])
    )


def _to_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    values, offsets = list_array_to_ragged(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = left @ (-2 * right.T)
    squared_distances += (left**2).sum(axis=1)[:, None]
    squared_distances += (right**2).sum(axis=1)
    return np.sqrt(
        np.maximum(squared_distances, 0, out=squared_distances), out=squared_distances
    )


def _nearest_neighbour_order(
    pivot_distances: np.ndarray, cells: np.ndarray
) -> list[int]:
    """Return indices into `cells` in greedy nearest-neighbour order, to keep groups compact."""
    distances = pivot_distances[np.ix_(cells, cells)]
    order = [int(cells.argmin())]
    while len(order) < len(cells):
        distances[:, order[-1]] = np.inf
        order.append(int(distances[order[-1]].argmin()))
    return order
