"""A multi-index Hamming self-join (Norouzi et al., "Fast Search in Hamming Space", 2012).

A signature is an array of chunks, each a long that packs several one-byte symbols. The Hamming
distance between two signatures is the number of differing symbols. By the pigeonhole principle,
two signatures within `radius` have a chunk with at most `errors` differences. Each chunk is
therefore indexed once for every combination of `errors` masked symbols, which guarantees that
every pair within the radius shares a bucket.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from reelmart.llm.arrays import (
    iter_chunk_bounds,
    list_array_to_ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from reelmart.llm.linking import (
    SCREEN_ABOVE_BLOCKS,
    assign_tiles,
    find_components,
    link_tiles,
    with_roots,
)
from reelmart.operators.joins import broadcast_if_small, splittable_join
from reelmart.operators.partitions import repartition_by_keys
from reelmart.sources.scratch import materialize

SIGNATURES_PER_BLOCK = 512
# Hot buckets are detected by sampling rows. This only affects load balancing: any bucket outside
# the MAX_HOT_BUCKETS largest is a tiny fraction of the index.
HOT_SAMPLE_RATE = 64
HOT_SAMPLE_HITS = 8
MAX_HOT_BUCKETS = 100_000
# A bucket is pooled if one component outnumbers its other members by this factor, and at least
# 1 / POOL_RATIO of that component is in the bucket. A long chain of small buckets is therefore
# never pooled.
POOL_RATIO = 8
_PAIRS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class MultiIndex:
    """An index over `chunks` chunks of `width` symbols, allowing `errors` mismatches per chunk."""

    chunks: int
    width: int
    errors: int = 1

    @classmethod
    def covering(
        cls,
        mismatch_prob: float,
        max_miss_prob: float,
        max_symbols: int,
        errors: int = 1,
    ) -> "MultiIndex":
        """Return the most selective index within `max_symbols` that meets the recall target.

        A pair whose symbols each differ with probability `mismatch_prob` falls outside the radius
        with probability at most `max_miss_prob`.
        """
        for width in range(8, errors, -1):
            for chunks in range(1, max_symbols // width + 1):
                index = cls(chunks, width, errors)
                n = index.symbols
                missed_distances = range(index.radius + 1, n + 1)
                tail_probs = (
                    math.comb(n, d) * mismatch_prob**d * (1 - mismatch_prob) ** (n - d)
                    for d in missed_distances
                )
                if sum(tail_probs) <= max_miss_prob:
                    return index
        raise ValueError(f"{max_symbols} symbols are too few for so low a similarity")

    @property
    def symbols(self) -> int:
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        """The maximum distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.errors + 1) - 1

    def pack(self, symbols: np.ndarray) -> np.ndarray:
        """Pack each row of one-byte symbols into `chunks` longs."""
        padded = np.zeros((len(symbols), self.chunks, 8), np.uint8)
        padded[:, :, : self.width] = symbols.reshape(
            len(symbols), self.chunks, self.width
        )
        return padded.view("<i8")[:, :, 0]

    def routes(self, signatures: DataFrame) -> DataFrame:
        """Return one row per part of each chunk, covering the masks from `first` to `last`.

        Those masks leave that part intact, so all members of any of their buckets have the same
        `route` key and can be co-located before the buckets are exploded.
        """
        masks_by_part = self._masks_by_part()
        ends = list(accumulate(map(len, masks_by_part.values())))
        part_structs = [
            f"struct({part_mask}L, {start}, {end - 1})"
            for part_mask, start, end in zip(masks_by_part, [0, *ends], ends)
        ]
        return (
            signatures.select("id", posexplode("signature").alias("place", "chunk"))
            .selectExpr(
                "*", f"inline(array({', '.join(part_structs)})) AS (kept, first, last)"
            )
            .selectExpr(
                "* EXCEPT (kept)", "xxhash64(place, first, chunk & kept) AS route"
            )
        )

    def buckets(self, routes: DataFrame) -> DataFrame:
        """Explode `routes` into one row per mask, with its bucket key in `group`."""
        exploded = routes.withColumn("mask", explode(sequence("first", "last")))
        return exploded.withColumn("group", self.bucket("mask"))

    def bucket(self, mask: str) -> Column:
        """Return the bucket key of the `chunk` at `place`, given the column of mask indices."""
        mask_literals = ", ".join(
            f"{bitmask}L" for bitmask in chain(*self._masks_by_part().values())
        )
        return expr(f"xxhash64(place, {mask}, chunk & array({mask_literals})[{mask}])")

    def is_close(self, left: str, right: str) -> Column:
        """Return whether two signature columns are within the radius of each other."""
        mismatch_exprs = (
            f"int(shiftright(a ^ b, {8 * position}) & 255 != 0)"
            for position in range(self.width)
        )
        chunk_distances = (
            f"zip_with({left}, {right}, (a, b) -> {' + '.join(mismatch_exprs)})"
        )
        return expr(
            f"aggregate({chunk_distances}, 0, (total, n) -> total + n) <= {self.radius}"
        )

    def close_pairs(self, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """A `Matcher` yielding same-tile row pairs from different nodes within the radius."""
        symbols = (
            list_array_to_ragged(rows["signature"])[0]
            .view(np.uint8)
            .reshape(len(rows), -1)
        )
        tiles = rows["tile"].to_numpy()
        run_ids = np.cumsum(
            run_start_mask(tiles) | run_start_mask(rows["node"].to_numpy())
        )
        next_node_starts = np.searchsorted(run_ids, run_ids, "right")
        candidate_counts = np.searchsorted(tiles, tiles, "right") - next_node_starts
        for start, end in iter_chunk_bounds(
            lengths_to_offsets(candidate_counts), _PAIRS_PER_BATCH
        ):
            left = np.repeat(np.arange(start, end), candidate_counts[start:end])
            right = concat_ranges(
                next_node_starts[start:end], candidate_counts[start:end]
            )
            mismatches = (
                symbols.take(left, axis=0) != symbols.take(right, axis=0)
            ).view(np.uint64)
            within_radius = np.bitwise_count(mismatches).sum(axis=1) <= self.radius
            yield left[within_radius], right[within_radius]

    def _masks_by_part(self) -> dict[int, list[int]]:
        """Group masks by the first of a chunk's `errors` + 1 parts that they leave intact."""

        def build_byte_mask(positions) -> int:
            mask_bytes = bytes(255 * (position in positions) for position in range(8))
            return int.from_bytes(mask_bytes, "little", signed=True)

        positions = range(self.width)
        parts = [
            set(positions[part :: self.errors + 1]) for part in range(self.errors + 1)
        ]
        masks: dict[int, list[int]] = {}
        for masked_positions in combinations(positions, self.errors):
            intact_part = next(
                part for part in parts if part.isdisjoint(masked_positions)
            )
            masks.setdefault(build_byte_mask(intact_part), []).append(
                ~build_byte_mask(masked_positions)
            )
        return masks


def find_hamming_groups(
    signatures: DataFrame,
    index: MultiIndex,
    signatures_per_block: int = SIGNATURES_PER_BLOCK,
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Find connected components of (`id`, `signature`) rows, linking pairs within `index.radius`.

    Returns `id`, `group` (the component's smallest id) and `centrality`, which grows with the sizes
    of the row's buckets. Rows without a match are omitted. No pair within the radius is missed.

    The first pass compares each row with the smallest id in each of its buckets, which connects a
    cluster of near-duplicates in linear time. The second compares all cross-component pairs in the
    buckets that still span multiple components.

    Callers with information beyond the signatures can `prefilter` the largest of these buckets.
    The callback receives each member's `id` and its current component as `node`, and returns the
    ids that need no further linking.
    """
    members = materialize(_find_shared_buckets(signatures, index))
    pivot_signatures = signatures.selectExpr(
        "id AS pivot", "signature AS pivot_signature"
    )
    pivot_components = find_components(
        members.filter("id != pivot")
        .select("id", "pivot")
        .distinct()
        .join(pivot_signatures, "pivot")
        .join(signatures, "id")
        .filter(index.is_close("signature", "pivot_signature"))
        .selectExpr("id AS node", "pivot AS root")
    )

    labelled_members = materialize(
        with_roots(members.select("id", "group"), pivot_components, "node")
    )
    mixed_members = _find_mixed_buckets(labelled_members, pivot_components)
    if prefilter:
        mixed_members = _prefilter_members(
            mixed_members, signatures_per_block, prefilter
        )
    mixed_members = mixed_members.withColumn("load", lit(1 / signatures_per_block))
    candidates = (
        assign_tiles(mixed_members)
        .join(signatures, "id")
        .select("node", "signature", "tiles")
    )
    roots = find_components(
        pivot_components.union(link_tiles(candidates, index.close_pairs))
    )

    group_assignments = roots.selectExpr(
        "explode(array(node, root)) AS id", "root AS group", "0L AS size"
    )
    return (
        group_assignments.union(members.selectExpr("id", "NULL", "size"))
        .groupBy("id")
        .agg(F.min("group").alias("group"), F.sum("size").alias("centrality"))
        .filter("group IS NOT NULL")
    )


def _find_mixed_buckets(
    labelled_members: DataFrame, pivot_components: DataFrame
) -> DataFrame:
    """Return members of multi-component buckets, marking the dominant component as `settled`.

    A large cluster fills nearly identical buckets under every mask, and a single outlier makes a
    bucket mixed. Such buckets are pooled into one `group`, which deduplicates the cluster's members
    and the outliers.
    """
    dominant_node = F.max(struct("count", "node"))["node"].alias("main")
    count_exprs = expr("max(count) AS of_main"), expr(
        "sum(count) - max(count) AS others"
    )
    component_members = pivot_components.selectExpr("node AS id", "root AS main")
    component_sizes = component_members.groupBy("main").agg(
        expr("count(*) + 1 AS crowd")
    )
    node_counts = labelled_members.groupBy("group", "node").count()
    mixed_buckets = (
        node_counts.groupBy("group")
        .agg(dominant_node, *count_exprs)
        .filter("others > 0")
    )
    buckets = materialize(
        splittable_join(mixed_buckets, component_sizes, ["main"], "left").selectExpr(
            "group",
            "main",
            f"of_main >= greatest(others * {POOL_RATIO}, crowd / {POOL_RATIO}) AS is_pooled",
        )
    )
    bucket_members = labelled_members.join(buckets, "group").filter(
        "NOT is_pooled OR node != main"
    )
    pooled_roots = broadcast_if_small(
        buckets.filter("is_pooled").select("main").distinct()
    )
    pooled_members = component_members.join(pooled_roots, "main", "left_semi")
    return materialize(
        bucket_members.selectExpr(
            "id", "IF(is_pooled, xxhash64(main), group) AS group", "node", "main"
        )
        .union(
            pooled_members.selectExpr(
                "explode(array(id, main))", "xxhash64(main)", "main node", "main"
            )
        )
        .distinct()
        .selectExpr("id", "group", "node", "node = main AS settled")
    )


def _prefilter_members(
    members: DataFrame,
    signatures_per_block: int,
    prefilter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Drop the ids returned by `prefilter` from groups with many unsettled members."""
    unsettled_counts = members.filter("NOT settled").groupBy("group").count()
    large_groups = unsettled_counts.filter(
        col("count") > SCREEN_ABOVE_BLOCKS * signatures_per_block
    )
    if large_groups.isEmpty():
        return members
    large_groups = broadcast_if_small(large_groups)
    large_group_members = members.join(large_groups, "group", "left_semi")
    remaining = large_group_members.join(
        prefilter(large_group_members.select("id", "node").distinct()),
        "id",
        "left_anti",
    )
    return materialize(
        members.join(large_groups, "group", "left_anti").unionByName(remaining)
    )


def _find_shared_buckets(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return members of non-singleton buckets, with each bucket's `pivot` and approximate `size`.

    The index is shuffled once, by route. To handle skew, hot routes are split into their buckets
    first. Hot buckets take `pivot` and `size` from the sample and are salted by id, so no single
    task processes an entire hot bucket.
    """
    sample = index.routes(
        signatures.filter(f"pmod(xxhash64(id), {HOT_SAMPLE_RATE}) = 0")
    )
    hot_routes = _find_hot_keys(sample, "route").selectExpr("route", "true AS is_split")
    split_masks_expr = "explode(sequence(first, IF(is_split, last, first))) AS first"
    salted_routes = (
        index.routes(signatures)
        .join(hot_routes, "route", "left")
        .selectExpr("* EXCEPT (first)", split_masks_expr)
        .withColumn("group", when(col("is_split"), index.bucket("first")))
        .join(_find_hot_keys(index.buckets(sample), "group"), "group", "left")
        .selectExpr(
            "* EXCEPT (route, is_split, group, last)",
            "IF(is_split, first, last) AS last",
            "hash(route, group, IF(hits > 0, id, NULL)) AS task",
        )
    )
    bucket_window = Window.partitionBy("group", "task")
    return (
        index.buckets(repartition_by_keys(salted_routes, "task"))
        .select(
            "id",
            "group",
            coalesce("hot_pivot", F.min("id").over(bucket_window)).alias("pivot"),
            coalesce(
                col("hits") * HOT_SAMPLE_RATE, count("*").over(bucket_window)
            ).alias("size"),
        )
        .filter("size > 1")
    )


def _find_hot_keys(sample: DataFrame, key: str) -> DataFrame:
    return broadcast(
        sample.groupBy(key)
        .agg(F.min("id").alias("hot_pivot"), count("*").alias("hits"))
        .filter(f"hits >= {HOT_SAMPLE_HITS}")
        .orderBy(desc("hits"), key)
        .limit(MAX_HOT_BUCKETS)
    )
