"""Near-duplicate detection using b-bit MinHash, a multi-index Hamming join and exact verification.

1. Compute a digest and a signature of each text's shingle set (Li and König, "b-Bit Minwise
   Hashing", 2010). Documents with identical sets are deduplicated to one representative.
2. Group all representatives with similar signatures using `find_hamming_groups`.
3. Re-read only the texts in those groups, and link them by comparing their full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    size,
    struct,
    to_json,
    xxhash64,
)

from reelmart.llm.arrays import (
    GOLDEN_RATIO,
    iter_chunk_bounds,
    list_array_to_ragged,
    matrix_to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    ragged_to_list_array,
)
from reelmart.llm.hamming import MultiIndex, find_hamming_groups
from reelmart.llm.linking import (
    SCREEN_ABOVE_BLOCKS,
    assign_tiles,
    find_components,
    link_tiles,
    with_roots,
)
from reelmart.llm.texts import Characters, map_texts
from reelmart.operators.joins import broadcast_if_small, splittable_join
from reelmart.operators.partitions import spread
from reelmart.operators.ranking import get_top_n_per_group
from reelmart.sources.scratch import materialize

DOCUMENTS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 500_000
_MAX_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for linking near-duplicate documents.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A document's shingle set
    holds its distinct runs of `shingle_words` words as 64-bit hashes. A shorter text forms a single
    shingle, and a text with no words has an empty set. Two non-empty sets are linked if their
    Jaccard similarity is at least `threshold`.

    A signature keeps `bits` bits (at most 8) from each of up to `max_hashes` MinHash values. The
    join's Hamming radius is chosen so that a pair exactly at the threshold exceeds it with
    probability `miss`. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss: float = 1e-4
    max_hashes: int = 160
    bits: int = 8

    def index(self) -> MultiIndex:
        """Return the multi-index layout of the signatures."""
        mismatch_prob = (1 - self.threshold) * (1 - 2**-self.bits)
        return MultiIndex.covering(mismatch_prob, self.miss, self.max_hashes)

    def links(self, overlap, total_size):
        """Check the Jaccard threshold exactly, given the intersection size and summed set sizes."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    def shingle_sets(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted shingle set as a ragged array."""
        characters = Characters.of(texts)
        code_points = characters.points
        lowercased = Characters(
            code_points | (code_points - ord("A") < 26).view(np.uint8) << 5,
            characters.offsets,
        )
        words = lowercased.words(
            (code_points != ord(" ")) & (code_points - ord("\t") > 4)
        )
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = words.grams(self.shingle_words)[
            concat_ranges(words.offsets[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = run_start_mask(shingles)
        is_new[offsets[:-1][counts > 0]] = True
        return shingles[is_new], lengths_to_offsets(is_new)[offsets]

    def linked_pairs(self, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tile's row pairs whose `shingles` meet the threshold. Implements `Matcher`."""
        shingles, offsets = list_array_to_ragged(rows["shingles"])
        tile_starts = np.flatnonzero(run_start_mask(rows["tile"].to_numpy())).tolist()
        for start, end in pairwise([*tile_starts, len(rows)]):
            set_offsets = offsets[start : end + 1]
            overlaps = _count_pairwise_intersections(
                shingles[set_offsets[0] : set_offsets[-1]], set_offsets
            )
            sizes = np.diff(set_offsets)
            left, right = np.triu(
                self.links(overlaps, sizes[:, None] + sizes), 1
            ).nonzero()
            yield left + start, right + start


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    documents_per_block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the connected component, and that document is kept. Null
    or blank texts have no shingles and are never linked. Rows with a null id are never linked and
    are always kept. Rows that share an id count as one document, which has the links of all its
    texts. Other columns are ignored.

    A large group of exact or near duplicates of one text takes linear time. So does a group whose
    members share a passage but have too much unique text to be linked. Only documents that neither
    rule resolves are compared pairwise with the rest of their group, in tiles of two blocks.
    """
    texts_df = documents.select(col("doc_id").cast("long").alias("id"), "text")
    sketches_df = materialize(
        spread(texts_df).select("id", inline(array(_compute_sketch(config))))
    )
    is_linkable = expr("n_shingles > 0 AND id IS NOT NULL")
    representatives_df = materialize(
        sketches_df.filter(is_linkable)
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("id").alias("id"), F.max("id").alias("last_id"))
    )
    duplicate_roots_df = representatives_df.filter("last_id > id").selectExpr(
        "digest", "id AS root"
    )
    exact_edges_df = (
        sketches_df.filter(is_linkable)
        .join(duplicate_roots_df, "digest")
        .selectExpr("id AS node", "root")
    )

    def find_isolated_members(members_df: DataFrame) -> DataFrame:
        sets_df = _with_shingle_sets(members_df, texts_df, config)
        return _find_isolated_ids(sets_df.withColumn("smallest", lit(0)), config)

    signatures_df = representatives_df.select("id", "signature")
    groups_df = find_hamming_groups(
        signatures_df, config.index(), documents_per_block, find_isolated_members
    )
    verified_edges_df = _verify_candidates(
        texts_df, groups_df, config, documents_per_block
    )
    roots_df = find_components(
        verified_edges_df.union(exact_edges_df).filter("node != root")
    )
    return with_roots(
        sketches_df.select("id", "n_shingles"), roots_df, "component_id"
    ).selectExpr(
        "id AS doc_id", "n_shingles", "component_id", "id <=> component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, unchanged.

    Rows that share a kept id are deduplicated to one whose text sorts first. All rows with a null
    id are kept.
    """
    duplicate_ids_df = broadcast_if_small(
        find_near_duplicates(documents, config)
        .groupBy("doc_id", "kept")
        .count()
        .filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    keyed_df = documents.select("doc_id", struct("*").alias("document"))
    deduped_df = keyed_df.join(duplicate_ids_df, "doc_id", "left_anti")
    if not (repeated_ids_df := duplicate_ids_df.filter("kept")).isEmpty():
        repeated_df = keyed_df.join(repeated_ids_df, "doc_id", "left_semi")
        order_by = ["document.text", to_json("document")]
        deduped_df = deduped_df.union(
            get_top_n_per_group(repeated_df, ["doc_id"], order_by, 1).drop("rank")
        )
    return deduped_df.select("document.*")


def _compute_sketch(config: SimilarityConfig) -> Column:
    """Build a struct of each text's `n_shingles`, 128-bit shingle set `digest` and `signature`."""
    index = config.index()
    multipliers = (
        mix64(np.arange(1, index.symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )

    def sketch_batch(texts: list[str]) -> pa.Array:
        shingles, offsets = config.shingle_sets(texts)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        hashes = mix64(shingles)
        digests = np.zeros((len(texts), 2), np.uint64)
        minhashes = np.zeros((len(texts), index.symbols), np.uint64)
        if len(starts):
            halves = hashes, mix64(shingles + GOLDEN_RATIO)
            digests[sizes > 0] = np.stack(
                [np.add.reduceat(half, starts) for half in halves], 1
            )
            odd_hashes = hashes.astype(np.uint32) | 1
            minhashes[sizes > 0] = np.stack(
                [np.minimum.reduceat(odd_hashes * m, starts) for m in multipliers], 1
            )
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes),
                pa.array([digest.tobytes() for digest in digests], pa.binary()),
                matrix_to_list_array(
                    index.pack(mix64(minhashes) >> (64 - config.bits))
                ),
            ],
            ["n_shingles", "digest", "signature"],
        )

    return map_texts(
        sketch_batch, "struct<n_shingles: long, digest: binary, signature: array<long>>"
    )


def _with_shingle_sets(
    members_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per member and non-empty text `version`, with `shingles` and their `size`."""

    def shingle_batch(batch: list[str]) -> pa.Array:
        shingles, offsets = config.shingle_sets(batch)
        return ragged_to_list_array(shingles.view(np.int64), offsets)

    return materialize(
        texts_df.join(broadcast_if_small(members_df), "id")
        .withColumn("version", xxhash64("text"))
        .dropDuplicates(["id", "version"])
        .select(
            *members_df.columns,
            "version",
            map_texts(shingle_batch, "array<long>").alias("shingles"),
        )
        .withColumn("size", size("shingles").cast("long"))
    ).filter("size > 0")


def _find_isolated_ids(sets_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find the ids that cannot be linked to another `node`, without generating pairs.

    A set's overlap is limited to the shingles that also occur in another node, and any other set
    has at least `smallest` shingles. This gives an upper bound on Jaccard similarity. If the bound
    is below the threshold, the set has no links.
    """
    set_cols = ["id", "version", "size", "smallest"]
    exploded_df = sets_df.select(
        *set_cols, "node", explode("shingles").alias("shingle")
    )
    shingles_df = exploded_df.groupBy("shingle").agg(
        expr("min(node) < max(node) AS is_common")
    )
    may_link = config.links(col("shared"), col("size") + greatest("shared", "smallest"))
    return broadcast_if_small(
        exploded_df.join(
            broadcast_if_small(shingles_df.filter("is_common")), "shingle", "left"
        )
        .groupBy(*set_cols)
        .agg(count("is_common").alias("shared"))
        .groupBy("id")
        .agg(bool_or(may_link).alias("may_link"))
        .filter("NOT may_link")
        .select("id")
    )


def _verify_candidates(
    texts_df: DataFrame,
    groups_df: DataFrame,
    config: SimilarityConfig,
    documents_per_block: int,
) -> DataFrame:
    """Return edges that connect all group members whose full shingle sets meet the threshold."""
    load_expr = (
        f"least(greatest(1 / {documents_per_block}, size / {SHINGLES_PER_BLOCK}), 1)"
    )
    sets_df = _with_shingle_sets(groups_df, texts_df, config).withColumn(
        "load", expr(load_expr)
    )

    centre_agg = F.max(struct("centrality", "id", "version")).alias("centre")
    large_groups_df = (
        sets_df.groupBy("group")
        .agg(F.sum("load").alias("blocks"), centre_agg)
        .filter("blocks > 2")
    )
    large_group_sets_df = sets_df.join(broadcast_if_small(large_groups_df), "group")
    centres_df = large_group_sets_df.filter(
        "id = centre.id AND version = centre.version"
    ).selectExpr("group", "id AS root", "shingles AS central", "size AS central_size")
    overlap = size(array_intersect("shingles", "central")).cast("long")
    centre_edges_df = broadcast_if_small(
        splittable_join(large_group_sets_df, centres_df, ["group"])
        .filter(config.links(overlap, col("size") + col("central_size")))
        .select("id", "version", "root")
    )

    members_df = sets_df.join(centre_edges_df, ["id", "version"], "left").selectExpr(
        "*", "root IS NOT NULL AS settled", "nvl(root, id) AS node"
    )
    expensive_groups_df = (
        members_df.groupBy("group")
        .agg(
            expr("sum(IF(settled, 0, load)) AS blocks"), F.min("size").alias("smallest")
        )
        .filter(f"blocks > {SCREEN_ABOVE_BLOCKS}")
    )
    if not expensive_groups_df.isEmpty():
        isolated_df = _find_isolated_ids(
            members_df.join(broadcast_if_small(expensive_groups_df), "group"), config
        )
        members_df = members_df.join(isolated_df, "id", "left_anti")
    tiled_df = assign_tiles(members_df).selectExpr("id AS node", "shingles", "tiles")
    pairwise_edges_df = link_tiles(tiled_df, config.linked_pairs)
    return pairwise_edges_df.union(centre_edges_df.select("id", "root"))


def _count_pairwise_intersections(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets in a ragged array.

    Multiplies a binary incidence matrix by its transpose, using only the elements that occur in
    more than one set.
    """
    num_sets = len(offsets) - 1
    order = np.argsort(shingles)
    starts = np.flatnonzero(run_start_mask(shingles[order]))
    counts = np.diff(starts, append=len(order))
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    set_indices = owners(offsets)[order]
    overlaps = np.zeros((num_sets, num_sets), np.int64)
    for start, end in iter_chunk_bounds(
        np.arange(len(starts) + 1) * num_sets, _MAX_CELLS_PER_BATCH
    ):
        incidence = np.zeros((end - start, num_sets), np.float32)
        chunk_counts = counts[start:end]
        incidence[
            owners(lengths_to_offsets(chunk_counts)),
            set_indices[concat_ranges(starts[start:end], chunk_counts)],
        ] = 1
        overlaps += (incidence.T @ incidence).astype(np.int64)
    return overlaps
