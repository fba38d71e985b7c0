"""Tests for near-duplicate grouping and the Hamming join against brute-force comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelmart.llm import duplicates, hamming, queries
from reelmart.llm.duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from reelmart.llm.hamming import MultiIndex, find_hamming_groups
from reelmart.llm.linking import assign_tiles, find_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    words,
)
from tests.support import data_folder

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(texts: dict) -> set[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles[doc_id] = set(zip(tokens, tokens[1:], tokens[2:])) or (
            {tuple(tokens)} - {()}
        )
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingles.items(), 2)
        if a and b and 185 * len(a & b) >= 85 * (len(a) + len(b))
    ]
    roots = find_connected_components(shingles, edges)
    return {
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in shingles
    }


def test_clusters_chains_threshold_ties_and_edge_cases_match_brute_force(spark):
    original = words(150, 1)
    chain_source = words(260, 2)
    cluster = [apply_random_edits(original, seed % 6, seed) for seed in range(150)]
    chain = [chain_source[start : start + 100] for start in range(0, 160, 6)]
    at_and_below_threshold = [words(22, 3), words(19, 3), words(102, 4), words(86, 4)]
    shared_passage = [words(80, 5) + words(seed % 30, seed) for seed in range(100, 160)]
    long_docs = [words(80_000, 6), apply_random_edits(words(80_000, 6), 100, 6)]
    word_lists = [
        *cluster,
        *chain,
        *at_and_below_threshold,
        *shared_passage,
        *long_docs,
    ]
    normalization_cases = [
        "ÉTÉ b",
        "été b",
        "ONE",
        "One\ttwo\x0bthree",
        "one two three",
        "two one three",
    ]
    texts = dict(
        enumerate(
            [
                *map(" ".join, word_lists),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *normalization_cases,
            ],
            -20,
        )
    )
    groups_df = find_near_duplicates(
        documents(spark, texts.items()), TRIGRAM_SIMILARITY, documents_per_block=16
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        brute_force_deduplicate(texts)
    )


def test_prunes_candidates_that_only_share_a_passage_without_losing_matches(
    spark, monkeypatch
):
    candidate_ids = []

    def spy_assign_tiles(members_df):
        candidate_ids.append(
            {
                doc_id
                for doc_id, in members_df.filter("NOT settled").select("id").collect()
            }
        )
        return assign_tiles(members_df)

    for module in (hamming, duplicates):
        monkeypatch.setattr(module, "assign_tiles", spy_assign_tiles)
        monkeypatch.setattr(module, "SCREEN_ABOVE_BLOCKS", 0)
    dissimilar = [words(70, 1) + words(40, seed) for seed in range(100, 250)]
    near_threshold = [words(100, 2) + words(13, seed) for seed in range(300, 400)]
    edited_copies = [
        apply_random_edits(text, seed % 4, seed)
        for seed, text in enumerate(dissimilar[:20] + near_threshold[:20])
    ]
    chain = [
        words(70, 1) + words(200, 3)[start : start + 40] for start in range(0, 160, 7)
    ]
    texts = dict(
        enumerate(map(" ".join, [*dissimilar, *near_threshold, *edited_copies, *chain]))
    )
    groups_df = find_near_duplicates(
        documents(spark, texts.items()), TRIGRAM_SIMILARITY, documents_per_block=16
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        brute_force_deduplicate(texts)
    )
    signature_candidates, shingle_candidates = candidate_ids
    assert signature_candidates.isdisjoint(
        range(20, 150)
    ) and shingle_candidates.isdisjoint(range(170, 250))


def test_query_matches_brute_force_on_sample_data(spark):
    data_dir = data_folder("sf0.01")
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.duplicate_components(spark, data_dir).collect()
    assert set(map(tuple, actual)) == brute_force_deduplicate(texts)


def test_signatures_of_pairs_at_threshold_are_within_hamming_radius(spark):
    word_lists = (words(count, seed) for seed in range(20_000) for count in (22, 19))
    df = documents(spark, enumerate(map(" ".join, word_lists)))
    signatures = df.select(
        "doc_id", duplicates._compute_sketch(TRIGRAM_SIMILARITY)["signature"]
    ).toArrow()
    packed = np.array(signatures.sort_by("doc_id")[1].to_pylist())
    distances = (packed[::2].view(np.uint8) != packed[1::2].view(np.uint8)).sum(axis=1)
    index = TRIGRAM_SIMILARITY.index()
    assert distances.mean() == pytest.approx(0.15 * index.symbols, rel=0.02)
    assert (distances > index.radius).mean() <= 3 * TRIGRAM_SIMILARITY.miss


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text_a = random_text(100, 1)
    text_b = random_text(100, 2)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a + " more"),
        (None, text_a),
        (5, None),
        (6, None),
    ]
    rows += [(3, text_b), (3, "another version"), (4, text_b)]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(1, text_a), (None, text_a), (5, None), (6, None), (3, "another version")]
    )


def test_deduplicating_large_cluster_needs_few_signature_lookups_per_document(
    spark, monkeypatch
):
    tile_inputs = []
    monkeypatch.setattr(
        hamming,
        "assign_tiles",
        lambda members_df: tile_inputs.append(members_df) or assign_tiles(members_df),
    )
    cluster = [[*words(150, 1), f"ending{i}"] for i in range(300)]
    non_duplicates = [words(150, 1)[start : start + 85] for start in range(0, 66, 13)]
    non_duplicates += [words(150, 1) + words(110, seed) for seed in range(10, 30)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, enumerate(map(" ".join, cluster + non_duplicates)))
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        *range(300, 326),
    ]
    assert 0 < tile_inputs[0].count() < 3 * 326


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("errors", [1, 2])
def test_hamming_join_finds_all_pairs_within_radius(spark, errors, monkeypatch):
    monkeypatch.setattr(hamming, "HOT_SAMPLE_RATE", 2)
    index = MultiIndex(chunks=3, width=4 + errors, errors=errors)
    symbols = np.random.default_rng(errors).choice(
        [0, 1, 128, 255], (300, index.symbols)
    )
    # Worst case: mismatches spread evenly across chunks, first at the radius and then one beyond it.
    mismatch_mask = np.arange(index.symbols) % index.width <= errors
    symbols[:4] = [[7], [7], [9], [9]]
    symbols[1, 1:] += mismatch_mask[1:]
    symbols[3] += mismatch_mask
    symbols[200:, : index.width] = 5
    within_radius = (symbols[:, None] != symbols).sum(axis=2) <= index.radius
    roots = find_connected_components(range(300), zip(*within_radius.nonzero()))
    expected = {
        node: root for node, root in roots.items() if within_radius[node].sum() > 1
    }
    assert expected[1] == 0 and 3 not in expected and len(set(expected.values())) > 5

    rows = list(enumerate(index.pack(symbols).tolist()))
    signatures_df = spark.createDataFrame(rows, "id long, signature array<long>")
    groups_df = find_hamming_groups(
        signatures_df, index, signatures_per_block=8
    ).select("id", "group")
    assert dict(groups_df.collect()) == expected


def test_cluster_is_tiled_once_when_multiple_buckets_contain_non_members(
    spark, monkeypatch
):
    tile_inputs = []
    monkeypatch.setattr(
        hamming,
        "assign_tiles",
        lambda members_df: tile_inputs.append(members_df) or assign_tiles(members_df),
    )
    index = MultiIndex(chunks=6, width=5)
    symbols = np.full((207, index.symbols), 7)
    symbols[:200, 0] = np.arange(200)
    # Six non-members each share one chunk with the cluster. The last row matches only member 199.
    for chunk in range(index.chunks):
        symbols[200 + chunk, np.arange(index.symbols) // index.width != chunk] = (
            210 + chunk
        )
    symbols[[[199], [206]], np.arange(1, index.symbols, index.width)] = 230
    symbols[206, 2 :: index.width] = 240
    symbols[206, -index.width :] = symbols[199, -index.width :] = 7
    symbols[206, [3, 8]] = 240
    within_radius = (symbols[:, None] != symbols).sum(axis=2) <= index.radius
    assert within_radius[206].nonzero()[0].tolist() == [199, 206]

    rows = list(enumerate(index.pack(symbols).tolist()))
    signatures_df = spark.createDataFrame(rows, "id long, signature array<long>")
    groups_df = find_hamming_groups(
        signatures_df, index, signatures_per_block=32
    ).select("id", "group")
    assert dict(groups_df.collect()) == dict.fromkeys([*range(200), 206], 0)
    assert tile_inputs[0].count() < 2 * len(rows)


def test_already_linked_members_are_not_compared_with_each_other(spark):
    members_df = spark.range(5_000).selectExpr(
        "id", "0L AS group", "id > 2 AS settled", "0.01D AS load"
    )
    tiles = dict(assign_tiles(members_df).select("id", "tiles").collect())
    assert all(
        len(tiles[member_id]) == 1 and tiles[member_id][0] in tiles[0]
        for member_id in range(3, 5_000)
    )
    assert max(Counter(sum(tiles.values(), [])).values()) < 200


def test_connected_components_match_in_single_task_and_iterative_modes(spark):
    edges = np.random.default_rng(0).integers(0, 200, (150, 2)).tolist()
    expected = {
        node: root
        for node, root in find_connected_components(range(200), edges).items()
        if node != root
    }
    edges_df = spark.createDataFrame(edges, "node long, root long")
    assert dict(find_components(edges_df).collect()) == expected
    assert dict(find_components(edges_df, edges_per_task=10).collect()) == expected
