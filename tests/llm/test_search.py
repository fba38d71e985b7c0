"""Tests that the Voronoi k-NN join matches brute-force search exactly and prunes candidates."""

import numpy as np
import pytest

from reelmart.llm import queries
from reelmart.llm.search import SearchLayout, plan_tiles, quantize, top_k
from reelmart.registry import load_sql
from tests.support import connect_duckdb, data_folder

SMALL_LAYOUT = SearchLayout(
    pivots=24, sample_rows=400, queries_per_tile=8, data_per_tile=64
)


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, vector array<long>")
    return df.selectExpr("*", "'extra' AS cell", "'extra' AS score")


def brute_force_knn(query_rows: list, data_rows: list, k: int) -> list[tuple]:
    neighbours = []
    for query_id in {vec_id for vec_id, _ in query_rows}:
        best_scores = {}
        for query_vector in (
            vector for vec_id, vector in query_rows if vec_id == query_id
        ):
            for vec_id, vector in data_rows:
                score = sum(a * b for a, b in zip(query_vector, vector))
                best_scores[vec_id] = max(score, best_scores.get(vec_id, score))
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in best_scores.items()
            if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        ]
    return sorted(neighbours)


def clustered() -> np.ndarray:
    noise = np.random.default_rng(0).integers(-9, 10, (600, 12))
    return 1_000 * np.eye(12, dtype=int)[np.arange(600) % 12] + noise


MATRICES = {
    "clustered": clustered(),
    "flat with uneven norms": np.random.default_rng(1).integers(-99, 100, (600, 2)),
    "ties, copies and zeros": np.random.default_rng(2).integers(-1, 2, (600, 3)),
    "beyond doubles": 2**30 + np.random.default_rng(3).integers(0, 3, (100, 4)),
}


@pytest.mark.parametrize("kind", MATRICES)
def test_neighbours_match_brute_force(spark, kind):
    rows = list(enumerate(MATRICES[kind].tolist()))
    neighbours_df = top_k(
        make_vectors_df(spark, rows[::7]), make_vectors_df(spark, rows), 5, SMALL_LAYOUT
    )
    assert sorted(map(tuple, neighbours_df.collect())) == brute_force_knn(
        rows[::7], rows, 5
    )


def test_clustered_data_is_replicated_to_few_query_groups(spark):
    rows = list(enumerate(clustered().tolist()))
    query_df, data_df = (
        make_vectors_df(spark, subset).select("vec_id", "vector")
        for subset in (rows[::7], rows)
    )
    _, tiled_data_df = plan_tiles(query_df, data_df, 5, SMALL_LAYOUT)
    assignments = tiled_data_df.select("vec_id", "group").distinct().collect()
    assert len({group for _, group in assignments}) >= 8 and len(assignments) < 3 * len(
        rows
    )


def test_handles_ragged_duplicate_and_null_rows(spark):
    rows = [(1, [1, 2, 3]), (2, [5]), (2, [5]), (2, [0, 9]), (3, []), (4, [-1, -1])]
    df = make_vectors_df(spark, [*rows, (None, [9, 9]), (5, None)])
    assert sorted(map(tuple, top_k(df, df, 5).collect())) == brute_force_knn(
        rows, rows, 5
    )


def test_empty_queries_or_data_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    assert (
        top_k(empty_df, non_empty_df, 5).collect()
        == top_k(non_empty_df, empty_df, 5).collect()
        == []
    )


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    invalid_vectors = [None, [None], [float("nan")], [1.0, float("-inf")], [3e38]]
    rows = list(enumerate([[0.5, -0.001, 0.999], *invalid_vectors]))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert quantize(df, 256).collect() == [(0, [128, -1, 255])]


def test_large_magnitude_vectors_rank_correctly_when_scores_overflow(spark):
    embeddings = [[0.5, 0.25], [0.25, -0.5], [2e7, 0.0], [2.0**54, 1.0], [2.0**54, 2.0]]
    embeddings += [
        [2.0**54, 3.0],
        [-(2.0**55), 0.0],
        [2.0**40, 2.0**40],
        [2.0**40, -(2.0**40)],
    ]
    df = spark.createDataFrame(
        enumerate(embeddings), "vec_id long, embedding array<float>"
    )
    rows = [
        (vec_id, [int(256 * x) for x in vector])
        for vec_id, vector in enumerate(embeddings)
    ]
    expected = [
        (*hit, score if -(2**63) <= score < 2**63 else None)
        for *hit, score in brute_force_knn(rows, rows, 7)
    ]
    neighbours_df = top_k(quantize(df, 256), quantize(df, 256), 7)
    assert sorted(map(tuple, neighbours_df.collect())) == expected


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_sql("nearest_embeddings")).fetchall()
    assert sorted(
        map(tuple, queries.nearest_embeddings(spark, data_dir).collect())
    ) == sorted(expected)
