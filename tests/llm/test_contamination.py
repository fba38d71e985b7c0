"""Tests for benchmark contamination detection: recall, exact edit distances and false positives."""

import re
from collections import Counter
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import contamination, queries
from reelmart.llm.contamination import drop_contaminated, find_contamination
from reelmart.llm.edits import find_closest_passage
from reelmart.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    words,
)
from tests.support import data_folder


def brute_force_best_match(item: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row), row.index(min(row))


def contains_matching_window(item: list, text: list) -> bool:
    num_windows = -(-len(item) // 64)
    bounds = pairwise(i * len(item) // num_windows for i in range(num_windows + 1))
    return any(
        brute_force_best_match(item[start:end], text)[0] <= (end - start) * 15 // 100
        for start, end in bounds
    )


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


@settings(max_examples=500, database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=99),
)
def test_bit_vector_edit_distance_matches_dynamic_programming(item, text):
    assert find_closest_passage(item, text) == brute_force_best_match(item, text)


def test_meets_recall_target_for_edited_copies_of_short_and_long_items(spark):
    items = [words(size, size) for size in (5, 7, 14, 20, 33, 47, 60, 64, 65, 200)]
    texts = {}
    expected = set()
    excerpt_matches = set()
    for doc_id in range(800):
        item = items[doc_id % 10]
        max_edits = len(item) * 15 // 100
        edited_item = apply_random_edits(item, max_edits + (doc_id >= 600), doc_id)
        texts[doc_id] = (
            words(doc_id % 7 * 5, 1_000 + doc_id)
            + edited_item
            + words(doc_id % 3 * 9, 2_000 + doc_id)
        )
        if (best_match := brute_force_best_match(item, texts[doc_id]))[0] <= max_edits:
            expected.add((doc_id, doc_id % 10, *best_match))
        elif contains_matching_window(item, texts[doc_id]):
            excerpt_matches.add((doc_id, doc_id % 10, *best_match))
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    )
    matches_df = find_contamination(
        docs_df, benchmark(spark, enumerate(map(" ".join, items)))
    )
    actual = set(map(tuple, matches_df.collect()))
    assert excerpt_matches and excerpt_matches <= actual
    actual -= excerpt_matches
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected) and len(expected) >= 600


def test_handles_edge_case_rows_with_multi_pass_benchmark(spark):
    item = random_text(20, 1)
    other_item = random_text(30, 2)
    cjk_item = "これは試験のために作った文です"
    items = [(1, item), (1, item), (2, item.upper()), (None, other_item), (4, cjk_item)]
    items += [(5, None), (6, ""), (7, "two words")]
    reformatted = item.title().replace(" ", ",\n ").replace("é", "e\u0301")
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, reformatted),
        (1, reformatted),
        (None, f"{other_item} {other_item}"),
    ]
    rows += [(2, f"{random_text(150_000, 3)} {other_item}"), (3, f"前置き{cjk_item}。")]
    rows += [(4, " ".join(item.split()[:10])), (5, " ".join(item.split()[10:]))]
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), bytes_per_pass=250
    )
    assert Counter(map(tuple, matches_df.collect())) == Counter(
        [(1, 1, 0, 20), (1, 2, 0, 20)] * 2
        + [(None, None, 0, 30), (2, None, 0, 150_030), (3, 4, 0, 3 + len(cjk_item))]
        + [(105, 7, 0, 2)]
    )


def test_short_items_require_exact_word_match(spark):
    items = [(1, "ba"), (2, "de fi"), (3, "De, fi!"), (4, "go hu ka le"), (5, "?")]
    rows = [
        (1, "zu BA ba"),
        (2, "zu de-fi go hu ka le"),
        (3, "bade go hu zu le de"),
        (4, "fi"),
    ]
    matches_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert sorted(matches_df.collect()) == [
        (1, 1, 0, 2),
        (2, 2, 0, 3),
        (2, 3, 0, 3),
        (2, 4, 0, 7),
    ]


def test_excerpt_of_long_item_counts_as_contamination(spark):
    item = words(200, 1)
    excerpts = [
        item[:160],
        item[40:],
        apply_random_edits(item[50:100], 5, 1),
        item[:30],
    ]
    docs_df = documents(spark, enumerate(map(" ".join, excerpts)))
    benchmark_df = benchmark(spark, [(1, " ".join(item))])
    expected = [
        (doc_id, 1, *brute_force_best_match(item, excerpts[doc_id]))
        for doc_id in range(3)
    ]
    assert sorted(find_contamination(docs_df, benchmark_df).collect()) == expected
    assert [
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ] == [3]


def test_drops_only_contaminated_rows(spark):
    item = random_text(20, 1)
    other_item = random_text(20, 2)
    clean_rows = [(1, "clean"), (None, "clean"), (3, None), (3, None)]
    docs_df = documents(
        spark, [(1, item), (None, item), (2, f"a {other_item} b"), *clean_rows]
    )
    filtered_df = drop_contaminated(
        docs_df, benchmark(spark, enumerate([item, other_item])), bytes_per_pass=100
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(clean_rows)


def test_large_benchmark_is_fully_applied_without_materializing_text(
    spark, monkeypatch
):
    materialized_columns = []
    monkeypatch.setattr(
        contamination,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    items = [random_text(20, seed) for seed in range(12)]
    clean_rows = [(0, random_text(40, 99)), (None, None)]
    docs_df = documents(
        spark, [*enumerate(f"see {item}" for item in items), *clean_rows]
    )
    filtered_df = drop_contaminated(
        docs_df, benchmark(spark, enumerate(items)), bytes_per_pass=500
    )
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(clean_rows)
    assert materialized_columns and not any(
        "text" in columns for columns in materialized_columns
    )


def test_empty_inputs_return_no_matches(spark):
    rows = [(1, random_text(20, 1))]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert (
        find_contamination(documents(spark, rows), benchmark(spark, [])).collect() == []
    )


def test_query_finds_all_exact_matches_in_sample_data(spark):
    data_dir = data_folder("sf0.01")
    texts, items = (
        {
            row[0]: " {} ".format(" ".join(re.findall(r"[^\W_]+", row.text.lower())))
            for row in queries.read_table(spark, data_dir, table_name).collect()
        }
        for table_name in ("documents", "benchmark")
    )
    expected = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    matches_df = (
        queries.benchmark_copies(spark, data_dir)
        .filter("edits = 0")
        .select("doc_id", "item_id")
    )
    assert expected and set(map(tuple, matches_df.collect())) == expected
