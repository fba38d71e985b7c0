"""End-to-end tests that the pipeline applies every filter and packs the remaining documents."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, random_text
from tests.llm.test_classifiers import INSULT, JUNK
from tests.llm.test_contamination import benchmark
from tests.llm.test_packing import count_sequences


def write_tables(spark, data_dir, doc_rows, label_rows, benchmark_rows) -> str:
    docs_df = documents(spark, doc_rows).selectExpr(
        "*", "'a' AS source", "CAST(NULL AS string) AS lang"
    )
    tables = {
        "documents": docs_df,
        "labels": labels(spark, label_rows),
        "benchmark": benchmark(spark, benchmark_rows),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_packs_only_clean_documents(spark, tmp_path):
    benchmark_item = random_text(25, 999)
    suffixes = [f" {INSULT} you {INSULT}", JUNK, f" {benchmark_item}", "", "", ""]
    texts = {
        doc_id: random_text(100 + doc_id, doc_id) + suffixes[doc_id % 6]
        for doc_id in range(240)
    }
    clean_ids = {doc_id for doc_id in texts if doc_id % 6 > 2}
    duplicates = {300: texts[3], 301: texts[4] + " and more"}
    label_rows = [
        (doc_id, int(doc_id % 6 != 1), int(doc_id % 6 == 0)) for doc_id in range(180)
    ]
    data_dir = write_tables(
        spark, tmp_path, (texts | duplicates).items(), label_rows, [(0, benchmark_item)]
    )
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == clean_ids
    assert all(len(chunk.ids) == 4 * chunk.length for chunk in chunks)
    assert count_sequences(chunks, 1024) < len(chunks)


def test_keeps_edge_case_rows_when_no_filter_matches(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, random_text(40_000, 1)),
        (51, "twice"),
    ]
    data_dir = write_tables(
        spark, tmp_path, [*rows, rows[-1]], [(None, None, None)], [(None, None)]
    )
    first_chunks = corpus_pipeline.run(spark, data_dir).filter("piece = 0").collect()
    assert Counter(chunk.doc_id for chunk in first_chunks) == Counter(
        doc_id for doc_id, _ in rows
    )


def test_empty_inputs_return_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
