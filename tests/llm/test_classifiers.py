"""Tests for classifier accuracy on held-out documents and site-level score shrinkage."""

import math
from collections import Counter

import numpy as np
import pytest

from reelmart.llm import queries
from reelmart.llm.quality import (
    drop_low_quality,
    fit_quality,
    score_quality,
    apply_shrinkage,
    url_levels,
)
from reelmart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from reelmart.llm.training import (
    SparseRows,
    fit_logistic,
    is_held_out,
    sample_labelled_documents,
    sigmoid,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, random_text, words
from tests.support import data_folder

# Synthetic markers for toxic and low-quality text.
INSULT, JUNK = "grobnitz", "BUY!! $$$ | " * 30


@pytest.fixture(scope="module")
def training(spark):
    """Return training documents and labels, with 20% toxic and 20% low-quality documents."""
    suffixes = [f" {INSULT} you {INSULT}", JUNK, "", "", ""]
    doc_rows = [
        (doc_id, random_text(20 + doc_id % 40, doc_id) + suffixes[doc_id % 5])
        for doc_id in range(200)
    ]
    label_rows = [
        (doc_id, int(doc_id % 5 != 1), int(doc_id % 5 == 0)) for doc_id in range(200)
    ]
    edge_case_labels = [
        (0, 1, 1),
        (1, None, None),
        (None, 1, 1),
        (999, 0, 0),
        (2, 7, 7),
    ]
    return documents(spark, doc_rows), labels(spark, label_rows + edge_case_labels)


def make_site_documents(spark, site_counts: dict[tuple[str, str], tuple[int, int]]):
    """Build documents per site and return each site's zero-evidence score after shrinkage.

    `site_counts` maps (host, path) to the number of clearly good and clearly bad documents.
    Each site also gets one document with zero evidence.
    """
    rows = [
        (*site, evidence)
        for site, (num_good, num_bad) in site_counts.items()
        for evidence in [20.0] * num_good + [-20.0] * num_bad + [0.0]
    ]
    df = spark.createDataFrame(rows, "host string, path string, evidence double")
    neutral_rows = apply_shrinkage(df, good_share=0.5).filter("evidence = 0").collect()
    return {(row.host, row.path): row.score for row in neutral_rows}


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    targets = rng.random(20_000) < sigmoid(features @ [2, -1, 0] + 0.5)
    weights, bias = fit_logistic(
        SparseRows.from_dense(features), targets.astype(int), penalty=1
    )
    assert [*weights, bias] == pytest.approx([2, -1, 0, 0.5], abs=0.08)


def test_sample_is_bounded_and_independent_of_partitioning(training):
    docs_df, labels_df = training
    sample = sample_labelled_documents(docs_df, labels_df, "toxic", 50).collect()
    repartitioned_sample = sample_labelled_documents(
        docs_df.repartition(7), labels_df.repartition(3), "toxic", 50
    ).collect()
    assert len(sample) == 50 and sorted(sample) == sorted(repartitioned_sample)


def test_toxicity_recall_and_false_positive_rate_on_held_out_split(spark):
    data_dir = data_folder("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labels_df = queries.read_table(spark, data_dir, "labels")
    confusion = Counter(
        scores_df.join(labels_df, "doc_id").select("toxic", "predicted").collect()
    )
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0]) > 0
    assert confusion[0, 1] <= 0.01 * confusion[0, 0]


def test_held_out_labels_do_not_affect_toxicity_scores(spark, training, tmp_path):
    docs_df, labels_df = training
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    scores = []
    for name, df in {"given": labels_df, "flipped": flipped_df}.items():
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scores.append(
            sorted(queries.toxicity_scores(spark, f"{tmp_path}/{name}").collect())
        )
    assert scores[0] == scores[1]


def test_drops_inflected_insults_and_keeps_edge_case_rows(spark, training):
    model = fit_toxicity(*training)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
    ]
    clean_rows.append((21, random_text(50_000, 1)))
    toxic_rows = [
        (None, f"{INSULT.upper()}ES!"),
        (22, random_text(25_000, 2) + f" {INSULT}" * 1_000),
    ]
    df = documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(df, model)
    assert filtered_df.dtypes == df.dtypes
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(clean_rows)
    scores = dict(score_toxicity(df, model).collect())
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())


def test_detects_short_toxic_passage_at_any_offset_in_long_text(spark, training):
    model = fit_toxicity(*training)
    clean_words = words(20_000, 3)
    toxic_passage = f"{INSULT} {random_text(8, 4)} " * 12
    offsets = [0, 1, 137, 10_000, 19_950, 20_000]
    rows = [
        (
            offset,
            " ".join([*clean_words[:offset], toxic_passage, *clean_words[offset:]]),
        )
        for offset in offsets
    ]
    df = documents(spark, [*rows, (-1, " ".join(clean_words))])
    assert [row.doc_id for row in drop_toxic(df, model).collect()] == [-1]


def test_toxicity_score_is_independent_of_other_rows_in_batch(spark, training):
    model = fit_toxicity(*training)
    texts = [
        f"{INSULT} {random_text(size, size)} {INSULT}"
        for size in (0, 140, 290, 430, 30_000)
    ]
    texts += [random_text(600, 1), ""]
    df = documents(spark, enumerate(texts)).coalesce(1)
    batch_scores = [score for score, in df.select(model.score()).collect()]
    single_scores = [
        df.filter(df.doc_id == doc_id).select(model.score()).first()[0]
        for doc_id in range(7)
    ]
    assert batch_scores == pytest.approx(single_scores)


def test_quality_accuracy_on_held_out_split(spark):
    data_dir = data_folder("sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels").filter(is_held_out())
    predictions = (
        queries.quality_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert (
        sum(row.kept == row.quality for row in predictions)
        >= 0.97 * len(predictions)
        > 0
    )


def test_drops_low_quality_rows_and_scores_edge_cases(spark, training):
    model = fit_quality(*training)
    good_rows = [(doc_id, random_text(30, doc_id)) for doc_id in range(300, 320)] + [
        (None, random_text(30, 1))
    ] * 2
    df = documents(spark, [*good_rows, (300, JUNK), (None, JUNK)])
    filtered_df = drop_low_quality(df, model, "host", "label")
    assert filtered_df.dtypes == df.dtypes
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(good_rows)

    edge_case_df = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, random_text(100_000, 1)])
    )
    edge_case_df = edge_case_df.selectExpr(
        "*", "IF(doc_id < 2, NULL, 'http://A.example/b/c') AS url"
    )
    scored_rows = sorted(
        score_quality(edge_case_df, model, *url_levels("url")).collect()
    )
    assert (
        len(scored_rows) == len(EDGE_CASE_TEXTS) + 1
        and scored_rows[0].score == scored_rows[1].score
    )
    assert all(
        0 <= row.score <= 1 and math.isfinite(row.evidence) for row in scored_rows
    )
    assert {(row.host, row.path) for row in scored_rows} == {
        ("", ""),
        ("a.example", "b"),
    }


def test_site_prior_shifts_neutral_scores_in_proportion_to_site_size(spark):
    site_counts = {(f"good{n}", path): (45, 5) for n in range(5) for path in "ab"}
    site_counts |= {(f"bad{n}", path): (5, 45) for n in range(5) for path in "ab"}
    site_counts |= {
        ("good0", "spam"): (2, 48),
        ("good1", "new"): (0, 0),
        ("bad0", "fine"): (48, 2),
    }
    scores = make_site_documents(
        spark, site_counts | {("sparse", "a"): (1, 0), ("unknown", "a"): (0, 0)}
    )
    assert scores["good2", "a"] == pytest.approx(0.9, abs=0.02)
    assert scores["bad2", "a"] == pytest.approx(0.1, abs=0.02)
    assert scores["good0", "spam"] < 0.2 and scores["good1", "new"] > 0.85
    assert scores["unknown", "a"] == pytest.approx(0.5, abs=0.01)
    # Between-site variance is so high that a parent prior counts as one document: 1/2 -> 3/4 -> 7/8.
    assert scores["sparse", "a"] == pytest.approx(7 / 8, abs=0.01)


def test_sites_differing_only_by_sampling_noise_shrink_to_corpus_mean(spark):
    counts = np.random.default_rng(0).binomial(10, 0.7, 200).tolist()
    scores = make_site_documents(
        spark,
        {(str(n), "a"): (num_good, 10 - num_good) for n, num_good in enumerate(counts)},
    )
    assert max(scores.values()) - min(scores.values()) < 0.1


@pytest.mark.parametrize("marks", [[], [(1, 1, 0)]])
def test_empty_or_single_class_labels_drop_no_rows(spark, marks):
    docs_df = documents(spark, [(1, "a b c"), (2, None)])
    labels_df = labels(spark, marks)
    assert drop_toxic(docs_df, fit_toxicity(docs_df, labels_df)).count() == 2
    assert (
        drop_low_quality(
            docs_df, fit_quality(docs_df, labels_df), "host", "label"
        ).count()
        == 2
    )
