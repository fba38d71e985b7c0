"""Tests for model quality on holdout data and for data leakage."""

from collections import Counter, defaultdict
from datetime import datetime
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import sort_array

from reelmart import schemas
from reelmart.models import queries, sentiment
from reelmart.models.demand import forecast_demand
from reelmart.models.neighbours import find_nearest_words
from reelmart.models.recommendations import recommend
from reelmart.models.repeat_purchase import forecast_repeat_purchases
from reelmart.models.topics import TopicModel, find_topics
from reelmart.plans.cleaning import customer_lines, flag_reviews
from reelmart.sources.archive import Archive
from tests.support import (
    assert_rows,
    at,
    data_folder,
    make_df,
    collect_rows,
    run_sql,
    write_archive,
)


@pytest.fixture
def archive(spark) -> Archive:
    return Archive(spark, data_folder("sf0.01"))


def create_reviews_df(spark, texts: list[str | None]):
    return make_df(spark, "review_str STRING", [(text,) for text in texts])


def test_classifier_outperforms_keyword_baseline_and_is_calibrated(spark, archive):
    scored_pdf = queries.sentiment_classifier(spark, archive.folder).toPandas()
    current_pdf = run_sql("current_reviews", archive.folder).to_pandas()
    assert sorted(scored_pdf.id_review) == sorted(current_pdf.id_review)
    assert scored_pdf.probability.between(0, 1).all()
    labelled_pdf = scored_pdf.merge(archive.labels.toPandas()).merge(current_pdf)
    assert len(labelled_pdf) == (scored_pdf.role != "unlabelled").sum()
    assert (
        (labelled_pdf.role == "train")
        == (labelled_pdf.landed_at < queries.HOLDOUT_START_DATE)
    ).all()
    test_pdf = labelled_pdf[labelled_pdf.role == "test"]
    accuracy = (test_pdf.predicted == test_pdf.liked).mean()
    assert (
        accuracy >= 0.78
        and accuracy > (test_pdf.positive_review == test_pdf.liked).mean()
    )
    assert (
        abs(
            np.maximum(test_pdf.probability, 1 - test_pdf.probability).mean() - accuracy
        )
        < 0.1
    )


def test_saved_classifier_handles_negation_and_ignores_case(spark, tmp_path):
    examples = [
        ("good", 1),
        ("not good", 0),
        ("bad", 0),
        ("not bad", 1),
        (None, 1),
    ] * 40
    rows = [(str(i), *example) for i, example in enumerate(examples)]
    train_df = make_df(spark, "id_review STRING, review_str STRING, liked INT", rows)
    sentiment.train_classifier(train_df, str(tmp_path))
    test_rows = [
        (str(text), text) for text in ("not bad", "NOT Bad", "not good", "", None)
    ]
    reviews_df = make_df(spark, "id_review STRING, review_str STRING", test_rows)
    scored_df = sentiment.score_reviews(reviews_df, str(tmp_path))
    probabilities = {row.id_review: row.probability for row in scored_df.collect()}
    assert (
        probabilities["not good"]
        < 0.5
        < probabilities["not bad"]
        == probabilities["NOT Bad"]
    )
    assert probabilities[""] == probabilities["None"]


def test_repeat_purchase_forecast_ranks_buyers_without_leakage(spark, archive):
    forecast_df = queries.repeat_purchase_model(spark, archive.folder)
    forecast_pdf = forecast_df.toPandas()
    sales_pdf = (
        run_sql("customer_lines", archive.folder).to_pandas().query("quantity > 0")
    )
    past_buyers = set(sales_pdf.query("invoice_date < '2022-10-01'").customer_id)
    holdout_buyers = set(
        sales_pdf.query("'2022-10-01' <= invoice_date < '2023-01-01'").customer_id
    )
    assert dict(zip(forecast_pdf.customer_id, forecast_pdf.bought_again)) == {
        c: c in holdout_buyers for c in past_buyers
    }
    pos_scores, neg_scores = (
        forecast_pdf.probability[forecast_pdf.bought_again == k].to_numpy()
        for k in (1, 0)
    )
    roc_auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert roc_auc >= 0.75

    cutoff = queries.FORECAST_START_DATE
    reviews_df = flag_reviews(archive.reviews.where(f"landed_at < '{cutoff}'"))
    lines_df = customer_lines(archive.purchases.where(f"invoice_date < '{cutoff}'"))
    point_in_time_df = forecast_repeat_purchases(reviews_df, lines_df, cutoff)
    assert_rows(forecast_df.drop("bought_again"), point_in_time_df.drop("bought_again"))


def test_customer_segments_are_compact_and_non_empty(spark, archive):
    segments_pdf = queries.customer_segments(spark, archive.folder).toPandas()
    grouped_lines = (
        run_sql("customer_lines", archive.folder).to_pandas().groupby("customer_id")
    )
    grouped_flags = (
        run_sql("flagged_reviews", archive.folder)
        .to_pandas()
        .groupby("cid")
        .positive_review
    )
    expected_pdf = grouped_lines.agg(
        invoices=("invoice_number", "nunique"), spend=("amount", "sum")
    )
    expected_pdf = expected_pdf.assign(
        reviews=grouped_flags.size(), positive_share=grouped_flags.mean()
    ).fillna(0)
    assert np.allclose(
        segments_pdf.set_index("customer_id").sort_index()[expected_pdf.columns],
        expected_pdf,
    )

    log_features = np.log1p(
        segments_pdf[["invoices", "spend", "reviews"]].clip(lower=0)
    )
    features = np.column_stack([log_features, segments_pdf.positive_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.4 * (features**2).sum()
    )


def test_recommendations_outperform_popularity_baseline(spark, archive):
    cutoff = datetime.fromisoformat(queries.HOLDOUT_START_DATE)
    history = defaultdict(set)
    holdout = set()
    sales_df = customer_lines(archive.purchases).where("quantity > 0")
    for customer, code, invoice_date in collect_rows(
        sales_df["customer_id", "stock_code", "invoice_date"].dropna()
    ):
        if invoice_date < cutoff:
            history[customer].add(code)
        else:
            holdout.add((customer, code))
    buyer_counts = Counter(code for purchased in history.values() for code in purchased)
    best_sellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))

    recs_pdf = (
        queries.product_recommendations(spark, archive.folder)
        .toPandas()
        .sort_values("rank")
    )
    assert set(recs_pdf.customer_id) == set(history)
    hits = baseline_hits = 0
    for customer, customer_recs_pdf in recs_pdf.groupby("customer_id"):
        candidates = [code for code in best_sellers if code not in history[customer]]
        assert list(customer_recs_pdf["rank"]) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert customer_recs_pdf.stock_code.is_unique and set(
            customer_recs_pdf.stock_code
        ) <= set(candidates)
        assert customer_recs_pdf.score.is_monotonic_decreasing
        hits += sum(
            (customer, code) in holdout for code in customer_recs_pdf.stock_code
        )
        baseline_hits += sum((customer, code) in holdout for code in candidates[:10])
    assert hits >= 2 * baseline_hits


def test_recommends_all_candidates_when_fewer_than_limit(spark):
    purchases = [("all", code) for code in "ABC"] + [("one", "A")]
    recs_df = recommend(
        make_df(spark, "customer_id STRING, stock_code STRING", purchases), iterations=2
    )
    assert_rows(recs_df.drop("score"), [("one", 1, "B"), ("one", 2, "C")])


def test_find_topics_recovers_synthetic_topics_and_counts_every_review(spark):
    rng = Random(8)
    topic_words = [[f"{topic}{i}" for i in range(6)] for topic in ("space", "ranch")]
    texts = [" ".join(["the", *rng.sample(topic_words[n % 2], 4)]) for n in range(300)]
    stop_words_df = make_df(spark, schemas.STOP_WORDS, [("the",)])
    reviews_df = create_reviews_df(spark, [*texts, None, "good"])
    topics_df = find_topics(
        reviews_df, stop_words_df, topics=2, top_words=6, max_share=0.5
    )
    summary_df = topics_df.select(sort_array("top_words"), "reviews", "positive_share")
    assert_rows(
        summary_df,
        [(topic_words[0], 150, 0.0), (topic_words[1], 150, 0.0), (None, 2, 0.5)],
    )


def test_batched_topic_inference_matches_per_review_loop_and_normalises_once():
    division_shapes = []

    class DivisionSpyArray(np.ndarray):
        def __truediv__(self, other):
            division_shapes.append(self.shape)
            return np.asarray(self) / np.asarray(other)

    rng = np.random.default_rng(3)
    counts = rng.gamma(1, size=(30, 4))
    reviews = [
        rng.integers(0, 60, size).tolist() for size in [*range(20)] * 3 + [20_000]
    ]
    expected_counts = np.zeros_like(counts)
    expected_topics = []
    for review in reviews:
        word_indices = [bucket // 2 for bucket in review if bucket % 2 == 0]
        weights = 1
        for _ in range(6):
            responsibilities = (counts / counts.sum(axis=0))[word_indices] * weights
            responsibilities /= responsibilities.sum(axis=1, keepdims=True)
            mixture = responsibilities.sum(axis=0) + 0.3
            weights = (mixture + 0.5) * np.exp(-1 / mixture)
        np.add.at(expected_counts, word_indices, responsibilities)
        expected_topics.append(mixture.argmax() if word_indices else None)

    model = TopicModel(np.arange(0, 60, 2), counts.view(DivisionSpyArray))
    review_buckets = pa.array(reviews)
    (result_batch,) = model.expected_counts(
        pa.table({"buckets": review_buckets}).to_batches(25)
    )
    assert np.allclose(
        np.column_stack(result_batch.columns[1:]), expected_counts, rtol=1e-12, atol=0
    )
    assert model.main_topics(review_buckets).to_pylist() == expected_topics
    assert division_shapes == [counts.shape]


def test_nearest_words_share_keyword_context_and_exclude_antonyms(spark):
    rng, texts = Random(9), [None, ""]
    for _ in range(400):
        first, second = rng.choices(
            rng.choice([["good", "fine"], ["bad", "dull"]]), k=2
        )
        texts.append(
            f"A very {first} film. We saw it twice, and found a really {second} plot."
        )
    stop_words_df = make_df(spark, schemas.STOP_WORDS, [("a",)])
    neighbours = (
        find_nearest_words(create_reviews_df(spark, texts), stop_words_df)
        .orderBy("rank")
        .collect()
    )
    assert neighbours[0].word == "fine" and neighbours[0].similarity > 0.9
    assert len(neighbours) == 1


def test_find_topics_recovers_rare_topic_in_large_vocabulary(spark):
    common = [
        " ".join(f"usual{(n * 50 + k) % 5_000}" for k in range(500)) for n in range(200)
    ]
    rare = [" ".join(f"rare{(n + k) % 12}" for k in range(8)) for n in range(24)]
    stop_words_df = make_df(spark, schemas.STOP_WORDS, [])
    topics = find_topics(
        create_reviews_df(spark, common + rare), stop_words_df, topics=20, top_words=12
    ).collect()
    rare_topics = [
        row for row in topics if all(word.startswith("rare") for word in row.top_words)
    ]
    assert sum(row.reviews for row in rare_topics) >= 24 and None not in {
        row.topic for row in topics
    }


def test_classifier_uses_least_significant_of_over_100_000_phrases(spark, tmp_path):
    def make_long_text(prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(20_000))

    examples = [(make_long_text("yes"), 1), (make_long_text("no"), 0)] * 6 + [
        ("quirky", 1),
        ("drab", 0),
    ] * 4
    rows = [(str(i), *example) for i, example in enumerate(examples)]
    train_df = make_df(spark, "id_review STRING, review_str STRING, liked INT", rows)
    sentiment.train_classifier(
        train_df, str(tmp_path), min_z_score=1, half_weight_words=10**9
    )
    assert spark.read.parquet(f"{tmp_path}/phrases").count() > 100_000
    scored_df = sentiment.score_reviews(
        train_df.where("length(review_str) < 9"), str(tmp_path), "liked"
    )
    assert_rows(scored_df.select("liked", "predicted").distinct(), [(0, 0), (1, 1)])


def test_holdout_labels_do_not_affect_classifier(spark, tmp_path):
    reviews = [
        ("1", str(n), ["dull", "fine"][n % 2], at(600 if n >= 80 else 0))
        for n in range(200)
    ]
    scores = []
    for flip in (False, True):
        labels = [(str(n), n % 2 ^ (flip and n >= 80)) for n in range(200)]
        folder = write_archive(
            tmp_path / str(flip), movie_reviews=reviews, review_labels=labels
        )
        scores.append(collect_rows(queries.sentiment_classifier(spark, folder)))
    assert_rows(*scores)
    assert all(
        predicted == int(review_id) % 2 for review_id, _, _, predicted in scores[1]
    )


def test_demand_forecast_captures_peak_without_leakage(spark):
    folder = data_folder("sf0.1")
    cutoff = queries.FORECAST_START_DATE
    forecast_df = queries.product_demand_forecast(spark, folder)
    sales_pdf = run_sql("customer_lines", folder).to_pandas().query("quantity > 0")
    sales_pdf["week"] = (sales_pdf.invoice_date - np.datetime64(cutoff)).dt.days // 7
    units_pdf = sales_pdf.pivot_table(
        "quantity", "stock_code", "week", "sum", fill_value=0
    )
    units_pdf = units_pdf[units_pdf.loc[:, :-1].any(axis=1)]
    actual = units_pdf.loc[:, 0:12].to_numpy()
    baseline = units_pdf.loc[:, -13:-1].to_numpy().mean(axis=1)

    forecast_pdf = forecast_df.toPandas().pivot(
        index="stock_code", columns="week_start"
    )
    assert list(forecast_pdf.index) == list(units_pdf.index) and (
        forecast_pdf.actual_units == actual
    ).all(axis=None)
    model_errors = forecast_pdf.forecast_units.to_numpy() - actual
    baseline_errors = baseline[:, None] - actual
    assert abs(model_errors).sum() <= 1.05 * abs(baseline_errors).sum()
    assert (
        abs(model_errors.sum(axis=0)).sum()
        <= 0.6 * abs(baseline_errors.sum(axis=0)).sum()
    )

    history_df = customer_lines(
        Archive(spark, folder).purchases.where(f"invoice_date < '{cutoff}'")
    )
    assert_rows(
        forecast_df.drop("actual_units"),
        forecast_demand(history_df, cutoff).drop("actual_units"),
    )
