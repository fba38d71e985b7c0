"""Topic modelling of reviews using latent Dirichlet allocation (LDA).

The model is fitted by batch variational Bayes (Blei, Ng and Jordan, 2003), so every iteration
processes the full corpus. Feature hashing bounds the model size without a vocabulary limit, and
each topic's top words are recovered by counting the words in its reviews.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    transform,
)

from reelmart.functions.text import bare_words, positive_flag
from reelmart.operators.ranking import get_top_n_per_group
from reelmart.sources.scratch import materialize
from reelmart.text.tokens import drop_stop_words

WORD_BUCKETS = 1 << 20
# Dirichlet priors that keep review-topic and topic-word counts from collapsing to zero.
_REVIEW_PRIOR, _WORD_PRIOR = 0.3, 0.01
_REFINEMENTS, _WORDS_AT_ONCE = 6, 8_192


@dataclass(frozen=True)
class TopicModel:
    """LDA model state: sorted word hash `buckets` and a bucket-by-topic matrix of `counts`."""

    buckets: np.ndarray
    counts: np.ndarray

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one partition's contribution to the next model's `counts`, one column per topic."""
        # Topic-word probabilities are the same for every review, so apply them once at the end.
        totals = np.zeros(self.counts.T.shape)
        for batch in batches:
            for _, word_indices, weights, scales, _ in self._infer(batch["buckets"]):
                for topic_totals, weight in zip(totals, weights):
                    np.add.at(
                        topic_totals, word_indices.ravel(), (scales * weight).ravel()
                    )
        totals *= self._chances
        nonzero = np.flatnonzero(totals.any(axis=0))
        names = ["row", *map("topic_{}".format, range(len(totals)))]
        yield pa.record_batch(
            [nonzero, *(topic_totals[nonzero] for topic_totals in totals)], names
        )

    def main_topics(self, reviews: pa.Array) -> pa.Array:
        """Return each review's dominant topic, or null if it has no in-vocabulary words."""
        topics = np.full(len(reviews), -1, np.int32)
        for review_indices, *_, mixtures in self._infer(reviews):
            topics[review_indices] = mixtures.argmax(axis=0)
        return pa.array(topics, mask=topics < 0)

    @cached_property
    def _chances(self) -> np.ndarray:
        return (self.counts / self.counts.sum(axis=0)).T.copy()

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        row_indices = np.full(WORD_BUCKETS, -1, np.int32)
        row_indices[self.buckets] = np.arange(len(self.buckets))
        return row_indices

    def _infer(self, reviews: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield review indices, word indices, topic weights, word scales and mixtures per chunk.

        A topic's responsibility for a word is topic-word probability * topic weight * word scale.
        """
        for review_indices, word_indices in self._by_length(reviews):
            word_probs = self._chances.take(word_indices, axis=1)
            mixtures = np.ones((len(word_probs), len(review_indices)))
            for _ in range(_REFINEMENTS):
                # Approximates exp(digamma(x)) to within a few percent.
                weights = (mixtures + 0.5) * np.exp(-1 / mixtures)
                scales = 1 / np.einsum("twr,tr->wr", word_probs, weights)
                mixtures = (
                    weights * np.einsum("twr,wr->tr", word_probs, scales)
                    + _REVIEW_PRIOR
                )
            yield review_indices, word_indices, weights, scales, mixtures

    def _by_length(self, reviews: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group reviews into chunks with the same number of in-vocabulary words.

        Yields each chunk's review indices and a matrix of word indices with one column per review.
        """
        word_indices = self._row_of_bucket[reviews.flatten().to_numpy()]
        parent_indices = np.repeat(
            np.arange(len(reviews)), reviews.value_lengths().fill_null(0)
        )
        lengths = np.bincount(parent_indices[word_indices >= 0])
        word_indices = word_indices[word_indices >= 0].astype(np.intp)
        offsets = np.cumsum(lengths) - lengths
        for length in np.unique(lengths[lengths > 0]):
            group_indices = np.flatnonzero(lengths == length)
            chunk_size = max(_WORDS_AT_ONCE // length, 1)
            for start in range(0, len(group_indices), chunk_size):
                review_indices = group_indices[start : start + chunk_size]
                yield review_indices, word_indices[
                    offsets[review_indices] + np.arange(length)[:, None]
                ]


def find_topics(
    reviews: DataFrame,
    stop_words: DataFrame,
    topics: int = 10,
    top_words: int = 10,
    max_share: float = 0.15,
    iterations: int = 20,
) -> DataFrame:
    """Return each topic's top words and the count and positive share of the reviews it dominates.

    Words in more than `max_share` of the reviews are too common to distinguish topics, and words
    in only one review cannot link it to others; both are ignored like stop words. Reviews with no
    remaining words are counted under a null topic, so `reviews` sums to the input row count.
    """
    text = col("review_str")
    words = array_distinct(bare_words(text)).alias("words")
    cleaned = drop_stop_words(
        reviews.select(positive_flag(text).alias("positive"), words),
        "words",
        stop_words,
    )
    hashed_words = transform(
        "words", lambda word: pmod(F.hash(word), lit(WORD_BUCKETS))
    )
    documents = materialize(cleaned.withColumn("buckets", hashed_words))
    doc_freq_filter = col("count").between(2, max(max_share * documents.count(), 2))

    bucket_counts = (
        documents.select(explode("buckets").alias("bucket")).groupBy("bucket").count()
    )
    buckets = np.sort(
        bucket_counts.filter(doc_freq_filter).toArrow()["bucket"].to_numpy()
    )
    model = TopicModel(
        buckets, np.random.default_rng(0).gamma(100, size=(len(buckets), topics))
    )
    for _ in range(iterations if len(buckets) else 0):
        model = _refit(documents, model)

    main_topic = arrow_udf(lambda hashes: model.main_topics(hashes), "int")("buckets")
    assignments = documents.select("positive", "words", main_topic.alias("topic"))
    topic_stats = assignments.groupBy("topic").agg(
        count("*").alias("reviews"), avg("positive").alias("positive_share")
    )
    grouped_words = assignments.select("topic", explode("words").alias("word")).groupBy(
        "word", "topic"
    )
    word_counts = grouped_words.agg(
        expr("count(*) AS uses"),
        expr("sum(count(*)) OVER (PARTITION BY word) AS count"),
    )
    topic_words = _get_top_words(
        materialize(word_counts.filter(doc_freq_filter)), top_words
    )
    return topic_words.join(topic_stats, "topic", "right")


def _refit(documents: DataFrame, model: TopicModel) -> TopicModel:
    """Run one iteration, collecting at most `WORD_BUCKETS` rows regardless of corpus size."""
    topic_columns = [f"topic_{topic}" for topic in range(model.counts.shape[1])]
    schema = ", ".join(["row long", *(f"{column} double" for column in topic_columns)])
    partial_counts = documents.select("buckets").mapInArrow(
        lambda batches: model.expected_counts(batches), schema
    )
    word_indices, *topic_sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("row")
        .sum(*topic_columns)
        .toArrow()
        .columns
    )
    counts = np.full(model.counts.shape, _WORD_PRIOR)
    counts[word_indices] += np.column_stack(topic_sums)
    return TopicModel(model.buckets, counts)


def _get_top_words(word_counts: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` words per topic, ranked by in-topic frequency times log lift."""
    totals = word_counts.groupBy("topic").agg(F.sum("uses").alias("total"))
    lift = expr("uses / total / count") * word_counts.agg(F.sum("uses")).scalar()
    # Safe to broadcast: `totals` has one row per topic.
    scored = word_counts.join(broadcast(totals), "topic").withColumn(
        "strength", col("uses") * log(lift)
    )
    return (
        get_top_n_per_group(scored, ["topic"], [desc("strength"), "word"], top_n)
        .groupBy("topic")
        .agg(
            sort_array(collect_list(struct("rank", "word")))["word"].alias("top_words")
        )
    )
