"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently, and the document's site supplies the prior. The corpus
has an overall rate of good documents, each host's rate is drawn around the corpus rate, and each
path's rate around its host's. The variance between hosts and between paths is estimated from all
documents and determines how strongly sparse sites are shrunk toward their parents.
"""

import math
import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    get,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from reelmart.llm.arrays import (
    distinct,
    list_array_to_ragged,
    matrix_to_list_array,
    owners,
)
from reelmart.llm.texts import (
    BATCH_BYTES,
    Characters,
    build_character_table,
    map_texts,
    sanitize_text,
)
from reelmart.llm.training import (
    MAX_LABELLED_ROWS,
    SparseRows,
    fit_logistic,
    sample_labelled_documents,
)
from reelmart.llm.urls import extract_host, extract_path_segments
from reelmart.operators.joins import broadcast_if_small, splittable_join
from reelmart.operators.partitions import spread
from reelmart.sources.scratch import materialize

# These characters are counted individually; all others are counted by Unicode category.
PUNCTUATION_AND_WHITESPACE = string.punctuation + " \n"
UNICODE_CATEGORIES = ("Lu", "L", "M", "N", "P", "S", "Z", "C")
L2_PENALTY = 1.0
# Bounds on the prior strength: the weight of a parent's rate, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6
# Prior rate of good documents, with a pseudo-count of one.
DEFAULT_GOOD_PRIOR = 0.9
_MIN_STDDEV = 0.05


class TextStatistics:
    """Extracts language-agnostic features: character distribution, word lengths and repetition."""

    def __init__(self):
        self._classes = build_character_table(self._class_of, np.uint8)
        self._in_word = build_character_table(
            lambda character: not character.isspace(), bool
        )

    def of(self, texts: list[str]) -> np.ndarray:
        """Return a feature matrix with one row per text."""
        characters = Characters.of(texts)
        words = characters.words(characters.translate(self._in_word).points)
        text_indices = owners(words.offsets)
        word_counts = np.maximum(words.counts, 1)

        def mean_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values, len(texts)) / word_counts

        def duplicate_ngram_ratio(size: int) -> np.ndarray:
            keys = distinct(
                text_indices << 40 | (words.grams(size) >> 24).view(np.int64)
            )
            return (
                words.counts - np.bincount(keys >> 40, minlength=len(texts))
            ) / word_counts

        same_as_next = (words.hashes == np.roll(words.hashes, -1)) & (
            words.remaining() > 1
        )
        return np.column_stack(
            [
                np.sqrt(
                    self._class_counts(characters)
                    / np.diff(characters.offsets)[:, None]
                ),
                np.log(word_counts),
                mean_per_text(np.minimum(words.lengths, 30)),
                mean_per_text(words.lengths <= 3),
                mean_per_text(words.lengths >= 20),
                mean_per_text(same_as_next),
                *map(duplicate_ngram_ratio, (1, 2, 4)),
            ]
        )

    def _class_counts(self, characters: Characters) -> np.ndarray:
        classes = characters.translate(self._classes).points
        offsets = characters.offsets
        counts = np.zeros(
            (
                len(offsets) - 1,
                len(PUNCTUATION_AND_WHITESPACE) + len(UNICODE_CATEGORIES),
            )
        )
        for start in range(0, len(classes), BATCH_BYTES):
            batch = classes[start : start + BATCH_BYTES]
            flat_indices = (
                owners(np.clip(offsets - start, 0, len(batch))) * counts.shape[1]
                + batch
            )
            counts += np.bincount(flat_indices, minlength=counts.size).reshape(
                counts.shape
            )
        return counts

    @staticmethod
    def _class_of(character: str) -> int:
        if character in PUNCTUATION_AND_WHITESPACE:
            return PUNCTUATION_AND_WHITESPACE.index(character)
        category = unicodedata.category(character)
        return len(PUNCTUATION_AND_WHITESPACE) + UNICODE_CATEGORIES.index(
            category if category == "Lu" else category[0]
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier on `TextStatistics` features, with its training rate of good texts."""

    statistics: TextStatistics
    weights: np.ndarray
    bias: float
    good_share: float

    def evidence(self, text: str | Column = "text") -> Column:
        """Return the log-likelihood ratio (good vs. bad) of each full text."""
        statistics = self.statistics
        weights = self.weights
        bias = self.bias
        return map_texts(
            lambda texts: pa.array(statistics.of(texts) @ weights + bias),
            "double",
            text,
        )


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS
) -> QualityModel:
    """Fit a model of `labels.quality` (1 is good) on the `text` of up to `max_rows` documents.

    Duplicate texts count once and null labels are ignored. If either class is missing from the
    labels, the model returns zero evidence for every text.
    """
    statistics = TextStatistics()
    features = map_texts(
        lambda texts: matrix_to_list_array(statistics.of(texts)), "array<double>"
    )
    training_table = (
        sample_labelled_documents(documents, labels, "quality", max_rows)
        .select("label", xxhash64("text").alias("order"), features.alias("measures"))
        .toArrow()
        .sort_by([("order", "ascending"), ("label", "ascending")])
    )
    is_good = training_table["label"].to_numpy()
    good_share = float(is_good.sum() + DEFAULT_GOOD_PRIOR) / (len(is_good) + 1)
    if len(set(is_good)) < 2:
        return QualityModel(statistics, 0 * statistics.of([""])[0], 0.0, good_share)

    matrix = list_array_to_ragged(training_table["measures"])[0].reshape(
        len(training_table), -1
    )
    mean = matrix.mean(axis=0)
    scale = np.maximum(matrix.std(axis=0), _MIN_STDDEV)
    weights, bias = fit_logistic(
        SparseRows.from_dense((matrix - mean) / scale), is_good, L2_PENALTY
    )
    bias -= mean / scale @ weights + math.log(good_share / (1 - good_share))
    return QualityModel(statistics, weights / scale, bias, good_share)


def url_levels(url: str | Column) -> tuple[Column, Column]:
    """Return a URL's host and first path segment, for use as the `host` and `path` levels."""
    return extract_host(url), get(extract_path_segments(url), 0)


def score_quality(
    documents: DataFrame, model: QualityModel, host: str | Column, path: str | Column
) -> DataFrame:
    """Score the quality of every input row.

    Returns `doc_id`, `row_key`, `host`, `path`, `evidence` and the columns added by
    `apply_shrinkage`. Null text is treated as empty. A null host or path becomes the empty string
    and is grouped like any other site. Duplicate rows are each counted and scored. Other columns
    are ignored.
    """
    input_df = documents.select(
        "doc_id",
        "text",
        sanitize_text(host).alias("host"),
        sanitize_text(path).alias("path"),
    )
    evidence_df = spread(input_df).select(
        "doc_id", _row_key(), "host", "path", model.evidence().alias("evidence")
    )
    return apply_shrinkage(materialize(evidence_df), model.good_share)


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    host: str | Column,
    path: str | Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the input rows, unchanged, whose `score_quality` score is at least `threshold`."""
    scored_df = score_quality(documents, model, host, path)
    rejected_keys = (
        scored_df.filter(col("score") < threshold).select("row_key").distinct()
    )
    keyed_df = documents.select(struct("*").alias("document"), _row_key())
    return keyed_df.join(
        broadcast_if_small(rejected_keys), "row_key", "left_anti"
    ).select("document.*")


def apply_shrinkage(evidence_df: DataFrame, good_share: float) -> DataFrame:
    """Combine each row's `evidence` with the posteriors of its `host` and `path`.

    Adds these columns:

    - `text_score`: probability that the document is good, given only its text and `good_share`.
    - `host_rate`, `path_rate`: posterior rates of good documents for its host and path.
    - `score`: probability that the document is good, given both its text and its path.

    Both rates are leave-one-out, so a document's own evidence is not counted twice. Sites are
    pre-aggregated before every shuffle, so a single site can be arbitrarily large.
    """
    scored_df = evidence_df.withColumn("text_score", _posterior(lit(good_share)))
    path_stats = materialize(
        scored_df.groupBy("host", "path").agg(
            count("*").alias("n"),
            F.sum("text_score").alias("good"),
            F.sum(col("text_score") ** 2).alias("squares"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "good", "squares")]
    totals = path_stats.agg(*sum_exprs).first()
    corpus_rate = lit(((totals.good or 0) + DEFAULT_GOOD_PRIOR) / ((totals.n or 0) + 1))

    host_stats = path_stats.groupBy("host").agg(*sum_exprs)
    host_strength = _estimate_prior_strength(host_stats, corpus_rate)
    site_stats = splittable_join(
        path_stats,
        host_stats.selectExpr("host", "n host_n", "good host_good"),
        ["host"],
    )

    def host_rate_excluding(excluded_good: Column, excluded_n: Column | int) -> Column:
        good = col("host_good") - excluded_good
        n = col("host_n") - excluded_n
        return (good + host_strength * corpus_rate) / (n + host_strength)

    paths_with_siblings = site_stats.filter("host_n > n")
    path_strength = _estimate_prior_strength(
        paths_with_siblings, host_rate_excluding(col("good"), col("n"))
    )
    leave_one_out_good = col("good") - col("text_score")
    path_rate = (leave_one_out_good + path_strength * col("host_rate")) / (
        col("n") - 1 + path_strength
    )
    return (
        splittable_join(scored_df, site_stats, ["host", "path"])
        .withColumn("host_rate", host_rate_excluding(col("text_score"), 1))
        .select(*scored_df.columns, "host_rate", path_rate.alias("path_rate"))
        .withColumn("score", _posterior(col("path_rate")))
    )


def _row_key() -> Column:
    """Build a join key from `doc_id` and a text hash, since ids may be null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def _estimate_prior_strength(site_stats: DataFrame, prior_mean: Column) -> float:
    """Estimate the prior's pseudo-count using the method of moments for a beta-binomial.

    The variance of the true site rates is the mean product of two distinct documents' deviations
    from `prior_mean` within a site. Weights are bounded so that large sites do not dominate.
    """
    n, good = col("n"), col("good")
    squared_deviations = col("squares") - 2 * prior_mean * good + n * prior_mean**2
    covariance = ((good - n * prior_mean) ** 2 - squared_deviations) / n / (n - 1)
    weight = (n - 1) / (n + 10)
    between_variance, total_variance = (
        site_stats.filter("n > 1")
        .agg(F.sum(weight * covariance), F.sum(weight * prior_mean * (1 - prior_mean)))
        .first()
    )
    if not between_variance or between_variance < 0:
        return MAX_STRENGTH
    return min(max(total_variance / between_variance - 1, MIN_STRENGTH), MAX_STRENGTH)


def _posterior(prior: Column) -> Column:
    prior = least(greatest(prior, lit(1e-6)), lit(1 - 1e-6))
    return 1 / (1 + (1 - prior) / prior * exp(-col("evidence")))
