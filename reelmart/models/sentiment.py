"""Sentiment classifier trained on manually labelled film reviews.

Uses naive Bayes over n-grams of up to three words, which capture negations such as "not very
good". Training is a count aggregation rather than an iterative fit, and the model is a
human-readable table of phrases.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    exp,
    expr,
    inline_outer,
    lit,
    size,
    var_pop,
    when,
    xxhash64,
)

from reelmart import schemas
from reelmart.functions.dates import wall_clock
from reelmart.functions.text import ahead, bare_words
from reelmart.operators.joins import broadcast_if_small
from reelmart.operators.versions import REVIEW_PRECEDENCE, get_latest_records
from reelmart.sources.scratch import materialize

# One column per word of a phrase; trailing columns are null for unigrams and bigrams.
_PHRASE_COLUMNS = ("first", "second", "third")
# `evidence` is a phrase's log-likelihood ratio (liked vs. disliked), in thousandths.
# Integer sums are order-independent, so identical texts get exactly equal probabilities.
PHRASES_SCHEMA = schemas.struct(
    **dict.fromkeys(_PHRASE_COLUMNS, schemas.STRING), evidence=schemas.BIGINT
)
# The log odds that a reviewer liked the film are `intercept` + `slope` * the review's evidence.
CALIBRATION_SCHEMA = schemas.struct(intercept=schemas.DOUBLE, slope=schemas.DOUBLE)

_EVIDENCE_UNIT = 0.001
# Keeps the slope finite when the within-class variance is zero.
_MIN_VARIANCE = _EVIDENCE_UNIT**-2


def assign_splits(reviews: DataFrame, labels: DataFrame, test_start: str) -> DataFrame:
    """Return the latest version of each review with its `liked` label and split (`role`).

    Labelled reviews that landed before `test_start` are 'train', later ones 'test', and the rest
    'unlabelled'.
    """
    split = (
        when(col("liked").isNull(), "unlabelled")
        .when(col("landed_at") < wall_clock(test_start), "train")
        .otherwise("test")
    )
    return (
        get_latest_records(reviews, REVIEW_PRECEDENCE)
        .join(labels.filter("liked IN (0, 1)"), "id_review", "left")
        .select("id_review", split.alias("role"), "liked", "review_str")
    )


def train_classifier(
    train_df: DataFrame,
    model_path: str,
    min_z_score: float = 2.5,
    half_weight_words: int = 300,
) -> None:
    """Train a model to predict `liked` from `review_str` and save it to a new `model_path`.

    `train_df` must have one row per review id. The model keeps phrases whose evidence is at least
    `min_z_score` standard errors from zero. A phrase in a review of n words has weight h / (h + n),
    with h = `half_weight_words`, so that long reviews do not dominate.
    """
    _fit_phrase_weights(train_df, min_z_score, half_weight_words).write.parquet(
        f"{model_path}/phrases"
    )
    intercept, slope = _fit_calibration(
        _compute_evidence(train_df, model_path, "liked")
    )
    calibration = train_df.sparkSession.range(1, numPartitions=1).select(
        lit(intercept), lit(slope)
    )
    calibration.toDF(*CALIBRATION_SCHEMA.names).write.parquet(
        f"{model_path}/calibration"
    )


def score_reviews(reviews: DataFrame, model_path: str, *keep_columns: str) -> DataFrame:
    """Return the saved model's `probability` and prediction per review, plus `keep_columns`."""
    reader = reviews.sparkSession.read.schema(CALIBRATION_SCHEMA)
    intercept, slope = reader.parquet(f"{model_path}/calibration").first()
    probability = 1 / (1 + exp(-(intercept + slope * col("evidence"))))
    return (
        _compute_evidence(reviews, model_path, *keep_columns)
        .select("id_review", *keep_columns, probability.alias("probability"))
        .withColumn("predicted", (col("probability") > 0.5).cast("int"))
    )


def _explode_phrases(reviews: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each review into one row per n-gram, padding past the end of the text with ''.

    Reviews with no words are preserved as rows with a null `first`.
    """
    words = col("words")
    trigrams = arrays_zip(words, ahead(words, 1), ahead(words, 2))
    return (
        reviews.select(*keep_columns, bare_words(col("review_str")).alias("words"))
        .select(
            *keep_columns,
            size(words).alias("word_count"),
            inline_outer(trigrams).alias(*_PHRASE_COLUMNS),
        )
        .selectExpr("*", "explode(array(1, 2, 3)) AS length")
        .withColumn("second", expr("IF(length > 1, nvl(second, ''), NULL)"))
        .withColumn("third", expr("IF(length > 2, nvl(third, ''), NULL)"))
    )


def _fit_phrase_weights(
    train_df: DataFrame, min_z_score: float, half_weight_words: int
) -> DataFrame:
    weight = f"{half_weight_words} / ({half_weight_words} + nvl(word_count, 0))"
    counts = materialize(
        _explode_phrases(train_df, "liked")
        .groupBy(*_PHRASE_COLUMNS)
        .agg(
            expr(f"sum(liked * {weight}) AS likes"),
            expr(f"sum((1 - liked) * {weight}) AS dislikes"),
        )
    )
    baseline_log_ratio = counts.agg(
        expr("ln((sum(likes) + 1) / (sum(dislikes) + 1))")
    ).scalar()
    return (
        counts.filter("first IS NOT NULL")
        .withColumn(
            "log_ratio", expr("ln((likes + 1) / (dislikes + 1))") - baseline_log_ratio
        )
        .selectExpr(
            "*",
            "abs(log_ratio) / sqrt(1 / (likes + 1) + 1 / (dislikes + 1)) AS z_score",
        )
        .filter(col("z_score") >= min_z_score)
        .selectExpr(
            *_PHRASE_COLUMNS, f"BIGINT(round(log_ratio / {_EVIDENCE_UNIT})) AS evidence"
        )
    )


def _compute_evidence(
    reviews: DataFrame, model_path: str, *keep_columns: str
) -> DataFrame:
    """Compute each review's `evidence` from the phrase weights saved at `model_path`.

    The sum is normalised by sqrt(matched phrases + 1) so that long reviews do not dominate.
    """
    phrase_weights = reviews.sparkSession.read.schema(PHRASES_SCHEMA).parquet(
        f"{model_path}/phrases"
    )
    join_key = xxhash64(*_PHRASE_COLUMNS).alias("phrase")
    return (
        _explode_phrases(reviews, "id_review", *keep_columns)
        .select("id_review", *keep_columns, join_key)
        .join(
            broadcast_if_small(phrase_weights.select(join_key, "evidence")),
            "phrase",
            "left",
        )
        .groupBy("id_review", *keep_columns)
        .agg(expr("nvl(sum(evidence) / sqrt(count(evidence) + 1), 0) AS evidence"))
    )


def _fit_calibration(evidence_df: DataFrame) -> tuple[float, float]:
    """Fit the intercept and slope by linear discriminant analysis of the training evidence.

    Overlapping n-grams are correlated, so uncalibrated scores are overconfident.
    """
    class_stats = evidence_df.groupBy("liked").agg(
        count("*"), avg("evidence"), var_pop("evidence")
    )
    moments = {label: stats for label, *stats in class_stats.collect()}
    dislikes, disliked_mean, disliked_variance = moments.get(0, (0, 0.0, 0.0))
    likes, liked_mean, liked_variance = moments.get(1, (0, 0.0, 0.0))
    prior_log_odds = math.log((likes + 1) / (dislikes + 1))
    mean_diff = liked_mean - disliked_mean
    if not likes or not dislikes or mean_diff <= 0:
        return prior_log_odds, 0.0
    pooled_variance = (likes * liked_variance + dislikes * disliked_variance) / (
        likes + dislikes
    )
    slope = mean_diff / max(pooled_variance, _MIN_VARIANCE)
    return prior_log_odds - slope * (liked_mean + disliked_mean) / 2, slope
