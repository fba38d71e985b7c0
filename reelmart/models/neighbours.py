"""Find words that are distributionally similar to the keyword.

Each word is represented by a context vector weighted by positive pointwise mutual information
(PPMI): the matrix that skip-gram embeddings factorise (Levy and Goldberg, 2014). The matrix is
stored as a sparse table, so it needs no vocabulary limit, and the result is deterministic.

Antonyms share contexts, so "dull" is as similar to "good" as "lovely" is. They are filtered out
using review-level co-occurrence with the keyword.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    log,
    try_divide,
)

from reelmart.functions.text import KEYWORD, ahead, bare_words
from reelmart.operators.joins import splittable_join
from reelmart.operators.ranking import get_top_n_per_group
from reelmart.sources.scratch import materialize
from reelmart.text.tokens import lowercase_stop_words

_CONTEXT_COLUMNS = ["offset", "nearby"]


def find_nearest_words(
    reviews: DataFrame,
    stop_words: DataFrame,
    keyword: str = KEYWORD,
    top_n: int = 20,
    window_size: int = 2,
    min_occurrences: int = 5,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return up to `top_n` non-stop words closest to the keyword by cosine `similarity`.

    `lift` measures how often a word occurs in reviews containing the keyword, relative to the
    average word. Only words with a lift above 1 and at least `min_similarity` are returned: weaker
    matches merely share some context words and would degrade the keyword rule.
    """
    keyword = keyword.lower()
    cooccurrences = _count_contexts(reviews, keyword, window_size)
    word_counts = materialize(
        cooccurrences.filter("offset = 1")
        .groupBy("word")
        .agg(
            F.sum("together").alias("occurrences"),
            F.sum("with_keyword").alias("with_keyword"),
        )
    )
    baseline_rate = word_counts.agg(
        expr("sum(with_keyword) / sum(occurrences)")
    ).scalar()
    candidates = (
        word_counts.filter(
            (col("occurrences") >= min_occurrences) & (col("word") != keyword)
        )
        .withColumn(
            "lift", try_divide(expr("with_keyword / occurrences"), baseline_rate)
        )
        .filter("lift > 1")
        .join(lowercase_stop_words(stop_words), "word", "left_anti")
    )
    similarities = _compute_cosine_similarities(
        _build_context_vectors(cooccurrences, word_counts, min_occurrences), keyword
    )
    matches = candidates.join(
        similarities.filter(col("similarity") >= min_similarity), "word"
    )
    ranked = get_top_n_per_group(
        matches, ["keyword"], [desc("similarity"), "word"], top_n
    )
    return ranked.select("keyword", "rank", "word", "similarity", "lift", "occurrences")


def _count_contexts(reviews: DataFrame, keyword: str, window_size: int) -> DataFrame:
    """Count co-occurrences of each `word` and `nearby` word per `offset` up to `window_size`.

    Only forward offsets are counted; backward offsets are derived by mirroring the pairs. Stop
    words are kept as context because words like "not" and "very" are informative. Positions past
    the end of the text are padded with ''.
    """
    words = col("words")
    word_pairs = inline(arrays_zip(words, ahead(words, col("offset"))))
    forward_counts = materialize(
        reviews.select(bare_words(col("review_str")).alias("words"))
        .withColumn("has_keyword", array_contains(words, keyword))
        .selectExpr("*", f"explode(sequence(1, {window_size})) AS offset")
        .select("has_keyword", "offset", word_pairs.alias("word", "nearby"))
        .groupBy("word", "offset", expr("nvl(nearby, '') AS nearby"))
        .agg(
            count("*").alias("together"), count_if("has_keyword").alias("with_keyword")
        )
    )
    mirror_sql = "stack(2, word, offset, nearby, nearby, -offset, word) AS (word, offset, nearby)"
    return forward_counts.selectExpr(mirror_sql, "together", "with_keyword").filter(
        "word != ''"
    )


def _build_context_vectors(
    cooccurrences: DataFrame, word_counts: DataFrame, min_count: int
) -> DataFrame:
    """Compute the PPMI `weight` per word and context, dropping pairs below `min_count` as noise."""
    context_counts = cooccurrences.groupBy(*_CONTEXT_COLUMNS).agg(
        F.sum("together").alias("uses")
    )
    total_tokens = word_counts.agg(F.sum("occurrences")).scalar()
    frequent_pairs = splittable_join(
        cooccurrences.filter(col("together") >= min_count), word_counts, ["word"]
    )
    return materialize(
        splittable_join(frequent_pairs, context_counts, _CONTEXT_COLUMNS)
        .withColumn("weight", log(expr("together / occurrences / uses") * total_tokens))
        .filter("weight > 0")
        .select("word", *_CONTEXT_COLUMNS, "weight")
    )


def _compute_cosine_similarities(vectors: DataFrame, keyword: str) -> DataFrame:
    """Compute the cosine similarity between `keyword` and each word sharing a context with it."""
    target = vectors.filter(col("word") == keyword).toDF(
        "keyword", *_CONTEXT_COLUMNS, "target"
    )
    target_norm = target.agg(expr("sqrt(sum(target * target))")).scalar()
    cosine = expr("sum(weight * target) / sqrt(sum(weight * weight))") / target_norm
    return (
        vectors.join(target, _CONTEXT_COLUMNS, "left")
        .groupBy("word")
        .agg(F.max("keyword").alias("keyword"), cosine.alias("similarity"))
        .filter("keyword IS NOT NULL")
    )
