"""Word-level sentiment lift and frequent words per sentiment class."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    explode_outer,
    expr,
    spark_partition_id,
    try_divide,
)

from reelmart.functions.text import KEYWORD, words
from reelmart.sources.scratch import materialize
from reelmart.text.tokens import filter_out_stop_word_rows, lowercase_stop_words

# A frequent-items sketch with m counters has an error of at most 2.7 / m of the total item count.
_SKETCH_ERROR = 2.7
# Pre-merge sketches in this many groups so no single task merges one from every partition.
_MERGE_GROUPS = 256


def score_words(
    reviews: DataFrame,
    stop_words: DataFrame,
    keyword: str = KEYWORD,
    min_reviews: int = 5,
) -> DataFrame:
    """Compute each word's review counts and `lift`: its positive rate over the overall rate."""
    # Add an empty-string sentinel to every review to get the overall totals in the same pass.
    distinct_words = "explode(array_union(nvl(words, array()), array(''))) AS word"
    counts = materialize(
        _tokenize_and_flag(reviews, keyword)
        .selectExpr("positive_review", distinct_words)
        .groupBy("word")
        .agg(
            count("*").alias("reviews"),
            F.sum("positive_review").alias("positive_reviews"),
        )
        .filter(col("reviews") >= min_reviews)
    )
    positive_rate = expr("positive_reviews / reviews")
    baseline_rate = counts.filter("word = ''").agg(F.max(positive_rate)).scalar()
    return (
        counts.filter(~col("word").isin("", keyword.lower()))
        .join(lowercase_stop_words(stop_words), "word", "left_anti")
        .withColumn("lift", try_divide(positive_rate, baseline_rate))
    )


def find_frequent_words(
    reviews: DataFrame,
    stop_words: DataFrame,
    keyword: str = KEYWORD,
    min_support: float = 0.002,
) -> DataFrame:
    """Find all words that make up at least `min_support` of the tokens in a sentiment class.

    Words below `min_support / 2` are never returned, and the error in `occurrences` is less than
    `min_support / 4` of the class's tokens. Memory and shuffle size depend only on `min_support`,
    not on vocabulary size.
    """
    num_counters = math.ceil(_SKETCH_ERROR / (min_support / 4))
    threshold = min_support * 3 / 4
    # With a plain explode, Spark would tokenize a second time to filter out empty arrays.
    exploded_df = _tokenize_and_flag(reviews, keyword).withColumn(
        "word", explode_outer("words")
    )
    partial_sketch = expr(f"approx_top_k_accumulate(word, {num_counters})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {num_counters})")
    sketches = (
        filter_out_stop_word_rows(exploded_df, stop_words)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("positive_review", "merge_group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("tokens"))
        .groupBy("positive_review")
        .agg(merged_sketch.alias("sketch"), F.sum("tokens").alias("tokens"))
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)}))"
    return (
        sketches.selectExpr("positive_review", "tokens", top_k_expr)
        .filter(col("count") >= col("tokens") * threshold)
        .selectExpr("positive_review", "item AS word", "count AS occurrences")
    )


def _tokenize_and_flag(reviews: DataFrame, keyword: str) -> DataFrame:
    tokenized_df = reviews.select(words(col("review_str")).alias("words"))
    has_keyword = array_contains("words", keyword.lower()).eqNullSafe(True)
    return tokenized_df.withColumn("positive_review", has_keyword.cast("int"))
