"""Tokenization and stop word removal for review text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode,
    lower,
    sha2,
    to_json,
)

from reelmart.functions.text import tokens, filter_stop_words
from reelmart.operators.joins import splittable_join

# Stop word lists up to this size are inlined as literals; larger ones are joined.
MAX_INLINE_STOP_WORDS = 2_000


def lowercase_stop_words(stop_words: DataFrame) -> DataFrame:
    """Lowercase the stop words to match the tokenizer's output."""
    return stop_words.select(lower("word").alias("word"))


def tokenize(reviews: DataFrame, output_column: str = "words") -> DataFrame:
    """Replace `review_str` with an array of its tokens in `output_column`."""
    return reviews.withColumn(output_column, tokens(col("review_str"))).drop(
        "review_str"
    )


def filter_out_stop_word_rows(
    df: DataFrame, stop_words: DataFrame, max_inline: int = MAX_INLINE_STOP_WORDS
) -> DataFrame:
    """Drop rows whose `word` is null or in the lowercased stop word list."""
    non_null_df = df.filter("word IS NOT NULL")
    if (stop_word_list := _collect_if_small(stop_words, max_inline)) is not None:
        return non_null_df.filter(~col("word").isin(stop_word_list))
    return non_null_df.join(lowercase_stop_words(stop_words), "word", "left_anti")


def drop_stop_words(
    df: DataFrame,
    column: str,
    stop_words: DataFrame,
    max_inline: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Remove tokens that match the lowercased stop word list from the arrays in `column`."""
    if (stop_word_list := _collect_if_small(stop_words, max_inline)) is not None:
        return df.withColumn(column, filter_stop_words(col(column), stop_word_list))

    keyed_df = df.withColumn("_tokens_id", sha2(to_json(column), 256))
    matched_stop_words = (
        keyed_df.select("_tokens_id", explode(array_distinct(column)).alias("word"))
        .join(lowercase_stop_words(stop_words), "word", "left_semi")
        .groupBy("_tokens_id")
        .agg(collect_set("word").alias("_found"))
    )
    filtered_tokens = F.filter(
        column, lambda token: ~array_contains("_found", token).eqNullSafe(True)
    )
    joined_df = splittable_join(keyed_df, matched_stop_words, ["_tokens_id"], "left")
    return joined_df.withColumn(column, filtered_tokens).select(*df.columns)


def _collect_if_small(stop_words: DataFrame, limit: int) -> list[str] | None:
    """Collect the stop words to the driver, or return None if there are more than `limit`."""
    stop_word_list = [
        row.word for row in lowercase_stop_words(stop_words).take(limit + 1)
    ]
    return stop_word_list if len(stop_word_list) <= limit else None
