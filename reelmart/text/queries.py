"""Text analytics queries over all reviews in an archive."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.partitions import spread
from reelmart.sources.archive import Archive
from reelmart.text.keywords import count_contexts, count_mentions, evaluate_keyword_rule
from reelmart.text.tokens import drop_stop_words, tokenize
from reelmart.text.vocabulary import find_frequent_words, score_words


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into lowercase tokens, the first step of the keyword rule."""
    return tokenize(spread(Archive(spark, data_dir).reviews.drop("landed_at")))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens with stop words removed."""
    archive = Archive(spark, data_dir)
    tokenized_df = tokenize(spread(archive.reviews.drop("landed_at")), "clean_words")
    return drop_stop_words(tokenized_df, "clean_words", archive.stop_words)


def keyword_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that each of the five tracked terms would flag per month."""
    archive = Archive(spark, data_dir)
    return count_mentions(spread(archive.reviews), archive.stop_words)


def keyword_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keyword forms and preceding words to show what the rule misses or ignores."""
    return count_contexts(spread(Archive(spark, data_dir).reviews))


def keyword_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyword rule's quarterly accuracy, precision and recall on manual labels."""
    archive = Archive(spark, data_dir)
    return evaluate_keyword_rule(archive.reviews, archive.labels)


def word_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positive-review lift for each word that appears in at least five reviews."""
    archive = Archive(spark, data_dir)
    return score_words(spread(archive.reviews), archive.stop_words)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in positive and non-positive reviews in bounded memory."""
    archive = Archive(spark, data_dir)
    return find_frequent_words(spread(archive.reviews), archive.stop_words)
