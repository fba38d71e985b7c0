"""Keyword rule analysis: alternative terms, keyword context and accuracy against manual labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    struct,
    trunc,
)

from reelmart.functions.dates import month_start
from reelmart.functions.text import KEYWORD, mentions, words
from reelmart.operators.versions import REVIEW_PRECEDENCE, get_latest_records
from reelmart.plans.cleaning import flag_reviews
from reelmart.text.tokens import lowercase_stop_words

TRACKED_TERMS = ("good", "great", "bad", "boring", "not")


def count_mentions(
    reviews: DataFrame, stop_words: DataFrame, terms: Sequence[str] = TRACKED_TERMS
) -> DataFrame:
    """Count the reviews the keyword rule would flag for each term, by landing month.

    The rule removes stop words first, so a term that is a stop word always has zero mentions.
    """
    terms = list(dict.fromkeys(term.lower() for term in terms))
    text = col("review_str")
    term_counts = [
        struct(lit(term).alias("term"), count_if(mentions(text, term)).alias("holding"))
        for term in terms
    ]
    monthly_counts = reviews.groupBy(
        month_start("landed_at").alias("landed_month")
    ).agg(count("*").alias("reviews"), array(*term_counts).alias("counts"))
    # Safe to broadcast: at most one row per term.
    stop_terms = broadcast(
        lowercase_stop_words(stop_words).filter(col("word").isin(terms)).distinct()
    )
    return (
        monthly_counts.selectExpr("landed_month", "reviews", "inline(counts)")
        .join(stop_terms, expr("term = word"), "left")
        .selectExpr(
            "landed_month",
            "term",
            "reviews",
            "IF(word IS NULL, holding, 0) AS mentions",
        )
        .withColumn("mention_share", expr("mentions / reviews"))
    )


def count_contexts(reviews: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Count keyword occurrences by surface form and previous token, flagging rule matches."""
    keyword = keyword.lower()
    text, form = col("review_str"), col("form")
    stripped_form = regexp_replace(
        form, r"\A\p{Punct}++|(?<!\p{Punct})\p{Punct}++\z", ""
    )
    return (
        reviews.filter(lower(text).contains(keyword))
        .select(words(text).alias("form"))
        .withColumn("previous_word", array_prepend("form", ""))
        .selectExpr("inline(arrays_zip(form, previous_word))")
        .filter(form.contains(keyword) & (stripped_form == keyword))
        .groupBy("form", "previous_word")
        .agg(count("*").alias("occurrences"))
        .withColumn("seen_by_rule", form == keyword)
    )


def evaluate_keyword_rule(
    reviews: DataFrame, labels: DataFrame, keyword: str = KEYWORD
) -> DataFrame:
    """Compute the rule's quarterly confusion matrix on the latest version of labelled reviews."""
    predictions = flag_reviews(get_latest_records(reviews, REVIEW_PRECEDENCE), keyword)
    confusion_matrix = (
        predictions.join(labels.filter("liked IN (0, 1)"), "id_review")
        .groupBy(trunc("landed_at", "quarter").alias("landed_quarter"))
        .agg(
            expr("count_if(positive_review = 1 AND liked = 1) AS true_positives"),
            expr("count_if(positive_review = 1 AND liked = 0) AS false_positives"),
            expr("count_if(positive_review = 0 AND liked = 1) AS false_negatives"),
            expr("count_if(positive_review = 0 AND liked = 0) AS true_negatives"),
            expr("count_if(positive_review = liked) / count(*) AS accuracy"),
        )
    )
    return confusion_matrix.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision",
        "try_divide(true_positives, true_positives + false_negatives) AS recall",
    )
