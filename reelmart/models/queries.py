"""Queries that train and apply each model on a full archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.models.demand import forecast_demand
from reelmart.models.neighbours import find_nearest_words
from reelmart.models.recommendations import get_purchases_before, recommend
from reelmart.models.repeat_purchase import forecast_repeat_purchases
from reelmart.models.segments import build_buyer_features, segment_buyers
from reelmart.models.sentiment import assign_splits, score_reviews, train_classifier
from reelmart.models.topics import find_topics
from reelmart.operators.partitions import spread
from reelmart.plans.cleaning import customer_lines, flag_reviews
from reelmart.sources.archive import Archive
from reelmart.sources.scratch import materialize, create_scratch_folder

# Data on or after these dates is held out for model evaluation.
HOLDOUT_START_DATE = "2022-07-01"
FORECAST_START_DATE = date(2022, 10, 1)


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled reviews from before mid-2022, save the model and score every review."""
    archive = Archive(spark, data_dir)
    reviews = materialize(
        assign_splits(archive.reviews, archive.labels, HOLDOUT_START_DATE)
    )
    model_path = f"{create_scratch_folder(spark, 'model')}/sentiment"
    train_classifier(spread(reviews.filter("role = 'train'")), model_path)
    return score_reviews(spread(reviews), model_path, "role")


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase probability for Q4 2022, with the actual outcome."""
    archive = Archive(spark, data_dir)
    reviews = flag_reviews(archive.reviews)
    lines = customer_lines(archive.purchases)
    return forecast_repeat_purchases(reviews, lines, FORECAST_START_DATE)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by spending and review behaviour."""
    archive = Archive(spark, data_dir)
    reviews = flag_reviews(archive.reviews)
    lines = customer_lines(archive.purchases)
    return segment_buyers(build_buyer_features(reviews, lines))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on sales before mid-2022."""
    lines = customer_lines(Archive(spark, data_dir).purchases)
    return recommend(get_purchases_before(lines, HOLDOUT_START_DATE))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual weekly units per product for Q4 2022."""
    return forecast_demand(
        customer_lines(Archive(spark, data_dir).purchases), FORECAST_START_DATE
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review topic with its top words, review count and positive share."""
    archive = Archive(spark, data_dir)
    return find_topics(spread(archive.reviews), archive.stop_words)


def keyword_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to twenty words similar to the keyword, as candidates for extending the rule."""
    archive = Archive(spark, data_dir)
    return find_nearest_words(spread(archive.reviews), archive.stop_words)
