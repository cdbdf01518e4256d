"""Jobs that run the models on a directory of tables.

Predictive models train only on reviews written before `train_until`, so their predictions for
later reviews can be evaluated against actual outcomes.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from starledger.functions.times import instant
from starledger.models import (
    aspects,
    classifiers,
    forecast,
    offsets,
    recommender,
    segments,
    suspicion,
    topics,
)
from starledger.operators.keys import flag_images
from starledger.operators.versions import current_reviews, text_length
from starledger.sources.tables import read_current_reviews, read_recent_log, read_table

TRAIN_UNTIL = datetime(2024, 1, 1, tzinfo=UTC)


def debiased_product_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each product's rating, adjusted for reviewer bias."""
    return offsets.debiased_ratings(read_current_reviews(spark, tables_dir))


def predict_ratings(
    spark: SparkSession, tables_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict the rating a user will give a product."""
    return offsets.predict_ratings(*_split_by_time(spark, tables_dir, train_until))


def predict_sentiment(
    spark: SparkSession, tables_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict the sentiment of each held-out review from its title and text alone."""
    return classifiers.predict_sentiment(
        *_split_by_time(spark, tables_dir, train_until)
    )


def predict_helpful_reviews(
    spark: SparkSession, tables_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict the helpfulness of each held-out review, so it can be ranked before it has votes."""
    images = read_table(spark, tables_dir, "review_images")
    train_df, test_df = _split_by_time(spark, tables_dir, train_until, text_length())
    return classifiers.predict_helpful(
        flag_images(train_df, images), flag_images(test_df, images)
    )


def recommend_products(
    spark: SparkSession, tables_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Recommend ten product families to each known reviewer."""
    train_df, _ = _split_by_time(spark, tables_dir, train_until)
    return recommender.recommend(train_df)


def forecast_review_volume(
    spark: SparkSession, tables_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Forecast each product family's review counts for the next twelve months, with actuals."""
    return forecast.forecast_volume(
        read_current_reviews(spark, tables_dir), train_until
    )


def reviewer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group active reviewers into five segments by activity, ratings, verified share and votes."""
    return segments.reviewer_segments(read_current_reviews(spark, tables_dir))


def review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract review topics with their top terms, share of reviews and mean rating."""
    return topics.review_topics(read_current_reviews(spark, tables_dir))


def product_aspect_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count total, positive and negative mentions of each aspect per product family."""
    return aspects.aspect_sentiment(read_current_reviews(spark, tables_dir))


def suspicious_review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score how likely each review is to be fake, based on its timing, text, rating and author."""
    images = read_table(spark, tables_dir, "review_images")
    return suspicion.suspicion_scores(read_table(spark, tables_dir, "reviews"), images)


def _split_by_time(
    spark: SparkSession,
    tables_dir: str,
    moment: datetime,
    derived: dict[str, Column] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split current reviews into train (before `moment`) and test sets, excluding undated ones."""
    reviews = read_current_reviews(spark, tables_dir, derived)
    recent_log = read_recent_log(spark, tables_dir, moment).withColumns(derived or {})
    return reviews.filter(col("timestamp") < instant(moment)), current_reviews(
        recent_log
    )
