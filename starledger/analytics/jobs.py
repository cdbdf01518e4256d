"""Analytics jobs that read from a directory of tables.

Jobs that write a table publish it to the database at `output_dir` (scratch space by default)
and return the written rows.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starledger.analytics import (
    estimates,
    helpfulness,
    networks,
    overview,
    product_trends,
    products,
    rating_dynamics,
    reviewers,
    timeline,
    trends,
    wording,
)
from starledger.functions.measures import is_low_rated
from starledger.operators.keys import flag_images
from starledger.operators.versions import current_reviews, text_length
from starledger.sources.database import Database
from starledger.sources.tables import (
    read_current_reviews,
    read_recent_log,
    read_reviews_and_log,
    read_table,
)

HALVES_OF_2024 = product_trends.Periods(
    start=datetime(2024, 1, 1, tzinfo=UTC),
    turn=datetime(2024, 7, 1, tzinfo=UTC),
    end=datetime(2025, 1, 1, tzinfo=UTC),
)


def data_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the dataset's review, product and reviewer counts and its date range."""
    return overview.data_overview(read_current_reviews(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the count and percentage of reviews per rating."""
    return overview.rating_distribution(read_current_reviews(spark, tables_dir))


def verified_vs_unverified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare verified and unverified purchases by review count and mean rating."""
    return overview.verified_vs_unverified(read_current_reviews(spark, tables_dir))


def review_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the concentration of reviews across users and across products."""
    return overview.review_concentration(read_current_reviews(spark, tables_dir))


def dashboard_cube(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write review metrics by year, rating and verified status, with all subtotals."""
    cube = overview.build_dashboard_cube(read_current_reviews(spark, tables_dir))
    return Database(spark, output_dir).publish("dashboard_cube", cube)


def product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 100 most reviewed products with rating, vote and reviewer metrics."""
    reviews, log = read_reviews_and_log(spark, tables_dir)
    return products.product_popularity(reviews, log=log)


def sample_rated_products(
    spark: SparkSession, tables_dir: str, seed: int = 0
) -> DataFrame:
    """Randomly sample 1000 products for an unbiased plot of mean rating against review count."""
    return products.sample_rated_products(
        read_current_reviews(spark, tables_dir), seed=seed
    )


def product_stats_table(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rating, vote and date statistics for every product."""
    stats = products.product_stats(read_current_reviews(spark, tables_dir))
    return Database(spark, output_dir).publish("product_stats", stats)


def product_family_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up variants to their parent product, including each family's most reviewed variant."""
    return products.rollup_families(read_current_reviews(spark, tables_dir))


def variant_rating_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each variant's rating with the rest of its family to spot a faulty size or model."""
    return products.compute_variant_gaps(read_current_reviews(spark, tables_dir))


def weighted_product_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all products by Bayesian average rating to account for low review counts."""
    return products.rank_by_bayesian_average(read_current_reviews(spark, tables_dir))


def most_helpful_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three most helpful favourable and critical reviews of every product."""
    return products.most_helpful_reviews(read_current_reviews(spark, tables_dir))


def verified_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find products with a large gap between unverified and verified ratings."""
    return products.verified_rating_gap(read_current_reviews(spark, tables_dir))


def top_products_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most reviewed products per month, with their previous month's rank."""
    return product_trends.top_products_per_month(
        read_current_reviews(spark, tables_dir)
    )


def trending_products(
    spark: SparkSession,
    tables_dir: str,
    periods: product_trends.Periods = HALVES_OF_2024,
) -> DataFrame:
    """Return the 100 products whose review volume grew most between the two periods."""
    reviews = current_reviews(read_recent_log(spark, tables_dir, periods.start))
    return product_trends.trending_products(reviews, periods)


def product_rating_shifts(
    spark: SparkSession,
    tables_dir: str,
    periods: product_trends.Periods = HALVES_OF_2024,
) -> DataFrame:
    """Find products whose rating changed significantly between the two periods."""
    reviews = current_reviews(read_recent_log(spark, tables_dir, periods.start))
    return product_trends.detect_rating_shifts(reviews, periods)


def review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find days on which a product's review count was at least ten times its baseline."""
    return product_trends.detect_review_bursts(read_current_reviews(spark, tables_dir))


def product_rating_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the product's point-in-time rating as of each review."""
    return timeline.build_rating_timeline(read_current_reviews(spark, tables_dir))


def temporal_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean rating and the review, product and reviewer counts per month."""
    return trends.temporal_trends(read_current_reviews(spark, tables_dir))


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly and yearly review growth, with counts of new users and products."""
    return trends.compute_monthly_growth(read_current_reviews(spark, tables_dir))


def daily_trends_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a gap-filled daily series with weekly totals and rolling 28-day active users."""
    return trends.compute_daily_trends(read_current_reviews(spark, tables_dir))


def review_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute review volume and rating by month of the year, weekday and hour."""
    return trends.compute_seasonality(read_current_reviews(spark, tables_dir))


def monthly_rating_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose monthly rating changes into within-product and product mix effects."""
    return rating_dynamics.decompose_rating_changes(
        read_current_reviews(spark, tables_dir)
    )


def rating_by_product_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute review volume and rating by months since a product's first review."""
    return rating_dynamics.rating_by_product_age(
        read_current_reviews(spark, tables_dir)
    )


def user_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 1000 most active reviewers with rating, vote and verified purchase metrics."""
    reviews, log = read_reviews_and_log(spark, tables_dir)
    return reviewers.user_behavior(reviews, log=log)


def reviewer_profiles(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each reviewer's activity and how their ratings compare with other reviewers'."""
    profiles = reviewers.build_reviewer_profiles(
        read_current_reviews(spark, tables_dir)
    )
    return Database(spark, output_dir).publish("reviewer_profiles", profiles)


def reviewer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute retention for monthly cohorts of first-time reviewers."""
    return reviewers.compute_cohort_retention(read_current_reviews(spark, tables_dir))


def helpfulness_by_review_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute helpful vote statistics by review length, rating and image presence."""
    return helpfulness.helpfulness_by_review_features(
        _read_reviews_with_features(spark, tables_dir)
    )


def review_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute correlations among rating, votes, length, verified status and image presence."""
    return helpfulness.compute_correlations(
        _read_reviews_with_features(spark, tables_dir)
    )


def sentiment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the terms that distinguish negative and positive reviews."""
    return wording.sentiment_terms(read_current_reviews(spark, tables_dir))


def product_complaint_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most characteristic terms in each family's low-rated reviews."""
    # Other rows are still needed for deduplication, but their text is nulled to avoid shuffling it.
    complaint = when(is_low_rated(), col("text"))
    return wording.complaint_terms(
        read_current_reviews(spark, tables_dir, {"text": complaint})
    )


def co_reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return, for each family, the ten families that share the most reviewers with it."""
    return networks.co_reviewed_products(read_table(spark, tables_dir, "reviews"))


def product_family_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group variants listed under changing parents into families using connected components."""
    return networks.find_product_families(read_table(spark, tables_dir, "reviews"))


def reviewer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find groups of users whose unverified reviews repeatedly match on product, rating and day."""
    return networks.find_reviewer_rings(read_current_reviews(spark, tables_dir))


def approx_data_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate review, product and user counts in a single scan of the raw log."""
    return estimates.approx_overview(read_table(spark, tables_dir, "reviews"))


def approx_trend_rollup(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches, and estimate products and users per month, year and overall."""
    sketches = estimates.build_monthly_sketches(read_current_reviews(spark, tables_dir))
    published_sketches = Database(spark, output_dir).publish(
        "monthly_sketches", sketches
    )
    return estimates.rollup_sketches(published_sketches)


def approx_review_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of length and votes for each rating."""
    return estimates.approx_quantiles(
        read_current_reviews(spark, tables_dir, text_length())
    )


def approx_frequent_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the most frequent products, families and users in the review log."""
    return estimates.find_frequent_ids(read_table(spark, tables_dir, "reviews"))


def _read_reviews_with_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = read_current_reviews(spark, tables_dir, text_length())
    return flag_images(reviews, read_table(spark, tables_dir, "review_images"))
