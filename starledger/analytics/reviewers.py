"""Reviewer activity and retention metrics. All functions expect deduplicated reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, try_divide, when

from starledger.functions import measures as m
from starledger.functions.times import month_number, utc_day, utc_month
from starledger.operators.ranking import top_with_detail
from starledger.operators.skew import lookup_join
from starledger.operators.versions import filter_dated
from starledger.sources.scratch import materialize


def user_behavior(
    reviews: DataFrame,
    min_reviews: int = 3,
    top: int = 1000,
    log: DataFrame | None = None,
) -> DataFrame:
    """Return the most active reviewers with rating, vote and verified purchase metrics.

    `helpfulness_ratio` keeps the report's legacy definition: total helpful votes divided by one.
    Distinct products are counted in a second scan, using the underlying review `log` if provided.
    """
    user_stats = reviews.groupBy("user_id").agg(
        count("*").alias("total_reviews"),
        m.avg_rating(),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        m.total_helpful_votes(),
        m.total_negative_votes(),
        count_if("verified_purchase").alias("verified_purchases"),
    )
    eligible = user_stats.filter(col("total_reviews") >= min_reviews)
    user_products = (reviews if log is None else log).select("user_id", "asin")
    top_users = top_with_detail(
        eligible, "user_id", "total_reviews", top, user_products, m.unique_products()
    )
    return top_users.select(
        "user_id",
        "total_reviews",
        "avg_rating",
        "min_rating",
        "max_rating",
        "unique_products",
        "total_helpful_votes",
        "total_negative_votes",
        "verified_purchases",
        (col("verified_purchases") / col("total_reviews")).alias("verified_ratio"),
        col("total_helpful_votes").cast("double").alias("helpfulness_ratio"),
    )


def build_reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Build per-reviewer profiles with activity, average rating and a leave-one-out baseline.

    `others_avg_rating` is each product's mean rating from all other users, averaged over the
    user's reviews.
    """
    ratings = materialize(reviews.select("user_id", "asin", "rating", "timestamp"))
    return (
        _aggregate_user_activity(ratings)
        .join(_leave_one_out_ratings(ratings), "user_id")
        .select(
            "user_id",
            "total_reviews",
            "avg_rating",
            "others_avg_rating",
            "first_review",
            "last_review",
            "active_days",
            "longest_pause_days",
        )
    )


def compute_cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by month of first review."""
    user_months = (
        filter_dated(reviews)
        .select("user_id", utc_month("timestamp").alias("month"))
        .distinct()
    )
    with_cohort = user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
    )
    cohort_age = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohort_counts = with_cohort.groupBy("cohort_month", cohort_age).agg(
        count("*").alias("active_users")
    )
    # All users are active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_users") / cohort_size}
    )


def _aggregate_user_activity(reviews: DataFrame) -> DataFrame:
    daily_activity = reviews.groupBy("user_id", utc_day("timestamp").alias("day")).agg(
        m.review_count(),
        m.rating_sum(),
        F.min("timestamp").alias("first_review"),
        F.max("timestamp").alias("last_review"),
    )
    previous_day = lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    return (
        daily_activity.withColumn("pause", datediff("day", previous_day))
        .groupBy("user_id")
        .agg(
            F.sum("review_count").alias("total_reviews"),
            (F.sum("rating_sum") / F.sum("review_count")).alias("avg_rating"),
            F.min("first_review").alias("first_review"),
            F.max("last_review").alias("last_review"),
            count("day").alias("active_days"),
            F.max("pause").alias("longest_pause_days"),
        )
    )


def _leave_one_out_ratings(reviews: DataFrame) -> DataFrame:
    user_product_totals = reviews.groupBy("asin", "user_id").agg(
        count("*").alias("own_count"), F.sum("rating").alias("own_sum")
    )
    product_totals = reviews.groupBy("asin").agg(m.review_count(), m.rating_sum())
    others_mean = try_divide(
        col("rating_sum") - col("own_sum"), col("review_count") - col("own_count")
    )
    weight = when(others_mean.isNotNull(), col("own_count"))
    return (
        lookup_join(user_product_totals, product_totals, ["asin"])
        .groupBy("user_id")
        .agg((F.sum(weight * others_mean) / F.sum(weight)).alias("others_avg_rating"))
    )
