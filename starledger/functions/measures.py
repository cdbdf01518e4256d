"""Review metric definitions shared across analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    try_sum,
)


def positive_votes() -> Column:
    """Return a review's net votes if positive, otherwise 0 (including for null)."""
    return greatest("helpful_vote", lit(0))


def negative_votes() -> Column:
    """Return a review's net votes if negative, otherwise 0 (including for null)."""
    return least("helpful_vote", lit(0))


def has_star_rating() -> Column:
    """Check whether the rating is between 1 and 5. The store itself accepts 0 to 255."""
    return col("rating").between(1, 5)


def is_low_rated() -> Column:
    """Check whether the rating is one or two stars."""
    return col("rating").between(1, 2)


def is_high_rated() -> Column:
    """Check whether the rating is four or five stars."""
    return col("rating").between(4, 5)


def review_count() -> Column:
    """Count the reviews in a group."""
    return count("*").alias("review_count")


def avg_rating() -> Column:
    """Average the ratings in a group."""
    return avg("rating").alias("avg_rating")


def total_helpful_votes() -> Column:
    """Sum the positive net votes in a group, returning null on 64-bit overflow."""
    return try_sum(positive_votes()).alias("total_helpful_votes")


def total_negative_votes() -> Column:
    """Sum the negative net votes in a group (at most 0), returning null on 64-bit overflow."""
    return try_sum(negative_votes()).alias("total_negative_votes")


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def rating_sum() -> Column:
    """Sum the ratings in a group, so that averages can be rolled up to a coarser grain."""
    return F.sum("rating").alias("rating_sum")


def unique_products() -> Column:
    """Return the exact distinct count of products in a group."""
    return count_distinct("asin").alias("unique_products")


def unique_users() -> Column:
    """Return the exact distinct count of reviewers in a group."""
    return count_distinct("user_id").alias("unique_users")


def sums(*columns: str) -> list[Column]:
    """Sum each column, keeping its name and returning null on 64-bit overflow."""
    return [try_sum(column).alias(column) for column in columns]
