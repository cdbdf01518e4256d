"""Relationships between review features and helpful votes.

Both functions take current reviews with `text_length` and `has_image` columns.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    covar_pop,
    greatest,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from starledger.operators.quantiles import values_at_ranks
from starledger.sources.scratch import materialize

# Inclusive lower bound of each text length bucket, in characters.
LENGTH_BUCKETS = (0, 100, 500, 2000)


def helpfulness_by_review_features(
    reviews: DataFrame, length_buckets: Sequence[int] = LENGTH_BUCKETS
) -> DataFrame:
    """Compute vote statistics, including the exact p90, by length bucket, image flag and rating."""
    vote = col("helpful_vote")
    weight = col("reviews")
    lower_bounds = (
        when(col("text_length") >= start, start) for start in length_buckets
    )
    bucketed = reviews.filter(vote.isNotNull()).withColumn(
        "min_length", greatest(*lower_bounds)
    )
    keys = ["min_length", "has_image", "rating"]
    histogram = materialize(
        bucketed.groupBy(*keys, vote).agg(count("*").alias("reviews"))
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("double") * weight) / F.sum(weight)

    means = histogram.groupBy(keys).agg(
        F.sum(weight).alias("review_count"),
        weighted_mean(vote > 0).alias("helpful_share"),
        weighted_mean(vote).alias("avg_votes"),
    )
    p90_rank = {"p90_votes": lambda size: ceil(size * 9 / 10)}
    return means.join(
        values_at_ranks(histogram, keys, "helpful_vote", p90_rank, "reviews"), keys
    )


def compute_correlations(reviews: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of five review measures, excluding nulls per pair.

    The correlation is null if either measure is constant.
    """
    measures = {
        "has_image": "has_image",
        "helpful_vote": "helpful_vote",
        "rating": "rating",
        "text_length": "text_length",
        "verified": "verified_purchase",
    }
    values = reviews.select(
        *(col(c).cast("double").alias(name) for name, c in measures.items())
    )
    # An all-null row doesn't affect the aggregates, but makes each pair appear even on empty input.
    null_row = reviews.sparkSession.range(1).select(
        *(lit(None).alias(name) for name in measures)
    )
    pairs = [
        struct(
            lit(a).alias("measure_a"),
            lit(b).alias("measure_b"),
            when(col(b).isNotNull(), col(a)).alias("x"),
            when(col(a).isNotNull(), col(b)).alias("y"),
        )
        for a, b in combinations(measures, 2)
    ]
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        values.unionByName(null_row)
        .select(inline(array(*pairs)))
        .groupBy("measure_a", "measure_b")
        .agg(
            count("x").alias("review_count"),
            when(both_vary, pearson).alias("correlation"),
        )
    )
