"""Behavioural segmentation of reviewers with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
)

from starledger.functions import measures as m
from starledger.sources.scratch import materialize


def reviewer_segments(
    reviews: DataFrame, num_segments: int = 5, min_reviews: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster active users by review count, mean rating, verified purchase ratio and helpful votes.

    Expects current reviews. Counts are log-transformed and all four features are standardised so
    that none dominates.
    """
    user_stats = reviews.groupBy("user_id").agg(
        count("*").alias("total_reviews"),
        m.avg_rating(),
        avg(col("verified_purchase").cast("int")).alias("verified_ratio"),
        m.total_helpful_votes(),
    )
    users = materialize(user_stats.filter(col("total_reviews") >= min_reviews))
    features = [
        ln("total_reviews"),
        col("avg_rating"),
        col("verified_ratio"),
        log1p("total_helpful_votes"),
    ]
    moments = users.agg(
        *(struct(F.min(c) < F.max(c), avg(c), stddev_pop(c)) for c in features)
    )
    scaled_features = [
        (feature - mean) / stddev
        for feature, (has_variance, mean, stddev) in zip(features, moments.first())
        if has_variance
    ]
    if not scaled_features:
        return users.withColumn("segment", lit(0))

    user_vectors = users.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=0.02, predictionCol="segment"
    )
    return k_means.fit(user_vectors).transform(user_vectors).drop("features")
