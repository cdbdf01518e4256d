"""Product and product family rating metrics. All functions expect deduplicated reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    grouping,
    least,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starledger.functions import measures as m
from starledger.operators.ranking import rank_all, top_per_group, top_with_detail
from starledger.operators.skew import lookup_join
from starledger.operators.versions import version_order
from starledger.sources.scratch import materialize


def product_popularity(
    reviews: DataFrame,
    min_reviews: int = 5,
    top: int = 100,
    log: DataFrame | None = None,
) -> DataFrame:
    """Return the most reviewed products with rating, vote and distinct reviewer metrics.

    Distinct reviewers are counted in a second scan. The underlying review `log` has the same
    keys, so passing it avoids deduplicating twice.
    """
    product_stats = reviews.groupBy("asin").agg(
        m.review_count(),
        m.avg_rating(),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        m.total_helpful_votes(),
        m.total_negative_votes(),
    )
    eligible = product_stats.filter(col("review_count") >= min_reviews)
    product_users = (reviews if log is None else log).select("asin", "user_id")
    reviewer_count = count_distinct("user_id").alias("unique_reviewers")
    return top_with_detail(
        eligible, "asin", "review_count", top, product_users, reviewer_count
    )


def sample_rated_products(
    reviews: DataFrame, size: int = 1000, min_reviews: int = 5, seed: int = 0
) -> DataFrame:
    """Return review count and average rating for a uniform sample of eligible products.

    Products are ordered by a seeded hash of their ID, so the sample is independent of row order.
    """
    product_stats = reviews.groupBy("asin").agg(m.review_count(), m.avg_rating())
    eligible = product_stats.filter(col("review_count") >= min_reviews)
    return eligible.orderBy(xxhash64(lit(seed), "asin"), "asin").limit(size)


def product_stats(reviews: DataFrame) -> DataFrame:
    """Compute rating, vote and review date statistics for each product.

    Statistics are derived from a per-product rating histogram, so even the median needs only
    one row per distinct rating.
    """
    histogram = reviews.groupBy("asin", "rating").agg(
        F.count("*").alias("reviews"),
        count_if("verified_purchase").alias("verified"),
        m.total_helpful_votes(),
        F.min("timestamp").alias("first_review"),
        F.max("timestamp").alias("last_review"),
    )
    rating = col("rating").cast("bigint")
    count = F.sum("reviews")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("bigint") * col("reviews")) / count

    variance = greatest(
        weighted_mean(rating * rating) - weighted_mean(rating) ** 2, lit(0.0)
    )
    return histogram.groupBy("asin").agg(
        count.alias("review_count"),
        weighted_mean(rating).alias("avg_rating"),
        percentile("rating", 0.5, col("reviews")).alias("median_rating"),
        sqrt(variance).alias("rating_stddev"),
        weighted_mean(rating <= 2).alias("low_share"),
        weighted_mean(rating >= 4).alias("high_share"),
        (F.sum("verified") / count).alias("verified_share"),
        *m.sums("total_helpful_votes"),
        F.min("first_review").alias("first_review"),
        F.max("last_review").alias("last_review"),
    )


def rollup_families(reviews: DataFrame) -> DataFrame:
    """Aggregate variants, reviews and reviewers by parent product, with its top variant."""
    by_variant_or_reviewer = reviews.groupingSets(
        [["parent_asin", "asin"], ["parent_asin", "user_id"]],
        "parent_asin",
        "asin",
        "user_id",
    )
    is_variant = grouping("asin") == 0
    subtotals = by_variant_or_reviewer.agg(
        when(is_variant, F.count("*")).alias("reviews"),
        when(is_variant, F.sum("rating")).alias("rating_sum"),
    )
    count = col("reviews")
    variant_mean = col("rating_sum") / col("reviews")
    top_variant = F.min(when(count.isNotNull(), struct(-count, "asin")))
    return subtotals.groupBy("parent_asin").agg(
        F.count(count).alias("variants"),
        F.sum(count).alias("review_count"),
        count_if(count.isNull()).alias("unique_reviewers"),
        (F.sum("rating_sum") / F.sum(count)).alias("avg_rating"),
        top_variant["asin"].alias("top_asin"),
        (F.max(count) / F.sum(count)).alias("top_asin_share"),
        F.min(variant_mean).alias("lowest_variant_rating"),
        F.max(variant_mean).alias("highest_variant_rating"),
    )


def compute_variant_gaps(
    reviews: DataFrame, min_group_size: int = 5, z_threshold: float = -3.0
) -> DataFrame:
    """Compare each variant's average rating with that of the other variants in its family.

    Both groups need at least `min_group_size` reviews. `z_score` is the difference in standard
    errors, under the null hypothesis that a family's ratings are randomly assigned to its
    variants; it is null if all ratings are equal. At the default threshold, about one variant in
    700 is flagged `is_weak` by chance. Rows with missing product IDs ('') are excluded.
    """
    with_ids = reviews.filter((col("asin") != "") & (col("parent_asin") != ""))
    valid_reviews = with_ids.filter(m.has_star_rating())
    sum_sq = F.sum(col("rating") * col("rating")).alias("squares")
    variant_stats = materialize(
        valid_reviews.groupBy("parent_asin", "asin").agg(
            m.review_count(), m.rating_sum(), sum_sq
        )
    )
    count = col("review_count")
    rating_sum = col("rating_sum")
    family_stats = variant_stats.groupBy("parent_asin").agg(
        F.sum(count).alias("family_count"),
        F.sum(rating_sum).alias("family_sum"),
        (
            F.sum("squares") / F.sum(count) - (F.sum(rating_sum) / F.sum(count)) ** 2
        ).alias("variance"),
    )
    sibling_count = col("family_count") - count
    sibling_mean = try_divide(col("family_sum") - rating_sum, sibling_count)
    std_error = sqrt(
        col("variance") * try_divide("family_count", sibling_count) / count
    )
    eligible = lookup_join(variant_stats, family_stats, ["parent_asin"]).filter(
        least(count, sibling_count) >= min_group_size
    )
    z_score = try_divide(rating_sum / count - sibling_mean, std_error)
    return eligible.select(
        "parent_asin",
        "asin",
        count,
        (rating_sum / count).alias("avg_rating"),
        sibling_count.alias("sibling_count"),
        sibling_mean.alias("sibling_avg_rating"),
        z_score.alias("z_score"),
        (m.or_zero(F.round(z_score, 9)) < z_threshold).alias("is_weak"),
    )


def rank_by_bayesian_average(reviews: DataFrame, prior_reviews: int = 10) -> DataFrame:
    """Rank all products by Bayesian average, weighting the global mean as `prior_reviews` reviews.

    This keeps a product with a single five-star review from outranking an established one.
    """
    valid_reviews = reviews.filter(m.has_star_rating())
    product_stats = materialize(
        valid_reviews.groupBy("asin").agg(m.review_count(), m.rating_sum())
    )
    global_mean = product_stats.agg(
        F.sum("rating_sum") / F.sum("review_count")
    ).scalar()
    rating_sum = col("rating_sum")
    count = col("review_count")
    scored = product_stats.select(
        "asin",
        count,
        (rating_sum / count).alias("avg_rating"),
        ((rating_sum + prior_reviews * global_mean) / (count + prior_reviews)).alias(
            "score"
        ),
    )
    return rank_all(scored, [desc("score"), desc("review_count"), "asin"])


def most_helpful_reviews(reviews: DataFrame, per_side: int = 3) -> DataFrame:
    """Return each product's top favourable (rating >= 4) and critical reviews by helpful votes."""
    sentiment = when(col("rating") >= 4, "favourable").otherwise("critical")
    upvoted = reviews.filter(col("helpful_vote") > 0).withColumn("side", sentiment)
    order_by = [
        desc_nulls_last(name) for name in ["helpful_vote", *version_order(reviews)]
    ]
    return top_per_group(upvoted, ["asin", "side"], order_by, per_side).select(
        "asin",
        "side",
        "rank",
        "user_id",
        "parent_asin",
        "rating",
        "helpful_vote",
        "title",
    )


def verified_rating_gap(reviews: DataFrame, min_group_size: int = 3) -> DataFrame:
    """Compare unverified and verified average ratings per product, flagging gaps of >= 1 star."""
    groups = {
        "verified": col("verified_purchase"),
        "unverified": ~col("verified_purchase"),
    }
    product_stats = reviews.groupBy("asin").agg(
        *(count_if(cond).alias(f"{group}_count") for group, cond in groups.items()),
        *(
            F.sum(when(cond, col("rating"))).alias(f"{group}_sum")
            for group, cond in groups.items()
        ),
    )
    counts = {group: col(f"{group}_count") for group in groups}
    sums = {group: col(f"{group}_sum") for group in groups}
    # Cross-multiply so that rounding error cannot hide a gap of exactly one star.
    n_verified, n_unverified = (counts[group].cast("decimal(18,0)") for group in groups)
    gap = sums["unverified"] * n_verified - sums["verified"] * n_unverified
    threshold = n_verified * n_unverified
    verdict = when(gap >= threshold, "inflated").when(gap <= -threshold, "deflated")
    return product_stats.filter(least(*counts.values()) >= min_group_size).select(
        "asin",
        *counts.values(),
        *((sums[group] / counts[group]).alias(f"{group}_avg") for group in groups),
        verdict.otherwise("similar").alias("verdict"),
    )
