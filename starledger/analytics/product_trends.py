"""Per-product trends in review volume and rating. Every function takes current reviews."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    least,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_samp,
    when,
)

from starledger.functions import measures as m
from starledger.functions.times import instant, utc_day, utc_month
from starledger.operators.ranking import top_overall, top_per_group
from starledger.operators.versions import filter_dated
from starledger.sources.scratch import materialize


class Periods(NamedTuple):
    """Two consecutive half-open periods: [`start`, `turn`) and [`turn`, `end`)."""

    start: datetime
    turn: datetime
    end: datetime


def top_products_per_month(reviews: DataFrame, top: int = 10) -> DataFrame:
    """Return each month's most reviewed products, with their share and previous month's rank.

    To avoid a full sort per month, the previous rank is computed by counting the products ranked
    at or above it. Only the top products are broadcast, at most `top` per calendar month.
    """
    by_month = filter_dated(reviews).groupBy(
        utc_month("timestamp").alias("month"), "asin"
    )
    counts = materialize(by_month.agg(m.review_count()))
    top_products = top_per_group(counts, ["month"], [desc("review_count"), "asin"], top)
    totals = counts.groupBy("month").agg(F.sum("review_count").alias("month_total"))

    previous_month = counts.select(
        add_months("month", 1).alias("month"),
        "asin",
        struct(-col("review_count"), "asin").alias("standing"),
    )
    top_sort_keys = previous_month.join(
        broadcast(top_products), ["month", "asin"], "left_semi"
    )
    all_sort_keys = previous_month.select(
        "month", col("standing").alias("rival_standing")
    )
    previous_ranks = (
        all_sort_keys.join(broadcast(top_sort_keys), "month")
        .filter(col("rival_standing") <= col("standing"))
        .groupBy("month", "asin")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    share = (col("review_count") / col("month_total")).alias("month_share")
    enriched = top_products.join(totals, "month").join(
        previous_ranks, ["month", "asin"], "left"
    )
    return enriched.select(
        "month", "rank", "asin", "review_count", share, "previous_rank"
    )


def trending_products(
    reviews: DataFrame, periods: Periods, min_recent: int = 3, top: int = 100
) -> DataFrame:
    """Find the products whose review count grew most between the two periods.

    Add-one smoothing of both counts keeps `growth` finite for products with no prior reviews.
    """
    ts = col("timestamp")
    start, cutoff, end = map(instant, periods)
    in_range = (ts >= start) & (ts < end)
    is_prior = ts < cutoff
    is_recent = ts >= cutoff
    products = (
        reviews.filter(in_range)
        .groupBy("asin")
        .agg(
            count_if(is_prior).alias("prior_count"),
            count_if(is_recent).alias("recent_count"),
            ((count_if(is_recent) + 1) / (count_if(is_prior) + 1)).alias("growth"),
            avg(when(is_prior, col("rating"))).alias("prior_avg_rating"),
            avg(when(is_recent, col("rating"))).alias("recent_avg_rating"),
        )
    )
    eligible = products.filter(col("recent_count") >= min_recent)
    ranked = top_overall(eligible, [desc("growth"), desc("recent_count"), "asin"], top)
    return ranked.select("rank", *products.columns)


def detect_rating_shifts(
    reviews: DataFrame, periods: Periods, min_per_period: int = 5, min_t: float = 2.0
) -> DataFrame:
    """Find the products whose mean rating changed significantly between the two periods.

    `t_score` is Welch's t-statistic. The variance from rounding to whole stars, 1/12, is added to
    each period's variance so that identical ratings do not produce an infinite score.
    """
    ts = col("timestamp")
    start, cutoff, end = map(instant, periods)
    ratings = {
        "prior": when(ts < cutoff, col("rating")),
        "recent": when(ts >= cutoff, col("rating")),
    }
    prior_se_squared, recent_se_squared = (
        try_divide(var_samp(values) + 1 / 12, F.count(values))
        for values in ratings.values()
    )
    mean_diff = avg(ratings["recent"]) - avg(ratings["prior"])
    products = (
        reviews.filter(m.has_star_rating() & (ts >= start) & (ts < end))
        .groupBy("asin")
        .agg(
            *(
                F.count(values).alias(f"{period}_count")
                for period, values in ratings.items()
            ),
            *(
                avg(values).alias(f"{period}_avg_rating")
                for period, values in ratings.items()
            ),
            (mean_diff / sqrt(prior_se_squared + recent_se_squared)).alias("t_score"),
        )
    )
    has_min_reviews = least("prior_count", "recent_count") >= min_per_period
    return products.filter(has_min_reviews & (F.round(F.abs("t_score"), 9) >= min_t))


def detect_review_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 10, baseline_days: int = 28
) -> DataFrame:
    """Find days when a product's review count is at least `factor` times its trailing daily mean.

    The window runs over each product's daily aggregates rather than its individual reviews.
    """
    by_day = filter_dated(reviews).groupBy("asin", utc_day("timestamp").alias("day"))
    daily = by_day.agg(
        m.review_count(),
        m.avg_rating(),
        count_if(~col("verified_purchase")).alias("unverified_count"),
    )
    product_window = Window.partitionBy("asin").orderBy(unix_date("day"))
    count = col("review_count")
    prior_count = col("prior_count")
    baseline = m.or_zero(
        F.sum(count).over(product_window.rangeBetween(-baseline_days, -1))
    )
    return (
        daily.withColumn("prior_count", baseline)
        .filter(
            (count >= min_reviews) & (baseline_days * count >= factor * prior_count)
        )
        .select("asin", "day", count, prior_count, "avg_rating", "unverified_count")
    )
