"""Drivers of average rating changes over time. All functions expect deduplicated reviews.

Only reviews with a timestamp and a 1-5 star rating are included. They are pre-aggregated by
product and month, so each window partition holds at most one row per month.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lag, when

from starledger.functions import measures as m
from starledger.functions.times import looks_like_epoch_seconds, month_number, utc_month
from starledger.operators.versions import filter_dated


def decompose_rating_changes(reviews: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in average rating into rating and mix effects.

    `rating_effect` sums the rating changes of products reviewed in both months, each weighted by
    its average share of reviews across the two. `mix_effect` is the residual, caused by review
    volume shifting between products. The change and both effects are null if the previous month
    had no reviews.
    """
    count = col("review_count")
    rating_sum = col("rating_sum")
    product_window = Window.partitionBy("asin")
    product_changes = _aggregate_by_product_month(reviews).withColumns(
        {
            "count_before": _previous_month_value(count, product_window),
            "shift": rating_sum / count
            - _previous_month_value(rating_sum / count, product_window),
        }
    )
    monthly_stats = product_changes.groupBy("month").agg(
        *m.sums("review_count"),
        (F.sum(rating_sum) / F.sum(count)).alias("avg_rating"),
        m.or_zero(F.sum(col("shift") * count)).alias("shift_now"),
        m.or_zero(F.sum(col("shift") * col("count_before"))).alias("shift_before"),
    )
    global_window = Window.partitionBy()
    rating_change = col("avg_rating") - _previous_month_value(
        col("avg_rating"), global_window
    )
    rating_effect = (
        col("shift_now") / count
        + col("shift_before") / _previous_month_value(count, global_window)
    ) / 2
    return monthly_stats.select(
        "month",
        count,
        "avg_rating",
        rating_change.alias("rating_change"),
        rating_effect.alias("rating_effect"),
        (rating_change - rating_effect).alias("mix_effect"),
    )


def rating_by_product_age(reviews: DataFrame) -> DataFrame:
    """Aggregate review counts and ratings by calendar months since each product's first review.

    `avg_deviation` compares each review with its own product's mean, which separates the age
    effect from survivorship bias. Timestamps that look like misparsed epoch seconds are excluded,
    since a single one would add decades to a product's age.
    """
    count = col("review_count")
    rating_sum = col("rating_sum")
    by_product = Window.partitionBy("asin")
    with_age = _aggregate_by_product_month(
        reviews.filter(~looks_like_epoch_seconds("timestamp"))
    ).withColumns(
        {
            "age_months": month_number("month")
            - month_number(F.min("month").over(by_product)),
            "surplus": rating_sum
            - count
            * (F.sum(rating_sum).over(by_product) / F.sum(count).over(by_product)),
        }
    )
    return with_age.groupBy("age_months").agg(
        F.count("*").alias("products"),
        *m.sums("review_count"),
        (F.sum(rating_sum) / F.sum(count)).alias("avg_rating"),
        (F.sum("surplus") / F.sum(count)).alias("avg_deviation"),
    )


def _aggregate_by_product_month(reviews: DataFrame) -> DataFrame:
    valid_reviews = filter_dated(reviews).filter(m.has_star_rating())
    by_month = valid_reviews.groupBy("asin", utc_month("timestamp").alias("month"))
    return by_month.agg(m.review_count(), m.rating_sum())


def _previous_month_value(value: Column, window: WindowSpec) -> Column:
    ordered_window = window.orderBy("month")
    is_consecutive = lag("month").over(ordered_window) == add_months("month", -1)
    return when(is_consecutive, lag(value).over(ordered_window))
