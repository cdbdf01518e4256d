"""Heuristic scoring for fake review detection.

No labelled data is available, so the score combines interpretable signals that a moderator can
verify. Each signal ranges from 0 to 1 and is returned alongside the score.
"""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starledger.functions import measures as m
from starledger.functions.text import tokenize
from starledger.functions.times import SECONDS_PER_DAY, period_number
from starledger.operators.keys import flag_images
from starledger.operators.skew import lookup_join
from starledger.operators.versions import current_reviews
from starledger.schemas import KEY
from starledger.sources.scratch import materialize

# Each weight is the score produced by that signal alone at full strength.
SIGNAL_WEIGHTS = {
    "product_burst": 0.7,
    "copied_text": 0.6,
    "author_spree": 0.5,
    "one_sided_author": 0.5,
    "rating_outlier": 0.25,
}
# Score multipliers applied when there is evidence that the author owns the product.
VERIFIED_FACTOR = 0.4
IMAGE_FACTOR = 0.7
# Word count at which two users may post identical text by chance. Each word fewer quadruples the
# expected number of chance matches.
MAX_COINCIDENTAL_WORDS = 6

_BASELINE_DAYS = 28


def suspicion_scores(review_log: DataFrame, images: DataFrame) -> DataFrame:
    """Return each current review with its signals and a `score` from 0 (not suspicious) to 1.

    - `product_burst`: the day's unverified reviews with this rating far exceed the product's baseline.
    - `copied_text`: more users posted the same text than expected by chance for its length.
    - `author_spree`: the author wrote many reviews on this day.
    - `one_sided_author`: the author mostly posts unverified one- or five-star reviews.
    - `rating_outlier`: the rating is far from the mean of the product's other reviews.
    """
    words = col("words")
    fingerprint = struct(xxhash64(words).alias("hash"), size(words).alias("words"))
    hashed = review_log.withColumn("words", tokenize("text")).withColumn(
        "wording", fingerprint
    )
    reviews = materialize(
        flag_images(current_reviews(hashed), images).select(
            *KEY,
            "rating",
            "verified_purchase",
            "has_image",
            "wording",
            period_number("timestamp", SECONDS_PER_DAY).alias("day"),
        )
    )
    known_author_reviews = reviews.filter(col("user_id") != "")
    signals = reviews
    for lookup in (
        _score_product_bursts(reviews),
        _score_rating_outliers(reviews),
        _score_copied_texts(reviews),
        _score_author_sprees(known_author_reviews),
        _score_one_sided_authors(known_author_reviews),
    ):
        *join_keys, signal = lookup.columns
        signals = lookup_join(
            signals, lookup.filter(col(signal) > 0), join_keys, "left"
        )

    benign_score = reduce(
        mul, (1 - weight * col(name) for name, weight in SIGNAL_WEIGHTS.items())
    )
    score = (
        (1 - benign_score)
        * when(col("verified_purchase"), VERIFIED_FACTOR).otherwise(1)
        * when(col("has_image"), IMAGE_FACTOR).otherwise(1)
    )
    return signals.fillna(0, list(SIGNAL_WEIGHTS)).select(
        *KEY, "rating", *SIGNAL_WEIGHTS, score.alias("score")
    )


def _score_product_bursts(reviews: DataFrame) -> DataFrame:
    daily = reviews.groupBy("asin", "day", "rating").agg(
        m.review_count(), count_if(~col("verified_purchase")).alias("non_buyers")
    )
    baseline_window = (
        Window.partitionBy("asin").orderBy("day").rangeBetween(-_BASELINE_DAYS, -1)
    )
    baseline = (
        1 + m.or_zero(F.sum("review_count").over(baseline_window)) / _BASELINE_DAYS
    )
    burst_score = _signal_strength(col("non_buyers") / baseline)
    return daily.select("asin", "day", "rating", burst_score.alias("product_burst"))


def _score_rating_outliers(reviews: DataFrame) -> DataFrame:
    histogram = reviews.filter(m.has_star_rating()).groupBy("asin", "rating").count()
    rating = col("rating")
    product_window = Window.partitionBy("asin")
    other_count = F.sum("count").over(product_window) - 1
    other_mean = try_divide(
        F.sum(rating * col("count")).over(product_window) - rating, other_count
    )
    outlier_score = F.abs(rating - other_mean) / 4 * _signal_strength(other_count)
    return histogram.select("asin", "rating", outlier_score.alias("rating_outlier"))


def _score_copied_texts(reviews: DataFrame) -> DataFrame:
    by_text = reviews.filter(col("wording.words") > 0).groupBy("wording")
    baseline = 1 + F.pow(4.0, MAX_COINCIDENTAL_WORDS - col("wording.words"))
    counts = by_text.agg(count_distinct("user_id").alias("users"))
    return counts.select(
        "wording", _signal_strength(col("users") / baseline).alias("copied_text")
    )


def _score_author_sprees(reviews: DataFrame) -> DataFrame:
    # Up to two reviews per day is considered normal.
    return reviews.groupBy("user_id", "day").agg(
        _signal_strength(count("*") / 2).alias("author_spree")
    )


def _score_one_sided_authors(reviews: DataFrame) -> DataFrame:
    extreme_count = count_if(col("rating").isin(1, 5) & ~col("verified_purchase"))
    one_sided_score = extreme_count / count("*") * _signal_strength(extreme_count)
    return reviews.groupBy("user_id").agg(one_sided_score.alias("one_sided_author"))


def _signal_strength(ratio_to_baseline: Column) -> Column:
    """Scale a ratio to 0 at or below the baseline, 0.5 at twice the baseline, and 1 in the limit."""
    return 1 - 1 / greatest(ratio_to_baseline, lit(1))
