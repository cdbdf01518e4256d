"""Term usage in positive and negative reviews. All functions expect deduplicated reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, count_if, explode, ln

from starledger.functions import measures as m
from starledger.functions.text import distinct_terms
from starledger.operators.ranking import top_per_group
from starledger.operators.skew import lookup_join
from starledger.sources.scratch import materialize

# Sentinel term appended to every review, so its counts give the overall totals without a second
# scan. Real terms are never empty, so it cannot collide with one.
_ALL_REVIEWS_SENTINEL = ""


def sentiment_terms(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Count the low-rated and high-rated reviews that contain each term.

    `low_lift` is P(term | low rating) / P(term | high rating), with Laplace smoothing.
    """
    non_neutral = reviews.filter(m.is_low_rated() | m.is_high_rated())
    counts = materialize(
        non_neutral.select("rating", _explode_terms())
        .groupBy("term")
        .agg(
            count_if(m.is_low_rated()).alias("low_reviews"),
            count_if(m.is_high_rated()).alias("high_reviews"),
        )
    )
    is_total = col("term") == _ALL_REVIEWS_SENTINEL

    def smoothed_rate(count_col: str) -> Column:
        return (col(count_col) + 1) / (
            counts.filter(is_total).select(count_col).scalar() + 2
        )

    frequent_terms = counts.filter(
        ~is_total & (col("low_reviews") + col("high_reviews") >= min_reviews)
    )
    return frequent_terms.withColumn(
        "low_lift", smoothed_rate("low_reviews") / smoothed_rate("high_reviews")
    )


def complaint_terms(
    reviews: DataFrame, top: int = 5, min_reviews: int = 2
) -> DataFrame:
    """Return the top terms in each family's low-rated reviews, by TF-IDF across families."""
    family_terms = reviews.filter(m.is_low_rated()).select(
        "parent_asin", _explode_terms()
    )
    counts = materialize(
        family_terms.groupBy("parent_asin", "term").agg(m.review_count())
    )
    family_count = (
        counts.filter(col("term") == _ALL_REVIEWS_SENTINEL).agg(count("*")).scalar()
    )
    doc_freq = counts.groupBy("term").agg(count("*").alias("families"))
    idf = doc_freq.filter(col("families") < family_count).select(
        "term", ln(family_count / col("families")).alias("rarity")
    )
    frequent_terms = counts.filter(col("review_count") >= min_reviews)
    scored = lookup_join(frequent_terms, idf, ["term"]).withColumn(
        "score", col("review_count") * col("rarity")
    )
    # Round away floating-point noise so that ties are broken by term.
    ranked = top_per_group(
        scored, ["parent_asin"], [F.round("score", 9).desc(), "term"], top
    )
    return ranked.select("parent_asin", "rank", "term", "review_count", "score")


def _explode_terms() -> Column:
    return explode(array_append(distinct_terms("text"), _ALL_REVIEWS_SENTINEL)).alias(
        "term"
    )
