"""Clause-level, aspect-based sentiment analysis for each product family.

No predefined lexicon is used. Opinion words are terms whose frequency differs clearly between
high-rated and low-rated reviews, counted separately for negated clauses. Aspects are the other
terms that follow "the" or "its" in a family's reviews. Each aspect takes the sentiment of the
opinion words in its clause, so one review can be positive about one aspect and negative about
another.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    ln,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    split,
)

from starledger.functions import measures as m
from starledger.functions.text import distinct_terms
from starledger.operators.skew import lookup_join
from starledger.sources.scratch import materialize

# Minimum absolute polarity, in log-odds, for a term to count as an opinion word.
MIN_POLARITY = 0.8
# Pseudocount added to each term at the overall class rates, shrinking rare terms towards neutral.
PRIOR_COUNT = 20

_CLAUSE_DELIMITER_PATTERN = r"(?i)[.!?;\n]+|<br />|\b(?:but|however|although|though)\b"
_NEGATION_PATTERN = r"(?i)\b(?:not|never|no|hardly)\b|n't\b"
_ASPECT_PATTERN = r"\b(?:the|its) (\p{L}+)"


def aspect_sentiment(reviews: DataFrame, min_mentions: int = 2) -> DataFrame:
    """Count total, positive and negative clauses per product family and aspect in current reviews.

    `against_rating` counts positive clauses in low-rated reviews and negative clauses in high-rated
    ones. Aspects with fewer than `min_mentions` mentions, or only neutral ones, are dropped.
    """
    clauses = reviews.withColumn(
        "clause", explode(split("text", _CLAUSE_DELIMITER_PATTERN))
    ).select(
        "parent_asin",
        "rating",
        col("clause").rlike(_NEGATION_PATTERN).alias("negated"),
        array_distinct(regexp_extract_all(lower("clause"), lit(_ASPECT_PATTERN))).alias(
            "aspects"
        ),
        distinct_terms("clause").alias("terms"),
    )
    clauses = materialize(clauses.withColumn("clause", monotonically_increasing_id()))
    terms = clauses.withColumn("term", explode("terms"))
    lexicon = materialize(_build_opinion_lexicon(terms))

    polarities = lookup_join(
        terms.filter(size("aspects") > 0), lexicon, ["term", "negated"]
    )
    sentiments = polarities.groupBy("clause").agg(
        F.round(F.sum("leaning"), 9).alias("tone")
    )
    candidates = clauses.join(sentiments, "clause", "left").withColumn(
        "term", explode("aspects")
    )
    mentions = lookup_join(
        candidates, lexicon.filter(~col("negated")), ["term"], "left_anti"
    )
    is_positive = col("tone") > 0
    is_negative = col("tone") < 0
    contradicts_rating = (is_positive & m.is_low_rated()) | (
        is_negative & m.is_high_rated()
    )
    aspects = mentions.groupBy("parent_asin", col("term").alias("aspect")).agg(
        count("*").alias("mentions"),
        count_if(is_positive).alias("praised"),
        count_if(is_negative).alias("criticised"),
        count_if(contradicts_rating).alias("against_rating"),
    )
    return aspects.filter(col("mentions") >= min_mentions).filter(
        "praised + criticised > 0"
    )


def _build_opinion_lexicon(terms: DataFrame) -> DataFrame:
    """Return the (term, negated) pairs that meet `MIN_POLARITY`, with polarity in `leaning`."""
    count_exprs = count_if(m.is_high_rated()).alias("high"), count_if(
        m.is_low_rated()
    ).alias("low")
    counts = materialize(terms.groupBy("term", "negated").agg(*count_exprs))
    high_total, low_total = (
        (total or 0) + 1 for total in counts.agg(*m.sums("high", "low")).first()
    )
    prior = PRIOR_COUNT / (high_total + low_total)
    polarity = ln((col("high") / high_total + prior) / (col("low") / low_total + prior))
    opinion_words = counts.filter(F.abs(polarity) >= MIN_POLARITY)
    return opinion_words.select("term", "negated", polarity.alias("leaning"))
