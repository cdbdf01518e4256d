"""Plausibility checks for values that pass load validation but are probably wrong."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count_if,
    length,
    lit,
    ln,
    struct,
    upper,
    when,
)

from starledger.functions.measures import has_star_rating, or_zero
from starledger.functions.times import looks_like_epoch_seconds
from starledger.operators.cleaning import filter_valid, clean_lines
from starledger.operators.keys import distinct_keys
from starledger.operators.skew import lookup_join
from starledger.schemas import KEY
from starledger.sources.scratch import materialize

# Rating histogram classes: 1-5 for star ratings and 0 for any other value.
_RATING_CLASSES = range(6)
# Chi-square critical value for five degrees of freedom at a significance level of 0.001.
_CRITICAL_CHI_SQUARE = 20.515


def audit_timestamps(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count suspect timestamps and report the range of the rest, per listed file with valid lines.

    A review with a null or epoch-second timestamp is superseded by any other version. A timestamp
    later than the file's arrival is worse: it blocks real edits until that time has passed.
    """
    valid_lines = filter_valid(clean_lines(lines)).select("file_path", "timestamp")
    event_ts = col("timestamp")
    in_seconds = looks_like_epoch_seconds(event_ts)
    in_future = event_ts > col("arrived_at")
    plausible_ts = when(~in_seconds & ~in_future, event_ts)
    return (
        lookup_join(valid_lines, files.select("file_path", "arrived_at"), ["file_path"])
        .groupBy("file_path")
        .agg(
            F.count("*").alias("valid_lines"),
            count_if(event_ts.isNull()).alias("undated"),
            count_if(in_seconds).alias("in_seconds"),
            count_if(in_future).alias("in_future"),
            F.min(plausible_ts).alias("earliest"),
            F.max(plausible_ts).alias("latest"),
        )
    )


def rating_drift(
    lines: DataFrame, reviews: DataFrame, min_distance: float = 0.1
) -> DataFrame:
    """Measure rating drift against the current reviews for each file with valid lines.

    `distance` is the total variation distance between the two distributions. A file has `drifted`
    if it is at least `min_distance` and `chi_square` is significant. The baseline uses add-one
    smoothing so that a rating absent from the store has a finite weight. The statistic is the
    likelihood-ratio chi-square (G-test), which a single line in a rare class does not inflate.
    """
    rating_class = when(has_star_rating(), col("rating")).otherwise(0)
    histogram = array(*(count_if(rating_class == rating) for rating in _RATING_CLASSES))
    baseline = reviews.agg(histogram).first()[0]
    expected = [(count + 1) / (sum(baseline) + len(baseline)) for count in baseline]

    by_file = filter_valid(clean_lines(lines)).groupBy("file_path")
    file_histograms = by_file.agg(
        F.count("*").alias("valid_lines"), histogram.alias("counts")
    )
    line_count = col("valid_lines")
    diffs = [
        col("counts")[rating] / line_count - expected[rating]
        for rating in _RATING_CLASSES
    ]
    distance = sum(map(F.abs, diffs)) / 2
    observed = (col("counts")[rating] for rating in _RATING_CLASSES)
    chi_square = 2 * sum(
        or_zero(n * ln(n / line_count / p)) for n, p in zip(observed, expected)
    )
    return file_histograms.select(
        "file_path",
        line_count,
        distance.alias("distance"),
        chi_square.alias("chi_square"),
        ((distance >= min_distance) & (chi_square > _CRITICAL_CHI_SQUARE)).alias(
            "drifted"
        ),
    )


def find_misspelled_ids(review_log: DataFrame) -> DataFrame:
    """Find IDs that differ from a more frequent ID only in case or surrounding whitespace.

    IDs are matched exactly, so each variant separates reviews from their product, family or user.
    `usual_id` is the canonical spelling: the one with the most reviews, with ties broken by
    shortest length and then lexicographic order.
    """
    ids = distinct_keys(review_log).unpivot([], KEY, "id_column", "id")
    counts = ids.groupBy("id_column", "id").agg(F.count("*").alias("review_count"))
    variants = materialize(counts).withColumn("plain", _normalize_id(col("id")))
    most_frequent = F.min(struct(-col("review_count"), length("id"), "id"))
    canonical = variants.groupBy("plain", "id_column").agg(
        most_frequent["id"].alias("usual_id"),
        F.max("review_count").alias("usual_review_count"),
        F.count("*").alias("spellings"),
    )
    matched = lookup_join(
        variants, canonical.filter(col("spellings") > 1), ["plain", "id_column"]
    )
    return matched.filter(col("id") != col("usual_id")).select(
        *counts.columns, "usual_id", "usual_review_count"
    )


def _normalize_id(identifier: Column) -> Column:
    return upper(btrim(identifier, lit(" \t\r\n")))
