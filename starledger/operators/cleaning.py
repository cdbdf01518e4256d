"""Cleaning and validation of raw dump lines and feed records into typed reviews or rejections.

Both sources use the same rules. An invalid record never raises or affects other records.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    lit,
    replace,
    size,
    timestamp_seconds,
    when,
)

from starledger.operators.parsing import parse_lines
from starledger.schemas import KEY, REVIEW_FEED, require_columns

MAX_RATING = 255
# Valid timestamps are epoch milliseconds from 1970 up to this exclusive upper bound.
END_OF_RANGE_MILLIS = int(datetime(2106, 1, 1, tzinfo=UTC).timestamp()) * 1000
PARAGRAPH_TAG = "<br /><br />"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse and clean dump lines, returning one row per line.

    Each row has `file_path`, `line_no`, the review columns, the first `image` (null if none) and a
    rejection `reason` (null if valid). The raw `line` is retained only for rejected rows.
    """
    cleaned = _clean(parse_lines(lines), lines.columns, col("defect"))
    return cleaned.withColumn("line", when(col("reason").isNotNull(), col("line")))


def clean_feed(feed: DataFrame) -> DataFrame:
    """Clean feed records like `clean_lines`, keeping `feed_seq` and `received_at`."""
    require_columns(feed.schema, REVIEW_FEED, "review_feed")
    return _clean(feed, ["feed_seq", "received_at"], lit(None))


def get_rejected_feed_records(feed: DataFrame) -> DataFrame:
    """Return the raw feed records that fail validation, with their rejection `reason`."""
    return filter_rejected(feed.withColumn("reason", _rejection_reason()))


def filter_valid(records: DataFrame) -> DataFrame:
    """Return the cleaned records that passed validation."""
    return records.filter(col("reason").isNull())


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the cleaned records that failed validation."""
    return records.filter(col("reason").isNotNull())


def null_to_empty(name: str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return coalesce(name, lit("")).alias(name)


def parse_review_timestamp() -> Column:
    """Parse the raw `timestamp`, truncated to seconds. Return null if missing or out of range."""
    millis = col("timestamp")
    in_range = (millis >= 0) & (millis < END_OF_RANGE_MILLIS)
    return when(in_range, timestamp_seconds(floor(millis / 1000)))


def _clean(raw: DataFrame, keep_cols: Sequence[str], parse_error: Column) -> DataFrame:
    return raw.select(
        *keep_cols,
        *_cleaned_columns(),
        coalesce(parse_error, _rejection_reason()).alias("reason")
    )


@cache
def _cleaned_columns() -> list[Column]:
    text = coalesce("text", lit(""))
    # Legacy behaviour: paragraph tags are replaced only in reviews with images. Stored text relies on it.
    with_newlines = when(_has_images(), replace(text, lit(PARAGRAPH_TAG), lit("\n")))
    return [
        *(null_to_empty(name) for name in [*KEY, "title"]),
        with_newlines.otherwise(text).alias("text"),
        _parse_rating().alias("rating"),
        _parse_votes().alias("helpful_vote"),
        coalesce("verified_purchase", lit(False)).alias("verified_purchase"),
        parse_review_timestamp().alias("timestamp"),
        get("images", 0).alias("image"),
    ]


@cache
def _rejection_reason() -> Column:
    votes_missing = col("helpful_vote").rlike(r"\A(?:\p{IsWhite_Space}*|(?i:null))\z")
    return (
        when(_parse_rating().isNull(), "bad_rating")
        .when(
            col("timestamp").isNotNull() & parse_review_timestamp().isNull(),
            "bad_timestamp",
        )
        .when(_parse_votes().isNull() & ~votes_missing, "bad_helpful_vote")
        .when(_has_images() & col("text").isNull(), "missing_text")
        .when(_has_images() & get("images", 0).isNull(), "bad_image")
    )


def _parse_rating() -> Column:
    rating = col("rating")
    return when(rating.between(0, MAX_RATING), rating.try_cast("smallint"))


def _parse_votes() -> Column:
    votes = col("helpful_vote")
    return when(votes.rlike(r"\A-?[0-9]+\z"), votes.try_cast("bigint"))


def _has_images() -> Column:
    return size("images") > 0
