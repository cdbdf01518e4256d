"""Select the current row for each key. All jobs deduplicate through this module."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, length

from starledger.operators.keys import broadcast_keys
from starledger.operators.ranking import top_per_group
from starledger.operators.skew import Transform
from starledger.schemas import INSERT_ORDER, KEY


def insert_order(log: DataFrame) -> list[str]:
    """Return the columns that define a log's insertion order (only `insert_seq` in a plain log)."""
    return [column for column in INSERT_ORDER if column in log.columns]


def version_order(log: DataFrame) -> list[str]:
    """Return the columns that order a review's versions: timestamp, then insertion order."""
    return ["timestamp", *insert_order(log)]


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by `order_cols`, treating nulls as oldest.

    Requires one shuffle, in which each map task writes at most one row per key and only the
    columns used downstream.
    """
    newest_first = [desc_nulls_last(column) for column in order_cols]
    return top_per_group(df, key_cols, newest_first, 1).drop("rank")


def current_reviews(log: DataFrame) -> DataFrame:
    """Return the latest review per key by timestamp, breaking ties by most recent insertion."""
    return latest_per_key(log, KEY, version_order(log))


def current_images(log: DataFrame) -> DataFrame:
    """Return the most recently inserted image row per key."""
    return latest_per_key(log, KEY, insert_order(log))


def resolve_incrementally(
    base: DataFrame, updates: DataFrame, deduplicate: Transform
) -> DataFrame:
    """Merge `updates` into the already deduplicated `base`, returning one row per key.

    If the updated keys are small enough to broadcast, only rows with those keys are shuffled,
    regardless of the table size. Otherwise all rows are shuffled.
    """
    updated_keys = broadcast_keys(updates)
    if updated_keys is None:
        return deduplicate(base.unionByName(updates))
    candidates = updates.unionByName(base.join(updated_keys, KEY, "left_semi"))
    return deduplicate(candidates).unionByName(
        base.join(updated_keys, KEY, "left_anti")
    )


def text_length() -> dict[str, Column]:
    """Return the `text_length` column. Add it before deduplicating to avoid shuffling the text."""
    return {"text_length": length("text")}


def filter_dated(reviews: DataFrame) -> DataFrame:
    """Return the reviews with a non-null timestamp."""
    return reviews.filter(col("timestamp").isNotNull())


# The function and ordering columns used to deduplicate each log by review key.
RESOLVERS = {"reviews": current_reviews, "review_images": current_images}
RESOLUTION_ORDERS = {"reviews": version_order, "review_images": insert_order}
