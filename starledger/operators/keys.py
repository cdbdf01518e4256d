"""Helpers for matching review keys against another table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, lit, octet_length, xxhash64

from starledger.operators.cleaning import null_to_empty
from starledger.schemas import KEY

# Enough for about a million keys.
MAX_BROADCAST_BYTES = 256 * 2**20
# Number of key hashes that fit in roughly the same amount of memory.
MAX_BROADCAST_HASHES = 5_000_000
# Approximate overhead for offsets, padding and hash slots, on top of the two copies of each key.
_BYTES_PER_BROADCAST_ROW = 128


def distinct_keys(rows: DataFrame) -> DataFrame:
    """Return the distinct review keys."""
    return rows.select(KEY).distinct()


def broadcast_keys(rows: DataFrame) -> DataFrame | None:
    """Return the distinct keys with a broadcast hint, or None if their estimated size is too large."""
    estimated_bytes = F.sum(2 * octet_length(concat(*KEY)) + _BYTES_PER_BROADCAST_ROW)
    can_broadcast = (rows.agg(estimated_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES
    return broadcast(distinct_keys(rows)) if can_broadcast else None


def distinct_feed_keys(feed: DataFrame) -> DataFrame:
    """Return the distinct keys of raw feed records, valid or not, with null ids replaced by ''."""
    return feed.select(*(null_to_empty(name) for name in KEY)).distinct()


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str] = KEY
) -> DataFrame:
    """Return all stored rows matching a batch key, plus rare false positives from hash collisions.

    The scan is semi-joined to the batch's key hashes, so stored rows are shuffled only if the batch
    has too many rows to broadcast the hashes.
    """
    key_hash = xxhash64(*key)
    hashes = batch.select(key_hash.alias("_batch_hash"))
    if hashes.count() <= MAX_BROADCAST_HASHES:
        hashes = broadcast(hashes)
    return stored.join(hashes, key_hash == col("_batch_hash"), "left_semi")


def shared_keys(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the distinct keys present in both inputs. `batch` must have one row per key."""
    return distinct_keys(prefilter_by_batch_keys(stored, batch)).join(
        batch.select(KEY), KEY, "left_semi"
    )


def filter_new_keys(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch rows whose key is not in `stored`. `batch` must have one row per key."""
    return batch.join(shared_keys(stored, batch), KEY, "left_anti")


def flag_keys(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`, indicating whether each row's key is in `keys`, which must be distinct."""
    joined = rows.join(keys.withColumn(flag_col, lit(True)), KEY, "left")
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def flag_images(reviews: DataFrame, images: DataFrame) -> DataFrame:
    """Add `has_image` to current reviews. The join reuses their partitioning by key."""
    return flag_keys(reviews, distinct_keys(images), "has_image")
