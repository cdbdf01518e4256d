"""Load a batch of feed records into the store in append, upsert or insert-only mode.

Each mode cleans the records, quarantines the invalid ones and commits atomically.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from starledger.operators.entries import build_feed_entries, deduplicate_entries
from starledger.operators.keys import (
    distinct_feed_keys,
    shared_keys,
    prefilter_by_batch_keys,
    filter_new_keys,
)
from starledger.operators.skew import lookup_join
from starledger.operators.versions import RESOLUTION_ORDERS, RESOLVERS
from starledger.schemas import KEY
from starledger.sources.database import Change
from starledger.sources.scratch import materialize
from starledger.sources.store import ReviewStore

logger = logging.getLogger(__name__)

MAX_ROWS_PER_CHUNK = 50_000


def append(
    store: ReviewStore, feed: DataFrame, chunk_rows: int = MAX_ROWS_PER_CHUNK
) -> DataFrame:
    """Append every valid record, without a shuffle, and return the review rows written."""
    with store.change() as change:
        entries = build_feed_entries(feed)
        if not feed.isEmpty():
            entries = change.append_all(entries, maxRecordsPerFile=chunk_rows)
    inserted = entries["reviews"]
    rejected = entries["rejected_records"]
    logger.info(
        "inserted %d reviews, quarantined %d", inserted.count(), rejected.count()
    )
    return inserted


def upsert(store: ReviewStore, feed: DataFrame, table: str) -> DataFrame:
    """Upsert records into `reviews` or `review_images`, writing only new keys and newer versions.

    Return the current rows, each with its `outcome`: 'inserted', 'updated' or 'kept'. A record
    only supersedes a strictly older version, so the upsert is idempotent.
    """
    deduplicate = RESOLVERS[table]
    with store.change() as change:
        entries = build_feed_entries(feed)
        target = change.read(table)
        row_version = struct(*RESOLUTION_ORDERS[table](target))
        incoming = materialize(deduplicate(entries[table]))
        existing = deduplicate(prefilter_by_batch_keys(target, incoming)).select(
            *KEY, row_version.alias("holder")
        )
        joined = incoming.join(materialize(existing), KEY, "left")
        is_new = col("holder").isNull()
        upserts = joined.filter(is_new | (row_version > col("holder")))
        rejected = exclude_quarantined(change, entries["rejected_records"])
        change.append_all({table: upserts.drop("holder"), "rejected_records": rejected})

    outcome = when(is_new, "inserted").otherwise("updated").alias("outcome")
    merged = store.current(table, change.applied_to(change.base))
    return merged.join(upserts.select(*KEY, outcome), KEY, "left").fillna(
        {"outcome": "kept"}
    )


def insert_new(store: ReviewStore, feed: DataFrame) -> DataFrame:
    """Insert the latest record of each key that is not stored yet, and return those rows."""
    with store.change() as change:
        entries = deduplicate_entries(build_feed_entries(feed))
        new_reviews = filter_new_keys(
            change.read("reviews"), materialize(entries["reviews"])
        )
        inserted = change.append("reviews", new_reviews)
        change.append(
            "review_images", entries["review_images"].join(inserted, KEY, "left_semi")
        )
        change.append(
            "rejected_records", exclude_quarantined(change, entries["rejected_records"])
        )
        # Concurrent loads could insert the same key. The bookmark makes the later commit fail.
        change.bookmarks["insert_new"] = change.number
    count = inserted.count()
    logger.info("inserted %d reviews, skipped %d records", count, feed.count() - count)
    return inserted


def existing_keys(feed: DataFrame, reviews: DataFrame, images: DataFrame) -> DataFrame:
    """Return the batch keys that exist in either log, with a presence flag for each log."""
    batch_keys = materialize(distinct_feed_keys(feed))
    in_reviews = shared_keys(reviews, batch_keys).withColumn("in_reviews", lit(True))
    in_images = shared_keys(images, batch_keys).withColumn(
        "in_review_images", lit(True)
    )
    return in_reviews.join(in_images, KEY, "full").fillna(False)


def exclude_quarantined(change: Change, rejected: DataFrame) -> DataFrame:
    """Return the rejected records that were not already quarantined by an earlier batch."""
    existing = prefilter_by_batch_keys(
        change.read("rejected_records"), rejected, ["feed_seq"]
    )
    return lookup_join(
        rejected, existing.select("feed_seq").distinct(), ["feed_seq"], "left_anti"
    )
