"""Tests for append, upsert and insert-only loads of feed records."""

import logging

import pytest
from pyspark.sql.functions import input_file_name, lit

from starledger.plans import feed, recovery
from starledger.sources.database import Change
from tests.builders import (
    make_feed_record,
    make_input_df,
    to_epoch_millis,
    make_raw_image,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def batch(spark):
    return lambda *records: make_input_df(spark, "review_feed", list(records))


def test_append_writes_chunks_with_same_ingest_ts_and_quarantines_invalid_records(
    store, batch, caplog
):
    caplog.set_level(logging.INFO, "starledger")
    batch_df = batch(
        *[make_feed_record()] * 5,
        make_feed_record(images=[make_raw_image()]),
        make_feed_record(rating=-1.0)
    )
    feed.append(store, batch_df.coalesce(1), chunk_rows=2)

    reviews_df = store.read("reviews")
    assert (
        collect_sorted_rows(reviews_df.groupBy(input_file_name()).count(), "count")
        == [(2,)] * 3
    )
    ingest_ts_df = reviews_df.select("ingest_ts").union(
        store.read("review_images").select("ingest_ts")
    )
    assert ingest_ts_df.distinct().count() == 1
    assert collect_sorted_rows(store.read("rejected_records"), "rating", "reason") == [
        (-1.0, "bad_rating")
    ]
    assert "inserted 6 reviews, quarantined 1" in caplog.text


def test_empty_batch_writes_nothing(store, batch):
    before = store.latest()
    assert feed.append(store, batch()).isEmpty()
    assert store.latest() == before


def test_batch_with_schema_mismatch_is_rejected(store, batch):
    with pytest.raises(ValueError, match="rating"):
        feed.append(store, batch(make_feed_record()).withColumn("rating", lit("five")))


@pytest.mark.parametrize("table", ["reviews", "review_images"])
def test_upsert_is_idempotent(store, batch, table):
    batch_df = batch(
        *(make_feed_record(images=[make_raw_image(name)]) for name in "ab")
    )
    assert collect_sorted_rows(feed.upsert(store, batch_df, table), "outcome") == [
        ("inserted",)
    ]
    merged_rows = collect_sorted_rows(store.read(table))
    assert collect_sorted_rows(feed.upsert(store, batch_df, table), "outcome") == [
        ("kept",)
    ]
    assert collect_sorted_rows(store.read(table)) == merged_rows


@pytest.mark.parametrize("table", ["reviews", "review_images"])
def test_upsert_ignores_redelivered_stale_record(store, batch, table):
    old, new = (
        make_feed_record(images=[make_raw_image(name)]) for name in ("old", "new")
    )
    for record in (old, new, old):
        merged_df = feed.upsert(store, batch(record), table)
    assert collect_sorted_rows(merged_df, "insert_seq", "outcome") == [
        (new["feed_seq"], "kept")
    ]
    assert store.read(table).count() == 2


def test_interrupted_upsert_leaves_table_unchanged(store, batch, monkeypatch):
    def append_then_fail(change, table, df):
        original_append(change, table, df)
        raise InterruptedError

    feed.append(store, batch(make_feed_record(rating=1.0)))
    original_append = Change.append
    monkeypatch.setattr(Change, "append", append_then_fail)
    with pytest.raises(InterruptedError):
        feed.upsert(store, batch(make_feed_record(rating=2.0)), "reviews")
    assert collect_sorted_rows(store.current("reviews"), "rating") == [(1,)]


def test_insert_only_skips_existing_keys_even_if_newer(store, batch, caplog):
    caplog.set_level(logging.INFO, "starledger")
    feed.append(store, batch(make_feed_record(user_id="known", rating=1.0)))
    newer_fields = {
        "timestamp": to_epoch_millis("2025-02-01"),
        "images": [make_raw_image()],
    }
    batch_df = batch(
        make_feed_record(user_id="known", **newer_fields),
        make_feed_record(user_id="new", **newer_fields),
    )

    assert collect_sorted_rows(feed.insert_new(store, batch_df), "user_id") == [
        ("new",)
    ]
    assert "inserted 1 reviews, skipped 1" in caplog.text
    assert feed.insert_new(store, batch_df).isEmpty()
    assert collect_sorted_rows(store.read("reviews"), "user_id", "rating") == [
        ("known", 1),
        ("new", 5),
    ]
    assert collect_sorted_rows(store.read("review_images"), "user_id") == [("new",)]


def test_recovery_moves_only_recoverable_records_and_is_idempotent(store, batch):
    # Deliberately malformed records; the first one is delivered twice.
    recoverable = [
        *[make_feed_record(user_id="thousands", helpful_vote="1,204")] * 2,
        make_feed_record(user_id="padded", helpful_vote=" +7 "),
        make_feed_record(
            user_id="gap", text=None, images=[None, make_raw_image("second")]
        ),
    ]
    unrecoverable = [
        make_feed_record(helpful_vote="1,20"),
        make_feed_record(helpful_vote=" 7 ", rating=None),
    ]
    feed.append(store, batch(*recoverable, *unrecoverable))

    recovered = collect_sorted_rows(recovery.recover(store), "user_id", "helpful_vote")
    assert recovered == [("gap", 0), ("padded", 7), ("thousands", 1204)]
    assert recovery.recover(store).isEmpty()
    assert (
        collect_sorted_rows(store.read("reviews"), "user_id", "helpful_vote")
        == recovered
    )
    assert collect_sorted_rows(store.read("review_images"), "large_image_url") == [
        ("second-large",)
    ]
    still_quarantined = collect_sorted_rows(
        store.read("rejected_records"), "helpful_vote", "reason"
    )
    assert still_quarantined == [(" 7 ", "bad_rating"), ("1,20", "bad_helpful_vote")]
