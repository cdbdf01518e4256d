"""Tests for compaction and incremental updates of summary tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from starledger.operators import keys, versions
from starledger.operators.entries import build_feed_entries
from starledger.plans import feed, running_totals
from starledger.plans.compaction import compact, compact_all
from starledger.schemas import KEY
from starledger.sources.database import Database
from starledger.sources.tables import read_table, open_store_by_reference
from tests.builders import parse_utc, columns, make_input_df, make_review
from tests.comparing import get_physical_plan, collect_sorted_rows, settings


@pytest.mark.parametrize("rows_per_task", [10_000, 3])
def test_compaction_keeps_current_rows_sorted_by_key(
    spark, awkward_tables, rows_per_task
):
    store = open_store_by_reference(spark, awkward_tables, "reviews")
    current_rows = collect_sorted_rows(store.current("reviews"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        compacted_df = compact(store, "reviews", rows_per_task)

    assert collect_sorted_rows(store.read("reviews")) == current_rows
    files = sorted(compacted_df.inputFiles())
    stored_keys = [
        tuple(row.values())
        for f in files
        for row in pq.read_table(f, columns=KEY).to_pylist()
    ]
    assert len(files) > 1 and stored_keys == sorted(stored_keys)
    assert collect_sorted_rows(compact(store, "reviews")) == current_rows


def test_compacted_log_is_read_without_shuffle_until_next_append(spark, awkward_tables):
    store = open_store_by_reference(spark, awkward_tables, "reviews")
    compacted_df = compact(store, "reviews")
    assert "Exchange" not in get_physical_plan(store.current("reviews"))
    with store.change() as change:
        change.append("reviews", compacted_df)
    assert store.current("reviews").count() == compacted_df.count()


@pytest.mark.parametrize("table", ["reviews", "review_images"])
@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_load_after_compaction_is_broadcast_only_below_threshold(
    spark, awkward_tables, monkeypatch, table, broadcast_bytes
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    store = open_store_by_reference(spark, awkward_tables, table)
    compact(store, table)
    feed_df = read_table(spark, awkward_tables, "review_feed")
    feed.append(store, feed_df.filter("feed_seq % 2 = 0"))
    resolve = versions.RESOLVERS[table]
    current_df = store.current(table)

    assert ("BroadcastHashJoin LeftAnti" in get_physical_plan(current_df)) == bool(
        broadcast_bytes
    )
    assert collect_sorted_rows(current_df) == collect_sorted_rows(
        resolve(store.read(table))
    )

    next_batch_df = feed_df.filter("feed_seq % 2 = 1")
    entries_df = build_feed_entries(next_batch_df)[table]
    expected_df = resolve(store.read(table).union(entries_df)).drop("ingest_ts")
    assert collect_sorted_rows(
        feed.upsert(store, next_batch_df, table), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_compact_all_merges_only_tables_with_multiple_folders(spark):
    database = Database(spark)
    database.publish("export", columns(spark, n=[1], year=[2024]), partitionBy="year")
    for value in (1, 2):
        with database.change() as change:
            change.append("alerts", columns(spark, n=[value]))
    export_locations = database.locations("export")
    compact_all(database)

    assert database.locations("export") == export_locations
    assert len(database.locations("alerts")) == 1
    assert collect_sorted_rows(database.read("alerts")) == [(1,), (2,)]


def test_monthly_trends_apply_edits_and_ignore_replays(spark, monkeypatch):
    def apply_batch(*rows):
        batch_df = make_input_df(spark, "reviews", list(rows))
        with database.change() as change:
            trends_df = running_totals.update_monthly_trends(change, batch_df)
        return collect_sorted_rows(
            trends_df, "month", "review_count", "avg_rating", "unique_users"
        )

    monkeypatch.setattr(running_totals, "MAX_STATE_FOLDERS", 2)
    database = Database(spark)
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    first = make_review(asin="one", rating=1, timestamp=parse_utc("2024-01-10"))
    second = make_review(asin="two", rating=3, timestamp=parse_utc("2024-01-20"))
    first_edited = make_review(asin="one", rating=5, timestamp=parse_utc("2024-03-01"))

    assert apply_batch(first, second) == [(january, 2, 2.0, 1)]
    assert apply_batch(first_edited) == [(january, 1, 3.0, 1), (march, 1, 5.0, 1)]
    assert apply_batch(first, first_edited) == [
        (january, 1, 3.0, 1),
        (march, 1, 5.0, 1),
    ]
    second_edited = make_review(asin="two", rating=4, timestamp=parse_utc("2024-03-02"))
    assert apply_batch(second_edited) == [(january, 0, None, 0), (march, 2, 4.5, 1)]
