"""Test that streaming results match the batch reference SQL across micro-batches and restarts."""

import os
import random
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException

from starledger.catalog import JOBS, load_reference_queries
from starledger.sources.database import Database
from starledger.sources.dumps import DumpFolder
from starledger.sources.tables import read_table_stream
from starledger.streaming import pairing, runner
from starledger.streaming.loads import watch_folder
from starledger.streaming.runner import StreamJob
from tests import awkward
from tests.builders import (
    make_feed_record,
    make_dump_line,
    make_raw_image,
    make_review,
    write_dump,
    write_tables,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows

TABLES = awkward.tables(seed=2)


def split_into_thirds(rows):
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


@pytest.mark.parametrize(
    ("job", "source"),
    [
        ("stream_upsert_reviews", "review_feed"),
        ("stream_load_monitor", "review_feed"),
        ("stream_monthly_trends", "reviews"),
        ("stream_product_stats", "reviews"),
    ],
)
def test_stream_handles_out_of_order_rows(spark, tmp_path, job, source):
    shuffled_rows = random.Random(0).sample(TABLES[source], len(TABLES[source]))
    tables_dir = write_tables(tmp_path / "tables", **TABLES | {source: []})
    for batch in split_into_thirds(shuffled_rows):
        write_tables(tmp_path / "tables", **{source: batch})
        result_df = JOBS[job](spark, tables_dir, str(tmp_path / "output"))
    assert_matches_sql(result_df, load_reference_queries()[job], tables_dir)


def test_first_seen_reviews_are_append_only(spark, tmp_path):
    job = "stream_first_seen_reviews"
    emitted_rows = set()
    tables_dir = write_tables(tmp_path / "tables", reviews=TABLES["reviews"])
    for batch in split_into_thirds(TABLES["review_feed"]):
        write_tables(tmp_path / "tables", review_feed=batch)
        result_df = JOBS[job](spark, tables_dir, str(tmp_path / "output"))
        assert emitted_rows < set(collect_sorted_rows(result_df))
        emitted_rows = set(collect_sorted_rows(result_df))
    assert_matches_sql(result_df, load_reference_queries()[job], tables_dir)


@pytest.mark.parametrize(
    "job", ["stream_low_rating_alerts", "stream_reviewer_sessions"]
)
def test_windows_close_as_feed_advances_and_at_end_of_stream(spark, tmp_path, job):
    output_dir = str(tmp_path / "output")
    for batch in split_into_thirds(TABLES["review_feed"]):
        tables_dir = write_tables(tmp_path / "tables", review_feed=batch)
        closed_windows_df = JOBS[job](spark, tables_dir, output_dir)
    final_df = JOBS[job](spark, tables_dir, output_dir, end=True)
    assert (
        set()
        < set(collect_sorted_rows(closed_windows_df))
        < set(collect_sorted_rows(final_df))
    )
    assert_matches_sql(final_df, load_reference_queries()[job], tables_dir)

    write_tables(tmp_path / "tables", review_feed=[make_feed_record()])
    with pytest.raises(runner.StreamEndedError):
        JOBS[job](spark, tables_dir, output_dir)


def test_redelivered_invalid_record_is_quarantined_once(spark, tmp_path, store):
    invalid_record = make_feed_record(rating=-1.0)
    for _ in range(2):
        tables_dir = write_tables(tmp_path / "tables", review_feed=[invalid_record])
        JOBS["stream_upsert_reviews"](spark, tables_dir, store.path)
    assert store.read("rejected_records").count() == 1


@pytest.mark.parametrize(
    ("ahead", "behind"), list(permutations(["reviews", "review_images"]))
)
def test_images_join_with_reviews_when_either_stream_lags(
    spark, tmp_path, ahead, behind
):
    def split_in_ingest_order(table):
        return split_into_thirds(
            sorted(TABLES[table], key=lambda row: row["ingest_ts"])
        )

    job = "stream_pair_images_with_reviews"
    output_dir = str(tmp_path / "output")
    for leading_batch, lagging_batch in zip(
        [*split_in_ingest_order(ahead), []], [[], *split_in_ingest_order(behind)]
    ):
        tables_dir = write_tables(
            tmp_path / "tables", **{ahead: leading_batch, behind: lagging_batch}
        )
        JOBS[job](spark, tables_dir, output_dir)
    pending_df = Database(spark, output_dir).read(pairing.PENDING_ROWS)
    assert pending_df.select("ingest_ts").distinct().count() == 1
    assert_matches_sql(
        JOBS[job](spark, tables_dir, output_dir, end=True),
        load_reference_queries()[job],
        tables_dir,
    )


def test_watch_folder_is_independent_of_file_arrival_order(spark, tmp_path, store):
    def run_watcher():
        watch_folder(
            StreamJob(store, "watch"), DumpFolder(spark, str(data_dir))
        ).awaitTermination()

    data_dir, special_chars_path = tmp_path / "data [1]", "z=1/50% + [ü]#.jsonl.gz"
    # The second line is deliberately corrupted.
    write_dump(
        data_dir / special_chars_path,
        make_dump_line(rating=1, images=[make_raw_image("z")]),
        "{oops",
    )
    run_watcher()
    write_dump(
        data_dir / "a.jsonl.gz",
        make_dump_line(rating=2, images=[make_raw_image("a")]),
        make_dump_line(user_id="V"),
    )
    # A file moved into the folder keeps its original modification time.
    os.utime(data_dir / "a.jsonl.gz", (10**9, 10**9))
    run_watcher()
    snapshot = store.latest()
    run_watcher()

    assert store.latest() == snapshot
    assert collect_sorted_rows(store.current("reviews"), "user_id", "rating") == [
        ("U", 1),
        ("V", 5),
    ]
    assert collect_sorted_rows(store.current("review_images"), "large_image_url") == [
        ("z-large",)
    ]
    assert collect_sorted_rows(
        store.read("rejected_lines"), "file_path", "line_no"
    ) == [(special_chars_path, 2)]


@pytest.mark.parametrize("stop", ["before the commit", "after the commit"])
def test_batch_is_applied_exactly_once_after_crash(spark, tmp_path, monkeypatch, stop):
    def crash(*_):
        raise InterruptedError

    def append_batch(transaction, batch_df):
        transaction.append("copy", batch_df)

    def run_stream(write_batch):
        stream_df = read_table_stream(spark, tables_dir, "reviews", files_per_batch=1)
        StreamJob(database, "copy").start(stream_df, write_batch).awaitTermination()

    database = Database(spark, str(tmp_path / "output"))
    for rating in (1, 2):
        tables_dir = write_tables(
            tmp_path / "tables", reviews=[make_review(rating=rating)]
        )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        if stop == "after the commit":
            patch.setattr(runner.logger, "info", crash)
            run_stream(append_batch)
        else:
            run_stream(
                lambda transaction, batch_df: crash(append_batch(transaction, batch_df))
            )
    run_stream(append_batch)
    assert collect_sorted_rows(database.read("copy"), "rating") == [(1,), (2,)]
    assert all(spark.conf.get(key, None) is None for key in runner.STREAM_SETTINGS)
