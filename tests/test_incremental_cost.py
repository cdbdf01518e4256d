"""Tests that shuffle and write volumes scale with batch size rather than table size."""

import pytest

from starledger.catalog import JOBS
from starledger.plans import feed, running_totals
from starledger.sources.database import Database
from starledger.sources.tables import open_store_by_reference
from starledger.streaming import jobs as streams
from tests.builders import (
    parse_utc,
    make_feed_record,
    make_input_df,
    make_review,
    write_tables,
)
from tests.comparing import get_physical_plan, collect_sorted_rows, settings, traffic

SMALL, LARGE = 500, 5000
# Half of the keys in a batch already exist; the other half are new.
BATCH = range(-20, 20)


def ids(index):
    return {"asin": f"a{index}", "user_id": f"u{index}"}


def write_sized_tables(base_dir, num_rows):
    reviews = [make_review(**ids(n)) for n in range(num_rows)]
    feed_records = [make_feed_record(user_id=f"u{n}") for n in range(num_rows)]
    return write_tables(
        base_dir / f"tables-{num_rows}", reviews=reviews, review_feed=feed_records
    )


def assert_constant_cost(costs):
    small, large = costs
    assert 0 < large.written <= small.written
    assert 0 < large.shuffled <= 1.1 * small.shuffled


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    ("load", "arguments"), [(feed.upsert, ["reviews"]), (feed.insert_new, [])]
)
def test_load_cost_is_independent_of_store_size(spark, tmp_path, load, arguments):
    batch_df = make_input_df(
        spark, "review_feed", [make_feed_record(**ids(n)) for n in BATCH]
    )
    costs = []
    for size in (SMALL, LARGE):
        store = open_store_by_reference(
            spark, write_sized_tables(tmp_path, size), "reviews"
        )
        with traffic(spark, tmp_path) as metrics:
            load(store, batch_df, *arguments)
        costs.append(metrics)
    assert_constant_cost(costs)


@pytest.mark.parametrize(
    "update",
    [running_totals.update_monthly_trends, running_totals.update_product_totals],
)
def test_summary_update_cost_is_independent_of_log_size(spark, tmp_path, update):
    edits = [
        make_review(**ids(n), rating=1, timestamp=parse_utc("2023-09-01"))
        for n in BATCH
    ]
    costs = []
    for size in (SMALL, LARGE):
        summary_db = Database(spark)
        with summary_db.change() as change:
            update(
                change,
                make_input_df(
                    spark, "reviews", [make_review(**ids(n)) for n in range(size)]
                ),
            )
        with traffic(spark, tmp_path) as metrics, summary_db.change() as change:
            update(change, make_input_df(spark, "reviews", edits))
        costs.append(metrics)
    assert_constant_cost(costs)


@pytest.mark.parametrize(
    ("update", "reads_per_row"),
    # Each review is read back once; monthly trends also read its product and user counts.
    [
        (running_totals.update_monthly_trends, 3),
        (running_totals.update_product_totals, 1),
    ],
)
def test_initial_summary_update_reads_state_once(
    spark, tmp_path, update, reads_per_row
):
    backlog_df = make_input_df(
        spark, "reviews", [make_review(**ids(n)) for n in range(SMALL)]
    )
    with traffic(spark, tmp_path) as metrics, Database(spark).change() as change:
        update(change, backlog_df)
    assert 0 < metrics.read <= reads_per_row * SMALL


@pytest.mark.parametrize(
    "update",
    [running_totals.update_monthly_trends, running_totals.update_product_totals],
)
def test_initial_summary_update_matches_update_after_empty_batch(spark, update):
    nullable_cols = [
        "asin",
        "user_id",
        "parent_asin",
        "rating",
        "helpful_vote",
        "timestamp",
    ]
    rows_with_nulls = [
        make_review(**ids(n) | {name: None}) for n, name in enumerate(nullable_cols)
    ]
    edited_rows = [
        make_review(),
        make_review(rating=1, helpful_vote=-2, timestamp=parse_utc("2023-09-01")),
    ]
    backlog_df = make_input_df(
        spark, "reviews", rows_with_nulls + rows_with_nulls + edited_rows
    )
    with Database(spark).change() as change:
        expected_df = update(change, backlog_df)
    with Database(spark).change() as change:
        assert update(change, make_input_df(spark, "reviews", [])).isEmpty()
        assert (
            collect_sorted_rows(update(change, backlog_df))
            == collect_sorted_rows(expected_df)
            != []
        )


@pytest.mark.parametrize(
    "stream", [streams.stream_first_seen_reviews, streams.stream_load_monitor]
)
def test_micro_batch_cost_is_independent_of_feed_size(spark, tmp_path, stream):
    costs = []
    for size in (SMALL, LARGE):
        tables_dir = write_sized_tables(tmp_path, size)
        output_dir = str(tmp_path / f"output-{size}")
        stream(spark, tables_dir, output_dir)
        write_tables(
            tmp_path / tables_dir,
            review_feed=[make_feed_record(**ids(n)) for n in BATCH],
        )
        with traffic(spark, tmp_path) as metrics:
            stream(spark, tables_dir, output_dir)
        costs.append(metrics)
    assert_constant_cost(costs)


@pytest.mark.parametrize("job", ["approx_review_quantiles", "review_correlations"])
def test_compacted_log_is_not_deduplicated_again(spark, tmp_path, job):
    store = open_store_by_reference(
        spark, write_sized_tables(tmp_path, SMALL), "reviews"
    )
    assert "row_number" in get_physical_plan(JOBS[job](spark, store.path))
    store.publish("reviews", store.current("reviews"))
    assert "row_number" not in get_physical_plan(JOBS[job](spark, store.path))
