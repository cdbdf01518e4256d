"""Edge cases that must not cause false positives, job failures or a shuffle of the store."""

import random

from starledger.analytics.products import product_popularity
from starledger.operators.keys import prefilter_by_batch_keys
from starledger.plans.erasure import erase
from starledger.plans.ingest import ingest_folder
from starledger.quality.plausibility import rating_drift
from starledger.quality.store_audits import duplicate_keys
from tests.builders import (
    parse_utc,
    columns,
    make_input_df,
    make_dump_line,
    make_review,
    write_dump,
)
from tests.comparing import get_physical_plan, collect_sorted_rows, settings


def test_versions_in_ambiguous_dst_hour_are_distinct(spark):
    reviews_df = make_input_df(
        spark,
        "reviews",
        [make_review(timestamp=parse_utc(f"2023-11-05T0{h}:30")) for h in (5, 6)],
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        duplicates_df = duplicate_keys(
            reviews_df, make_input_df(spark, "review_images", [])
        )
        assert collect_sorted_rows(duplicates_df, "distinct_versions") == [(2,)]


def test_small_files_sampled_from_store_are_rarely_flagged_as_drifted(spark):
    ratings = [0] + [1] * 40 + [2] * 25 + [3] * 35 + [4] * 80 + [5] * 320
    rng = random.Random(0)
    lines = [
        {
            "file_path": str(file_index),
            "line_no": line_no,
            "line": make_dump_line(rating=rng.choice(ratings)),
        }
        for file_index in range(1000)
        for line_no in range(15)
    ]
    stored_df = make_input_df(
        spark, "reviews", [make_review(rating=rating) for rating in ratings]
    )
    assert (
        rating_drift(make_input_df(spark, "dump_lines", lines), stored_df)
        .filter("drifted")
        .count()
        <= 3
    )


def test_vote_overflow_nulls_only_the_vote_total(spark):
    rows = [make_review(user_id=str(n), helpful_vote=2**63 - 1) for n in range(5)]
    popularity_df = product_popularity(make_input_df(spark, "reviews", rows))
    assert collect_sorted_rows(
        popularity_df, "review_count", "total_helpful_votes"
    ) == [(5, None)]


def test_prefilter_by_batch_keys_does_not_shuffle_stored_rows(spark):
    stored_df = make_input_df(
        spark, "reviews", [make_review(user_id=str(n)) for n in range(50)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = prefilter_by_batch_keys(
            stored_df, make_input_df(spark, "reviews", [make_review(user_id="7")])
        )
        assert collect_sorted_rows(matched_df, "user_id") == [
            ("7",)
        ] and "hashpartitioning" not in get_physical_plan(matched_df)


def test_erasure_removes_truncated_quarantined_lines(spark, tmp_path):
    lines = [
        make_dump_line(user_id=user)[:end]
        for user in ("gone", "Gone")
        for end in (None, -9)
    ]
    write_dump(tmp_path / "a.jsonl.gz", *lines)
    new_store = erase(
        ingest_folder(spark, str(tmp_path)), columns(spark, user_id=["gone", None])
    )
    assert collect_sorted_rows(new_store.read("reviews"), "user_id") == [("Gone",)]
    assert collect_sorted_rows(new_store.read("rejected_lines"), "line") == [
        (lines[3],)
    ]
