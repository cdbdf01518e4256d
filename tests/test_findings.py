"""Tests that audits and analyses detect known patterns in synthetic data."""

from datetime import date

import pytest

from starledger.analytics.products import compute_variant_gaps
from starledger.analytics.rating_dynamics import (
    rating_by_product_age,
    decompose_rating_changes,
)
from starledger.operators import keys
from starledger.operators.versions import current_reviews, latest_per_key
from starledger.quality import history, plausibility
from starledger.schemas import KEY, REVIEW_FIELDS
from starledger.sources.tables import read_table
from tests.builders import (
    parse_utc,
    make_input_df,
    make_dump_line,
    to_epoch_millis,
    make_review,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def reviews(spark):
    return lambda *rows: make_input_df(spark, "reviews", list(rows))


@pytest.fixture
def dump_lines(spark):
    def make_lines_df(**lines_by_file):
        rows = [
            {"file_path": path, "line_no": line_no, "line": line}
            for path, lines in lines_by_file.items()
            for line_no, line in enumerate(lines, 1)
        ]
        return make_input_df(spark, "dump_lines", rows)

    return make_lines_df


def test_decomposition_separates_mix_effect_from_rating_effect(reviews):
    ratings_by_date = {
        "2024-01-15": [("good", 5), ("poor", 1)],
        "2024-02-15": [("good", 5)] * 3 + [("poor", 1)],
        "2024-03-15": [("good", 3)] * 3 + [("poor", 1)],
        "2024-05-15": [("good", 5)],
    }
    rows = [
        make_review(asin=a, rating=r, timestamp=parse_utc(day))
        for day in ratings_by_date
        for a, r in ratings_by_date[day]
    ]
    assert collect_sorted_rows(
        decompose_rating_changes(reviews(*rows)), "month", "rating_effect", "mix_effect"
    ) == [
        (date(2024, 1, 1), None, None),
        (date(2024, 2, 1), 0.0, 1.0),
        (date(2024, 3, 1), -1.5, 0.0),
        (date(2024, 5, 1), None, None),
    ]


def test_product_age_ignores_timestamps_in_epoch_seconds(reviews):
    rating_by_date = {"1970-01-20": 1, "2023-12-31": 5, "2024-02-01": 3}
    reviews_df = reviews(
        *(
            make_review(rating=rating, timestamp=parse_utc(day))
            for day, rating in rating_by_date.items()
        )
    )
    assert collect_sorted_rows(
        rating_by_product_age(reviews_df), "age_months", "avg_deviation"
    ) == [(0, 1), (2, -1)]


def test_only_underperforming_variant_is_flagged_as_weak(reviews):
    ratings_by_asin = {
        "small": [4, 5] * 10,
        "medium": [5, 4] * 10,
        "large": [1, 2] * 5,
        "rare": [1],
    }
    rows = [
        make_review(asin=asin, rating=rating)
        for asin in ratings_by_asin
        for rating in ratings_by_asin[asin]
    ]
    zero_variance_rows = [
        make_review(asin=asin, parent_asin="other") for asin in ["red", "blue"] * 5
    ]
    gaps_df = compute_variant_gaps(reviews(*rows, *zero_variance_rows))
    assert collect_sorted_rows(gaps_df.filter("is_weak"), "asin", "sibling_count") == [
        ("large", 41)
    ]
    assert collect_sorted_rows(gaps_df.filter("z_score IS NULL"), "asin") == [
        ("blue",),
        ("red",),
    ]
    assert gaps_df.count() == 5


def test_audit_classifies_implausible_timestamps(spark, dump_lines):
    arrival_date = "2025-01-01"
    timestamps = [
        None,
        to_epoch_millis(arrival_date) // 1000,
        to_epoch_millis(arrival_date),
        to_epoch_millis(arrival_date) + 1000,
        -1,
    ]
    files_df = make_input_df(
        spark, "dump_files", [{"file_path": "f", "arrived_at": parse_utc(arrival_date)}]
    )
    audit_df = plausibility.audit_timestamps(
        files_df, dump_lines(f=[make_dump_line(timestamp=t) for t in timestamps])
    )
    assert collect_sorted_rows(audit_df) == [
        ("f", 4, 1, 1, 1, parse_utc(arrival_date), parse_utc(arrival_date))
    ]


def test_drift_requires_distribution_shift_and_sufficient_sample_size(
    reviews, dump_lines
):
    baseline_ratings = [1, 2, 3, 4, 4, 5, 5, 5, 5, 5]
    lines_df = dump_lines(
        alike=[make_dump_line(rating=rating) for rating in baseline_ratings * 10],
        out_of_ten=[
            make_dump_line(rating=2 * rating) for rating in baseline_ratings * 10
        ],
        short=[make_dump_line(rating=1)],
    )
    drift_df = plausibility.rating_drift(
        lines_df, reviews(*(make_review(rating=r) for r in baseline_ratings * 20))
    )
    assert collect_sorted_rows(drift_df.filter("drifted"), "file_path") == [
        ("out_of_ten",)
    ]


def test_misspelled_ids_map_to_most_reviewed_spelling(reviews):
    canonical_rows = [make_review(asin="B01", user_id=user) for user in ("one", "two")]
    replayed_rows = [make_review(asin="b01", user_id="three") for _ in range(5)]
    misspelled_df = plausibility.find_misspelled_ids(
        reviews(*canonical_rows, *replayed_rows, make_review(user_id=" one"))
    )
    assert collect_sorted_rows(misspelled_df) == [
        ("asin", "b01", 1, "B01", 2),
        ("user_id", " one", 1, "one", 1),
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_applying_consecutive_changes_rebuilds_current_table(
    spark, awkward_tables, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast_bytes)
    log_df = read_table(spark, awkward_tables, "reviews")
    boundaries = [
        parse_utc("2024-01-01"),
        parse_utc("2024-01-08T01:00"),
        parse_utc("2024-07-01"),
        None,
    ]
    first_df, second_df, third_df = (
        history.changes_between(log_df, *boundaries[step : step + 2]).selectExpr(
            "*", f"{step} AS step"
        )
        for step in range(3)
    )
    rebuilt_df = latest_per_key(
        first_df.union(second_df).union(third_df), KEY, ["step"]
    )
    compared_cols = [*KEY, *REVIEW_FIELDS]
    assert_same_rows(
        collect_sorted_rows(rebuilt_df, *compared_cols),
        collect_sorted_rows(current_reviews(log_df), *compared_cols),
    )
