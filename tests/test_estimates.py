"""Tests that sketches and samples stay within their error bounds of the exact result."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, log2

from starledger.analytics import estimates, jobs, products
from starledger.operators.bloom import build_filter, probe_filter
from starledger.plans.jobs import approx_known_keys
from starledger.schemas import KEY
from starledger.sources.tables import read_current_reviews, read_table
from tests.comparing import collect_sorted_rows


@pytest.fixture(params=["awkward_tables", "sample_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def make_sequential_keys_df(spark, start, end):
    row_id = col("id")
    key_cols = [row_id % 70_000, floor(row_id / 3), floor(log2(row_id + 1) * 40)]
    return spark.range(start, end).select(
        *(c.cast("string").alias(n) for c, n in zip(key_cols, KEY))
    )


def test_overview_is_within_three_percent(spark, tables):
    keys = collect_sorted_rows(read_table(spark, tables, "reviews"), *KEY)
    exact = [
        len(set(keys)),
        len({key[0] for key in keys}),
        len({key[1] for key in keys}),
    ]
    row_count, *estimated = jobs.approx_data_overview(spark, tables).first()
    assert row_count == len(keys)
    assert estimated == pytest.approx(exact, rel=0.03)


def test_overview_is_within_three_percent_at_high_cardinality(spark):
    estimated = estimates.approx_overview(
        make_sequential_keys_df(spark, 0, 600_000)
    ).first()
    assert list(estimated) == pytest.approx(
        [600_000, 600_000, 70_000, 200_000], rel=0.03
    )


def test_rollup_counts_distinct_users_per_period(spark, tables):
    ids_by_period = defaultdict(list)
    reviews_df = read_current_reviews(spark, tables)
    for review_ts, *ids in collect_sorted_rows(
        reviews_df, "timestamp", "asin", "user_id"
    ):
        for period in (
            [f"{review_ts:%Y-%m}", f"{review_ts:%Y}", "all"] if review_ts else []
        ):
            ids_by_period[period].append(ids)
    actual = collect_sorted_rows(jobs.approx_trend_rollup(spark, tables))
    assert [row[:2] for row in actual] == sorted(
        (name, len(ids)) for name, ids in ids_by_period.items()
    )
    for period, _, *estimated in actual:
        exact = [len(set(ids)) for ids in zip(*ids_by_period[period])]
        assert estimated == pytest.approx(exact, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    values_by_group = defaultdict(list)
    reviews_df = read_current_reviews(spark, tables)
    for rating, text, vote in collect_sorted_rows(
        reviews_df, "rating", "text", "helpful_vote"
    ):
        values_by_group[rating, "text_length"].append(len(text))
        if vote is not None:
            values_by_group[rating, "helpful_vote"].append(vote)
    actual = collect_sorted_rows(jobs.approx_review_quantiles(spark, tables))
    assert len(actual) == 3 * len(values_by_group)
    for rating, measure, percentile, count, value in actual:
        group_values = values_by_group[rating, measure]
        assert count == len(group_values) and value in group_values
        assert sum(x < value for x in group_values) <= (percentile + 0.5) / 100 * count
        assert sum(x <= value for x in group_values) >= (percentile - 0.5) / 100 * count


@pytest.mark.parametrize("size", ["small", "more ids than the sketch tracks"])
def test_finds_frequent_ids_with_bounded_count_error(spark, awkward_tables, size):
    small_df = read_table(spark, awkward_tables, "reviews")
    log_df = small_df if size == "small" else make_sequential_keys_df(spark, 0, 150_000)
    keys = collect_sorted_rows(log_df, *KEY)
    exact = Counter(pair for key in keys for pair in zip(KEY, key))
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.find_frequent_ids(log_df))
    }
    assert {
        pair for pair, count in exact.items() if count > 0.002 * len(keys)
    } <= actual.keys()
    for pair, (estimate, total) in actual.items():
        assert total == len(keys) and exact[pair] >= 0.001 * total
        assert abs(estimate - exact[pair]) <= 0.0005 * total


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_df = build_filter(make_sequential_keys_df(spark, 0, 100_000), 100_000)
    assert bloom_df.count() <= 20_000
    assert (
        probe_filter(make_sequential_keys_df(spark, 0, 100_000), bloom_df, "seen")
        .filter("NOT seen")
        .isEmpty()
    )
    unseen_keys_df = probe_filter(
        make_sequential_keys_df(spark, 100_000, 200_000), bloom_df, "seen"
    )
    assert unseen_keys_df.filter("seen").count() < 1_500


def test_known_keys_include_every_stored_feed_key(spark, tables):
    stored_keys = set(collect_sorted_rows(read_table(spark, tables, "reviews"), *KEY))
    feed_keys = collect_sorted_rows(
        read_table(spark, tables, "review_feed").fillna("").select(KEY).distinct()
    )
    actual = collect_sorted_rows(approx_known_keys(spark, tables))
    assert [row[:3] for row in actual] == feed_keys
    flagged_keys = {row[:3] for row in actual if row[3]}
    assert stored_keys & set(feed_keys) <= flagged_keys
    assert (
        len(flagged_keys - stored_keys) <= 0.02 * len(set(feed_keys) - stored_keys) + 5
    )


def test_sample_is_deterministic_exact_and_unbiased_by_popularity(spark, sample_tables):
    reviews_df = read_current_reviews(spark, sample_tables)
    population = collect_sorted_rows(
        products.sample_rated_products(reviews_df, size=10**6)
    )
    review_counts = Counter(asin for (asin,) in collect_sorted_rows(reviews_df, "asin"))
    assert [row[:2] for row in population] == sorted(
        i for i in review_counts.items() if i[1] >= 5
    )

    sample = collect_sorted_rows(products.sample_rated_products(reviews_df, size=200))
    assert len(sample) == 200 and set(sample) < set(population)
    assert sample == collect_sorted_rows(
        products.sample_rated_products(reviews_df.repartition(7), size=200)
    )
    assert sample != collect_sorted_rows(
        products.sample_rated_products(reviews_df, size=200, seed=1)
    )
    most_reviewed_half = sorted(population, key=lambda row: row[1])[
        len(population) // 2 :
    ]
    assert 80 <= len(set(sample) & set(most_reviewed_half)) <= 120
