"""Test query plan properties that matter only at scale: skew handling and scan pruning."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    lit,
    pmod,
    sha2,
    timestamp_seconds,
    when,
)

from starledger.analytics.networks import co_reviewed_products
from starledger.analytics.timeline import build_rating_timeline
from starledger.catalog import JOBS, load_reference_queries
from starledger.models.recommender import recommend
from starledger.operators.skew import apply_by_group_size, lookup_join
from starledger.quality.history import edit_history
from starledger.sources.tables import read_current_reviews, read_table
from tests.builders import columns
from tests.comparing import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    traffic,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Make Spark treat a few kilobytes as a large table and a skewed partition.
LARGE_SCALE_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def one_hot_key(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(90_000, numPartitions=8)
    return df.select(key.alias("key"), F.hash("id").alias("value"))


def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(
    spark, one_hot_key
):
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = lookup_join(
            one_hot_key, one_hot_key.groupBy("key").count(), ["key"]
        )
        totals_df = joined_df.groupBy("key").agg(F.sum(col("value") / col("count")))
        assert len(totals_df.collect()) == 1001
        assert "skew=true" in get_physical_plan(totals_df)


def test_only_hot_key_uses_oversized_group_plan(one_hot_key):
    def tag_with_plan(name):
        return lambda df: df.withColumn("plan", lit(name))

    routed_df = apply_by_group_size(
        one_hot_key,
        ["key"],
        tag_with_plan("plain"),
        tag_with_plan("split"),
        rows_per_task=1000,
    )
    assert collect_sorted_rows(routed_df.groupBy("plan", col("key") == -1).count()) == [
        ("plain", False, 60_000),
        ("split", True, 30_000),
    ]


@pytest.mark.parametrize("tables", ["awkward_tables", "sample_tables"])
def test_timeline_matches_reference_when_hot_products_are_split(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    timeline_df = build_rating_timeline(
        read_current_reviews(spark, tables_dir), rows_per_task=20
    )
    assert "cycle_day" in get_physical_plan(timeline_df)
    assert_matches_sql(
        timeline_df, load_reference_queries()["product_rating_timeline"], tables_dir
    )


def test_edit_history_matches_reference_when_hot_keys_are_split(spark, awkward_tables):
    history_df = edit_history(
        read_table(spark, awkward_tables, "reviews"), rows_per_task=2
    )
    assert "versions_before" in get_physical_plan(history_df)
    assert_matches_sql(
        history_df, load_reference_queries()["review_edit_history"], awkward_tables
    )


@pytest.mark.parametrize("prolific_above", [10, 35])
def test_co_reviews_match_reference_when_prolific_users_are_handled_separately(
    spark, sample_tables, prolific_above
):
    log_df = read_table(spark, sample_tables, "reviews")
    result_df = co_reviewed_products(log_df, prolific_above=prolific_above)
    assert_matches_sql(
        result_df, load_reference_queries()["co_reviewed_products"], sample_tables
    )


def test_co_reviews_avoid_pair_explosion_when_bots_review_every_family(spark):
    # Every pair of families shares five reviewers, giving 450 million pairs.
    log_df = spark.range(30_000).select(
        format_string("%05d", "id").alias("parent_asin"),
        explode(lit([f"bot{i}" for i in range(5)])).alias("user_id"),
    )
    neighbour_counts_df = (
        co_reviewed_products(log_df, top=1)
        .groupBy("other_parent_asin", "shared_users")
        .count()
    )
    assert collect_sorted_rows(neighbour_counts_df) == [
        ("00000", 5, 29_999),
        ("00001", 5, 1),
    ]


def test_co_reviews_avoid_shuffling_all_pairs_for_dense_input(spark, tmp_path):
    review_matrix = np.random.default_rng(0).integers(2, size=(2000, 30))
    cooccurrence = review_matrix @ review_matrix.T
    np.fill_diagonal(cooccurrence, 0)
    expected = [
        (f"{family:04d}", rank, f"{other:04d}", counts[other])
        for family, counts in enumerate(cooccurrence)
        for rank, other in enumerate(np.argsort(-counts, kind="stable")[:10], 1)
    ]
    families, users = (
        [f"{i:04d}" for i in indices] for indices in review_matrix.nonzero()
    )
    log_df = columns(spark, parent_asin=families, user_id=users)
    with settings(spark, NO_BROADCAST_CONF), traffic(spark, tmp_path) as metrics:
        actual = collect_sorted_rows(co_reviewed_products(log_df).drop("jaccard"))
    assert actual == expected
    assert 0 < metrics.shuffled < np.count_nonzero(np.triu(cooccurrence) >= 3) / 2


def test_recommender_does_not_shuffle_string_ids_with_every_candidate(spark, tmp_path):
    reviews_df = spark.range(20_000).select(
        sha2((col("id") % 1000).cast("string"), 256).alias("user_id"),
        sha2(pmod(F.hash("id"), lit(2000)).cast("string"), 256).alias("parent_asin"),
        timestamp_seconds("id").alias("timestamp"),
    )
    with settings(spark, NO_BROADCAST_CONF), traffic(spark, tmp_path) as metrics:
        assert recommend(reviews_df).count() == 10_000
    assert 0 < metrics.shuffled_bytes / 20_000 < 1000


def test_deduplicates_before_shuffle_and_prunes_text_column(spark, sample_tables):
    plan = get_physical_plan(JOBS["product_popularity"](spark, sample_tables))
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "TakeOrderedAndProject" in plan
    assert "text" not in re.search(r"ReadSchema: (.*)", plan)[1]


@pytest.mark.parametrize(
    "job",
    [
        "review_correlations",
        "duplicate_audit",
        "reviews_column_profile",
        "review_edit_history",
    ],
)
def test_raw_text_is_not_shuffled_when_only_measured_or_compared(
    spark, sample_tables, job
):
    plan = get_physical_plan(JOBS[job](spark, sample_tables))
    scanned_text_col = re.search(r"Scan parquet *\nOutput .*\b(text#\d+\b)", plan)[1]
    shuffled_cols = re.findall(
        r"\w+#\d+", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan))
    )
    assert shuffled_cols and scanned_text_col not in shuffled_cols


def test_timestamp_lower_bound_is_pushed_down_to_scan(spark, sample_tables):
    plan = get_physical_plan(JOBS["trending_products"](spark, sample_tables))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(timestamp", plan)


@pytest.mark.parametrize("job", ["product_popularity", "user_behavior"])
def test_distinct_ids_are_counted_only_for_top_n_rows(spark, sample_tables, job):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_physical_plan(JOBS[job](spark, sample_tables))
    assert re.search(
        r"BroadcastExchange \(\d+\)\n(.*Filter.*\n)?.*TakeOrderedAndProject", plan
    )
    assert plan.count("row_number(), 1, Final") == 1
