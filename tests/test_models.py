"""Evaluate models on held-out reviews and on synthetic data with known patterns.

All review texts in this file are made up for the tests.
"""

import os
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import batched, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from starledger.models import (
    aspects,
    classifiers,
    jobs,
    offsets,
    recommender,
    segments,
    suspicion,
    topics,
)
from starledger.session import default_settings
from starledger.sources.tables import read_current_reviews
from tests.builders import parse_utc, make_input_df, make_image, make_review
from tests.comparing import collect_sorted_rows, traffic


def compute_roc_auc(predictions):
    """Return the ROC AUC of (label, score) rows, counting ties as 0.5."""
    positive, negative = (
        np.array([s for label, s in predictions if label is v]) for v in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_sentiment_model_exceeds_auc_threshold(spark, sample_tables):
    predictions = collect_sorted_rows(
        jobs.predict_sentiment(spark, sample_tables), "rating", "p_positive"
    )
    assert all(0 <= prob <= 1 for _, prob in predictions)
    labeled_scores = [
        (rating >= 4, prob) for rating, prob in predictions if rating in (1, 2, 4, 5)
    ]
    assert compute_roc_auc(labeled_scores) > 0.88


def test_sentiment_handles_negation_and_ignores_case_and_rating(spark):
    train_samples = [("good", 5), ("not bad", 4), ("bad", 1), ("not good", 2)]
    train_df = make_input_df(
        spark, "reviews", [make_review(text=t, rating=r) for t, r in train_samples * 10]
    )
    test_samples = [
        ("not bad", 1),
        ("NOT BAD", 5),
        ("not good", 5),
        ("", 0),
        ("unheard", 3),
    ]
    predictions_df = classifiers.predict_sentiment(
        train_df,
        make_input_df(
            spark, "reviews", [make_review(text=t, rating=r) for t, r in test_samples]
        ),
    )
    not_bad, uppercase, not_good, *unknown = (
        row.p_positive for row in predictions_df.collect()
    )
    assert not_bad == uppercase > 0.5 > not_good
    assert all(0 < prob < 1 for prob in unknown)


def test_training_data_is_partitioned_by_uncompressed_size(
    spark, monkeypatch, tmp_path
):
    filler = " ".join(map("".join, product("abcde", repeat=2)))
    # The estimator drops zero-variance features, so the two texts differ in length.
    positive = make_review(text=f"{filler} very good", rating=5)
    negative = make_review(text=f"{filler} bad", rating=1)
    test_df = make_input_df(spark, "reviews", [positive, negative])
    train_df = make_input_df(
        spark, "reviews", [positive, positive, negative] * 2000
    ).coalesce(1)
    single_task_scores = collect_sorted_rows(
        classifiers.predict_sentiment(train_df, test_df), "p_positive"
    )
    assert single_task_scores[0] < (0.5,) < single_task_scores[1]

    monkeypatch.setattr(classifiers, "VALUES_PER_TASK", 30_000, raising=False)
    large_scale_conf = {
        "parquet.block.size": "16384",
        "spark.sql.files.openCostInBytes": "1k",
        "spark.sql.leafNodeDefaultParallelism": "1",
    }
    with default_settings(spark, large_scale_conf), traffic(spark, tmp_path) as metrics:
        multi_task_scores = collect_sorted_rows(
            classifiers.predict_sentiment(train_df, test_df), "p_positive"
        )
    assert np.allclose(multi_task_scores, single_task_scores, rtol=1e-6, atol=0)
    # 6000 examples of at least 50 values, at 12 bytes each.
    uncompressed_bytes = 6000 * 50 * 12
    assert uncompressed_bytes / 30 < metrics.most_read < uncompressed_bytes / 4


def test_single_class_training_data_yields_constant_prediction(spark):
    positive_df = make_input_df(
        spark, "reviews", [make_review(rating=5), make_review(rating=4)]
    )
    assert (
        collect_sorted_rows(
            classifiers.predict_sentiment(positive_df, positive_df), "p_positive"
        )
        == [(0.75,)] * 2
    )


def test_helpful_reviews_are_ranked_first(spark, sample_tables):
    predictions = collect_sorted_rows(
        jobs.predict_helpful_reviews(spark, sample_tables), "helpful", "p_helpful"
    )
    assert {label for label, _ in predictions} == {True, False, None}
    assert compute_roc_auc(predictions) > 0.6


def test_predicted_ratings_outperform_mean_baseline(spark, sample_tables):
    reviews_df = read_current_reviews(spark, sample_tables).filter(
        "rating BETWEEN 1 AND 5"
    )
    mean = (
        reviews_df.filter(col("timestamp") < jobs.TRAIN_UNTIL)
        .agg(avg("rating"))
        .first()[0]
    )
    predictions = collect_sorted_rows(
        jobs.predict_ratings(spark, sample_tables), "rating", "predicted_rating"
    )
    actual, predicted = np.array(predictions).T
    assert 1 <= predicted.min() and predicted.max() <= 5
    assert np.linalg.norm(actual - predicted) < 0.98 * np.linalg.norm(actual - mean)


def test_unknown_user_and_product_get_the_mean_rating(spark):
    train_df = make_input_df(
        spark,
        "reviews",
        [make_review(rating=2), make_review(rating=5), make_review(rating=200)],
    )
    test_df = make_input_df(
        spark, "reviews", [make_review(user_id="", asin="new", parent_asin="new")]
    )
    assert collect_sorted_rows(
        offsets.predict_ratings(train_df, test_df), "predicted_rating"
    ) == [(3.5,)]


@pytest.mark.parametrize(("size", "lift"), [("sf0.01", 1), ("sf0.1", 1.1)])
def test_recommendations_outperform_popularity_baseline(spark, size, lift):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], size)
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommended = defaultdict(set)
    reviews_df = read_current_reviews(spark, tables_dir)
    for user, family, timestamp in collect_sorted_rows(
        reviews_df, "user_id", "parent_asin", "timestamp"
    ):
        if user and family and timestamp:
            (train_items if timestamp < jobs.TRAIN_UNTIL else test_items)[user].add(
                family
            )
    for user, _, family, _ in collect_sorted_rows(
        jobs.recommend_products(spark, tables_dir)
    ):
        recommended[user].add(family)
    assert recommended.keys() == train_items.keys()
    assert all(
        len(recommended[user] - seen) == 10 for user, seen in train_items.items()
    )

    reviewer_counts = Counter(
        family for seen in train_items.values() for family in seen
    )
    popular = sorted(
        reviewer_counts, key=lambda family: (-reviewer_counts[family], family)
    )
    baseline = {
        user: set([family for family in popular if family not in seen][:10])
        for user, seen in train_items.items()
    }

    def count_hits(recommendations):
        return sum(
            bool(families & test_items[user])
            for user, families in recommendations.items()
        )

    assert count_hits(recommended) > lift * count_hits(baseline)


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(0)
    histories = {
        f"u{user}": list(
            dict.fromkeys(f"f{int(rng.expovariate(0.08))}" for _ in range(length))
        )
        for user, length in enumerate([1, 2, 3, 5, 8, 40, 300] * 12)
    }
    reviewer_counts = Counter(
        family for history in histories.values() for family in history
    )
    transition_counts = defaultdict(Counter)
    for earlier, later in (
        pair for history in histories.values() for pair in pairwise(history)
    ):
        transition_counts[earlier][later] += 1
        transition_counts[later][earlier] += 1

    def compute_score(history, family):
        transition_probs = (
            (transition_counts[source][family] - recommender.DISCOUNT)
            / (transition_counts[source].total() + recommender.SHRINKAGE)
            for source in history
        )
        return (
            max(0, *transition_probs)
            + reviewer_counts[family] / reviewer_counts.total()
        )

    expected = []
    for user, history in histories.items():
        ranked = sorted(
            (-compute_score(history, family), family)
            for family in reviewer_counts.keys() - history
        )
        expected += [
            (user, rank, name, -neg_score)
            for rank, (neg_score, name) in enumerate(ranked[:3], 1)
        ]
    rows = [
        make_review(
            user_id=user,
            parent_asin=family,
            timestamp=parse_utc("2020-01-01") + timedelta(day),
        )
        for user, history in histories.items()
        for day, family in enumerate(history)
    ]
    result_df = recommender.recommend(make_input_df(spark, "reviews", rows), count=3)
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_prolific_user_is_recommended_remaining_unreviewed_families(spark):
    rows = [make_review(user_id="busy", parent_asin=f"f{i}") for i in range(40)]
    rows += [
        make_review(user_id="casual", parent_asin=family)
        for family in ("f0", "rare", "unique")
    ]
    result_df = recommender.recommend(
        make_input_df(spark, "reviews", rows), rows_per_task=7
    )
    assert collect_sorted_rows(result_df.filter("user_id = 'busy'"), "parent_asin") == [
        ("rare",),
        ("unique",),
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        recommender.recommend(make_input_df(spark, "reviews", rows))
    )
    ranks, scores = zip(
        *collect_sorted_rows(result_df.filter("user_id = 'casual'"), "rank", "score")
    )
    assert list(ranks) == list(range(1, 11)) and list(scores) == sorted(
        scores, reverse=True
    )


def test_segmentation_converges_to_compact_clusters(spark, sample_tables):
    users_df = jobs.reviewer_segments(spark, sample_tables).drop("user_id")
    count, rating, verified, votes, segment = np.array(collect_sorted_rows(users_df)).T
    features = np.column_stack([np.log(count), rating, verified, np.log1p(votes)])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == set(range(5))
    centroids = np.array([points[segment == i].mean(axis=0) for i in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment).mean() > 0.95
    assert ((points - centroids[segment.astype(int)]) ** 2).sum() < 0.65 * (
        points**2
    ).sum()


def test_identical_users_share_a_segment(spark):
    rows = [make_review(user_id=user, asin=asin) for user in "ab" for asin in "xyz"]
    result_df = segments.reviewer_segments(make_input_df(spark, "reviews", rows))
    assert collect_sorted_rows(result_df, "user_id", "segment") == [("a", 0), ("b", 0)]


def test_topics_recover_subjects_and_exclude_boilerplate_despite_product_skew(spark):
    rng = random.Random(0)
    subjects = [
        "pan pot lid",
        "tent rope peg",
        "ink pen nib",
        "cat dog paw",
        "oar sail keel",
    ]
    rows = [
        make_review(
            parent_asin=f"{rating}-{family}",
            rating=rating,
            text=f"would buy the {' and '.join(rng.sample(words.split(), 2))} again",
        )
        for rating, words in enumerate(subjects, 1)
        for family in range(4)
        for _ in range(260 if (rating, family) == (1, 0) else 10)
    ]
    rows += [make_review(text=text, rating=3) for text in ["", "would buy"] * 25]
    actual = {
        (frozenset(row.leading_words.split(", ")), row.review_share, row.avg_rating)
        for row in topics.review_topics(make_input_df(spark, "reviews", rows)).collect()
    }
    expected = {
        (frozenset(words.split()), 0.58 if rating == 1 else 0.08, rating)
        for rating, words in enumerate(subjects, 1)
    }
    assert actual == expected | {(frozenset([""]), 0.1, 3)}


def test_topics_do_not_truncate_large_vocabulary(spark):
    words = ["".join(letters) for letters in product("abcdefghi", repeat=4)]
    rows = [
        make_review(parent_asin=f"{subject}-{family}", text=" ".join(batch))
        for subject, family, _ in product(range(4), range(2), range(2))
        for batch in batched(words[subject::4], 50)
    ]
    actual = collect_sorted_rows(
        topics.review_topics(make_input_df(spark, "reviews", rows)),
        "topic",
        "review_share",
    )
    assert actual == [(topic, 0.25) for topic in range(4)]


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_tables):
    reviews = collect_sorted_rows(
        read_current_reviews(spark, sample_tables), "parent_asin", "timestamp"
    )
    counts = Counter((family, ts.year, ts.month) for family, ts in reviews if ts)
    rows = collect_sorted_rows(jobs.forecast_review_volume(spark, sample_tables))
    assert all(
        actual == counts[family, 2024, month.month] for family, month, actual, _ in rows
    )
    baseline_errors = [
        actual - counts[family, 2023, month.month] for family, month, actual, _ in rows
    ]
    assert np.linalg.norm([row[2] - row[3] for row in rows]) <= 0.85 * np.linalg.norm(
        baseline_errors
    )


def test_mixed_review_gets_separate_sentiment_per_aspect(spark):
    samples = [
        ("The lid is great. The pot is great.", 5),
        ("The lid is bad! The pot is bad", 1),
    ]
    rows = [make_review(text=text, rating=rating) for text, rating in samples * 30]
    rows += [
        make_review(parent_asin="mixed", text="The lid is great but the pot is bad.")
    ] * 2
    result_df = aspects.aspect_sentiment(make_input_df(spark, "reviews", rows)).filter(
        "parent_asin = 'mixed'"
    )
    assert collect_sorted_rows(result_df) == [
        ("mixed", "lid", 2, 2, 0, 0),
        ("mixed", "pot", 2, 0, 2, 2),
    ]


def test_short_text_counts_as_copied_when_enough_accounts_post_it(spark):
    texts = ["buy it right now"] * 200 + ["good"] * 20
    rows = [make_review(user_id=f"u{n}", text=text) for n, text in enumerate(texts)]
    scores_df = suspicion.suspicion_scores(
        make_input_df(spark, "reviews", rows), make_input_df(spark, "review_images", [])
    )
    assert Counter(
        value > 0.9 for (value,) in collect_sorted_rows(scores_df, "copied_text")
    ) == {1: 200, 0: 20}


def test_injected_fake_reviews_score_higher_than_all_genuine_reviews(spark):
    rng = random.Random(0)
    genuine_reviews = [
        make_review(
            user_id=f"honest{i % 60}",
            asin=f"p{i % 7}",
            rating=rng.choice([2, 3, 4, 5]),
            verified_purchase=rng.random() < 0.8,
            timestamp=rng.choice(
                [None, *[parse_utc("2023-01-01") + timedelta(days=i)] * 9]
            ),
        )
        for i in range(200)
    ]
    copied_text = (
        "the best thing that I have ever owned and everybody should get one today"
    )
    fake_fields = {"rating": 5, "verified_purchase": False}
    product_burst = [
        make_review(user_id=f"fake{n}", asin="p0", **fake_fields) for n in range(6)
    ]
    copied_reviews = [
        make_review(
            user_id=f"fake-copy{n}", asin=f"q{n}", text=copied_text, **fake_fields
        )
        for n in range(8)
    ]
    user_burst = [
        make_review(user_id="fake-spree", asin=f"r{n}", **fake_fields)
        for n in range(12)
    ]
    log_df = make_input_df(
        spark, "reviews", genuine_reviews + product_burst + copied_reviews + user_burst
    )

    scores_df = suspicion.suspicion_scores(
        log_df, make_input_df(spark, "review_images", [make_image()])
    )
    labeled_scores = [
        (user.startswith("fake"), s)
        for user, s in collect_sorted_rows(scores_df, "user_id", "score")
    ]
    assert len(labeled_scores) == log_df.count() and all(
        0 <= score <= 1 for _, score in labeled_scores
    )
    assert compute_roc_auc(labeled_scores) == 1
