"""Test the similarity join's edges and connected components against an all-pairs comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from starledger.llm import jaccard, jobs, plain_sql
from starledger.llm.shingle_sets import HASH_BITS
from starledger.llm.signatures import prefix_signatures
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def extract_shingles(text, shingle_size):
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_clusters(rows, shingle_size, threshold):
    shingle_sets = [extract_shingles(text, shingle_size) for _, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    docs_with_ids = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
        if doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(docs_with_ids, 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            min_label, max_label = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id])
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def generate_near_duplicates(seed, count):
    """Generate small-vocabulary texts of widely varying similarity by editing earlier ones."""
    rng = random.Random(seed)
    texts = [generate_text(size, size, 30).split() for size in (8, 33, 70)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            position = rng.randint(0, len(words))
            replacement = generate_text(rng.random(), rng.randrange(3), 30)
            words[position : position + rng.randrange(2)] = replacement.split()
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


@pytest.mark.parametrize("threshold", [Fraction(n, 20) for n in (5, 10, 16, 18, 20)])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(threshold):
    rng = random.Random(1)
    for _ in range(400):
        bands = rng.sample([2, 4, 6, 9, 11, 14], rng.randint(1, 3))
        size = rng.choice([1, 2, 3, 5, 9, 16, 33, 64, 130])
        tokens = [
            rng.choice(bands) << HASH_BITS | rng.getrandbits(56) for _ in range(size)
        ]
        diff_size = int(size * (1 - threshold))
        split_index = rng.randint(0, diff_size)
        token_sets = sorted(tokens[split_index:]), sorted(
            tokens[:split_index] + tokens[diff_size:]
        )
        left, right = (
            prefix_signatures(token_set, len(token_set), threshold)
            for token_set in token_sets
        )
        assert any(
            min(left[key], right[key]) >= size - diff_size
            for key in left.keys() & right
        )


def test_single_shared_token_produces_candidates_only_if_rare():
    for band, is_candidate in [(2, True), (7, False), (12, False)]:
        token_sets = (
            [band << HASH_BITS | n for n in [0, *range(start, start + 99)]]
            for start in (100, 200)
        )
        left, right = (
            prefix_signatures(tokens, 100, Fraction(4, 5)) for tokens in token_sets
        )
        assert bool(left.keys() & right) == is_candidate


@pytest.mark.parametrize(
    "length, threshold, combined", [(2, "0.8", (4, 16)), (5, "0.5", (32,))]
)
def test_groups_match_brute_force(spark, monkeypatch, length, threshold, combined):
    monkeypatch.setattr(jaccard, "PIVOT_GROWTH", 8)
    rows = generate_near_duplicates(length, 250) + make_edge_case_rows()
    groups_df = jaccard.similarity_groups(
        make_documents_df(spark, rows),
        length,
        float(threshold),
        combined,
        bytes_per_block=20_000,
    )
    assert_same_rows(
        collect_sorted_rows(groups_df),
        brute_force_clusters(rows, length, Fraction(threshold)),
    )


def test_edges_and_match_counts_equal_brute_force(spark):
    rows = generate_near_duplicates("links", 200) + make_edge_case_rows()
    doc_shingles = [(doc_id, extract_shingles(text, 2)) for doc_id, text in rows]
    ids_by_set = defaultdict(list)
    for doc_id, shingles in doc_shingles:
        if shingles and doc_id is not None:
            ids_by_set[shingles].append(doc_id)
    expected_edges = []
    match_counts = {
        shingles: len(doc_ids) - 1 for shingles, doc_ids in ids_by_set.items()
    }
    for left, right in combinations(ids_by_set, 2):
        overlap = len(left & right)
        union = len(left | right)
        if 10 * overlap >= 7 * union:
            expected_edges.append(
                (
                    *sorted([min(ids_by_set[left]), min(ids_by_set[right])]),
                    overlap,
                    overlap / union,
                )
            )
            match_counts[left] += len(ids_by_set[right])
            match_counts[right] += len(ids_by_set[left])
    expected_members = [
        (
            doc_id,
            len(shingle_set),
            *(
                (min(ids_by_set[shingle_set]), match_counts[shingle_set])
                if doc_id in ids_by_set[shingle_set]
                else (doc_id, 0)
            ),
        )
        for doc_id, shingle_set in doc_shingles
    ]

    result = jaccard.similarity_join(
        make_documents_df(spark, rows), 2, 0.7, combined_from=(4, 16)
    )
    assert len(expected_edges) > len(rows)
    assert_same_rows(collect_sorted_rows(result.links), expected_edges)
    assert_same_rows(collect_sorted_rows(result.members), expected_members)


def test_empty_input_produces_no_edges_or_members(spark):
    result = jaccard.similarity_join(make_documents_df(spark, []))
    assert result.links.isEmpty() and result.members.isEmpty()


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = generate_text("crowd", 150).split()
    pair_counts = []
    original_verify = jaccard._verified
    variants = (
        words[: n % 150] + [f"edit{n}"] + words[n % 150 + 1 :] for n in range(1500)
    )
    rows = list(enumerate([*map(" ".join, variants), *[" ".join(words)] * 1500]))

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    groups_df = jaccard.similarity_groups(make_documents_df(spark, rows))
    assert collect_sorted_rows(groups_df.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(pair_counts) <= 3000


def test_null_and_empty_texts_form_singleton_groups(spark):
    groups_df = jaccard.similarity_groups(
        make_documents_df(spark, [(1, None), (2, ""), (3, "")])
    )
    assert collect_sorted_rows(groups_df) == [(1, 0, 1), (2, 0, 2), (3, 0, 3)]


def test_sample_documents_match_reference_query(spark, sample_tables):
    groups_df = jobs.near_duplicate_groups(spark, sample_tables)
    assert_matches_sql(
        groups_df, plain_sql.NEAR_DUPLICATE_GROUPS, sample_tables, "documents"
    )
