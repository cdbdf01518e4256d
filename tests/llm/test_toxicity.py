"""Stored log ratios match two full Kneser-Ney models and detect unseen toxic text."""

import math
import random
import re
from collections import Counter

import pytest

from starledger.llm import jobs, toxicity
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

# Synthetic placeholders for insults.
INSULTS = ["blorg", "zwickhead", "grumpkin"]


def make_document_text(doc_id, num_words=100):
    words = generate_text(doc_id, num_words).split()
    rng = random.Random(doc_id)
    for position in rng.sample(
        range(num_words), num_words // 30 if doc_id % 4 == 0 else 0
    ):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


TRAINING_ROWS = [(n, make_document_text(n)) for n in range(120)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").coalesce(1)


def extract_subword_ngrams(text):
    subwords = [""] * 5 + re.findall(rf"\w{{1,{toxicity.SUBWORD_LETTERS}}}", text)
    return list(zip(*(subwords[offset:] for offset in range(6))))


def compute_expression_weights(first_docs_by_class, get_expression):
    """Compute each expression's weight from the first document containing each n-gram per class."""
    class_sizes = [len(set(first_docs.values())) for first_docs in first_docs_by_class]
    occurrences = (
        {(get_expression(ngram), n) for ngram, n in first_docs.items()}
        for first_docs in first_docs_by_class
    )
    doc_freqs = [
        Counter(expression for expression, _ in pairs) for pairs in occurrences
    ]

    def compute_weight(counts):
        def likelihood(shares):
            return math.prod(
                (share / sum(shares)) ** n for share, n in zip(shares, counts)
            )

        rates = [n / size for n, size in zip(counts, class_sizes)]
        lifted_sizes = list(class_sizes)
        lifted_sizes[rates.index(max(rates))] *= toxicity.LIFT_THRESHOLD
        significance_odds = (
            likelihood(counts)
            / likelihood(class_sizes)
            / math.exp(toxicity.G_STATISTIC_THRESHOLD / 2)
        )
        sign = 1 if max(rates) > toxicity.LIFT_THRESHOLD * min(rates) else -1
        lift_odds = (likelihood(counts) / likelihood(lifted_sizes)) ** sign
        return significance_odds / (1 + significance_odds) * lift_odds / (1 + lift_odds)

    return {
        key: compute_weight([freqs[key] for freqs in doc_freqs])
        for key in doc_freqs[0] + doc_freqs[1]
    }


def build_class_model(bigrams, all_bigrams, bigram_weights, subword_weights):
    """Build the full language model for one class, as a function giving P(subword | previous)."""
    continuation_counts, pooled_counts = (
        Counter(subword for _, subword in pairs) for pairs in (bigrams, all_bigrams)
    )
    pooled_counts = {
        subword: 1 + count * (1 - subword_weights[subword])
        for subword, count in pooled_counts.items()
    }
    discounted_counts = {
        subword: subword_weights[subword]
        * (continuation_counts[subword] - toxicity.DISCOUNT)
        for subword in continuation_counts
    }
    backoff_weight = (len(bigrams) - sum(discounted_counts.values())) / (
        sum(pooled_counts.values()) + 1
    )

    def unigram_probability(subword):
        return (
            discounted_counts.get(subword, 0)
            + backoff_weight * pooled_counts.get(subword, 1)
        ) / len(bigrams)

    def bigram_probability(previous, subword):
        successor_counts = {
            bigram[1]: count
            for bigram, count in bigrams.items()
            if bigram[0] == previous
        }
        total = sum(successor_counts.values())
        bigram_mass = {}
        for successor, count in successor_counts.items():
            gain = 1 + (count - toxicity.DISCOUNT) / total / unigram_probability(
                successor
            )
            bigram_mass[successor] = unigram_probability(successor) * (
                gain ** bigram_weights[previous, successor] - 1
            )
        return bigram_mass.get(subword, 0) + (
            1 - sum(bigram_mass.values())
        ) * unigram_probability(subword)

    return bigram_probability


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n, _ in TRAINING_ROWS] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return toxicity.train(
        make_documents_df(spark, TRAINING_ROWS + make_edge_case_rows()),
        make_labels_df(spark, labels),
    )


def test_log_ratio_matches_normalized_reference_models(spark, model):
    first_docs_by_class = [
        {
            ngram: n
            for n, text in TRAINING_ROWS[::-1]
            if (n % 4 == 0) == label
            for ngram in extract_subword_ngrams(text)
        }
        for label in (0, 1)
    ]
    bigram_counts = [
        Counter(ngram[-2:] for ngram in first_docs)
        for first_docs in first_docs_by_class
    ]
    all_bigrams = bigram_counts[0] + bigram_counts[1]
    assert (
        set(collect_sorted_rows(model.pairs, "previous", "piece")) == all_bigrams.keys()
    )
    bigram_weights = compute_expression_weights(
        first_docs_by_class, lambda ngram: ngram[-2:]
    )
    subword_weights = compute_expression_weights(
        first_docs_by_class, lambda ngram: ngram[-1]
    )
    non_toxic_model, toxic_model = (
        build_class_model(c, all_bigrams, bigram_weights, subword_weights)
        for c in bigram_counts
    )

    vocabulary = {subword for _, subword in all_bigrams} | {"?"}
    previous, _ = max(bigram_weights, key=bigram_weights.get)
    for probability in (non_toxic_model, toxic_model):
        assert sum(
            probability(previous, subword) for subword in vocabulary
        ) == pytest.approx(1)
    rows = [(n, make_document_text(n)) for n in range(200, 208)]
    expected = []
    for doc_id, text in rows:
        log_ratios = [
            math.log(toxic_model(*ngram[-2:]) / non_toxic_model(*ngram[-2:]))
            for ngram in extract_subword_ngrams(text)
        ]
        expected.append((doc_id, sum(log_ratios) / len(log_ratios)))
    scores_df = model.score(make_documents_df(spark, rows))
    assert_same_rows(collect_sorted_rows(scores_df, "doc_id", "log_ratio"), expected)


def test_classifies_unseen_texts_regardless_of_length(spark, model):
    rows = [
        (n, make_document_text(n, num_words))
        for n, num_words in enumerate([60] * 8 + [5000] * 8, start=200)
    ]
    scores = collect_sorted_rows(
        model.score(make_documents_df(spark, rows + make_edge_case_rows()))
    )
    assert len(scores) == len(rows + make_edge_case_rows())
    assert [row[0] for row in scores if row[2]] == [200, 204, 208, 212]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted, _ in scores
    )


def test_detects_insult_with_few_training_examples(spark):
    def make_toxic_text(doc_id):
        # Synthetic insult that simulates a language with few labeled examples.
        return " vexmuckpfy ".join(generate_text((doc_id, n), 12) for n in range(7))

    rare_rows = [(n, make_toxic_text(n)) for n in (120, 124, 128)]
    labels_df = make_labels_df(
        spark, [(n, int(n % 4 == 0)) for n, _ in TRAINING_ROWS + rare_rows]
    )
    model = toxicity.train(
        make_documents_df(spark, TRAINING_ROWS + rare_rows), labels_df
    )
    scores_df = model.score(
        make_documents_df(
            spark, [(200, make_toxic_text(200)), (201, make_document_text(201))]
        )
    )
    assert collect_sorted_rows(scores_df, "doc_id", "predicted") == [(200, 1), (201, 0)]


def test_predicts_non_toxic_without_labels(spark):
    documents_df = make_documents_df(spark, TRAINING_ROWS[:8])
    scores_df = toxicity.train(documents_df, make_labels_df(spark, [])).score(
        documents_df
    )
    assert collect_sorted_rows(scores_df, "predicted", "log_ratio") == [(0, 0.0)] * 8


def test_error_rates_on_held_out_sample_are_within_bounds(spark, sample_tables):
    labels = dict(read_sample_rows(sample_tables, "labels", "doc_id", "toxic"))
    scores = collect_sorted_rows(
        jobs.toxicity_scores(spark, sample_tables), "doc_id", "held_out", "predicted"
    )
    confusion_matrix = Counter(
        (labels[n], predicted)
        for n, held_out, predicted in scores
        if held_out and n in labels
    )
    assert (
        confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
        and confusion_matrix[1, 1] > confusion_matrix[1, 0]
    )
