"""Test the persisted model's scores against a pure-Python Kneser-Ney reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.llm import jobs, ngram_counts, packing
from starledger.llm.language_model import FALLBACK_DISCOUNTS, LanguageModel
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)

BEGIN, END = "<begin token>", "<end token>"
SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.tokens = Counter(
            token for text in texts for token in [*split_words(text), END]
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = self.estimate(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(token_counts.values()),
                sum(self.discount(context, n) for n in token_counts.values()),
            )
            for context, token_counts in self.followers.items()
        }

    @staticmethod
    def estimate(n):
        if not all(n[count] for count in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        discounts = (
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        )
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def discount(self, context, count):
        return count and self.discounts[len(context) + 1][min(count, 3) - 1]

    def ngrams(self, text):
        tokens = [BEGIN] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.tokens) + 1)
        )
        if context not in self.masses:
            return lower_order_prob
        (total, discount_mass), count = self.masses[context], self.followers[
            context
        ].get(token, 0)
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def scores(self, rows):
        total = self.tokens.total() + 0.5 * (len(self.tokens) + 1)
        for doc_id, text in rows:
            ngrams = self.ngrams(text)
            counts = [self.tokens[ngram[-1]] for ngram in ngrams]
            base_score = sum(math.log10((count + 0.5) / total) for count in counts)
            score = sum(
                math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
            )
            yield doc_id, len(ngrams), sum(map(bool, counts)), base_score, score


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), *[st.integers(0, 2**64 - 1)] * 2), min_size=1)
)
def test_pack_unpack_round_trip(records):
    shards, *columns = np.array(sorted(records), np.uint64).T.copy()
    unpacked = packing.unpack(pa.table(packing.pack(shards, columns)))
    assert [column.tolist() for column in unpacked] == [
        column.tolist() for column in columns
    ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(n, 80, 200) for n in range(30)], 3)
    for context in [
        (BEGIN, BEGIN),
        (BEGIN, "e"),
        ("e", "e"),
        ("unseen", "e"),
        ("e", "unseen"),
    ]:
        total = sum(
            model.probability(context, token) for token in [*model.tokens, "unseen"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    training_rows = [
        (n, generate_text(n, 150)) for n in range(40)
    ] + make_edge_case_rows()
    rows = [*training_rows, (99, generate_text("new", 300) + " never seen")]
    model_path = str(tmp_path / "a model")
    ngram_counts.train(
        make_documents_df(spark, training_rows),
        model_path,
        order,
        bytes_per_shard=30_000,
    )
    scores_df = LanguageModel.load(spark, model_path).score(
        make_documents_df(spark, rows)
    )
    expected = ReferenceModel([text for _, text in training_rows], order).scores(rows)
    assert_same_rows(collect_sorted_rows(scores_df, *SCORE_COLUMNS), expected)


def test_model_trained_on_empty_corpus_scores_zero(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    model = ngram_counts.train(empty_df, str(tmp_path / "model"), order=2)
    assert collect_sorted_rows(model.score(make_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(empty_df).isEmpty()


def test_model_with_empty_shards_loads_from_non_local_filesystem(spark, tmp_path):
    rows = [(1, "a b a"), (2, "b a c")]
    documents_df = make_documents_df(spark, rows)
    model = ngram_counts.train(
        documents_df, str(tmp_path / "model"), order=2, bytes_per_shard=1
    )
    assert model.vocabulary.empty_shards
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./in", tmp_path.as_uri()
    )
    scores_df = LanguageModel.load(spark, "viewfs://far/in/model").score(documents_df)
    assert_same_rows(
        collect_sorted_rows(scores_df, *SCORE_COLUMNS),
        ReferenceModel(["a b a", "b a c"], 2).scores(rows),
    )


def test_sample_scores_match_reference_and_beat_unigram_baseline(spark, sample_tables):
    rows = read_sample_rows(sample_tables, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    scores = collect_sorted_rows(
        jobs.language_model_scores(spark, sample_tables), *SCORE_COLUMNS, "held_out"
    )
    assert_same_rows(
        scores, [(*row, row[0] in held_out_ids) for row in model.scores(rows)]
    )
    held_out_scores = [row for row in scores if row[-1]]
    assert sum(row[4] for row in held_out_scores) > sum(
        row[3] for row in held_out_scores
    )
