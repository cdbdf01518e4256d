"""Toxicity scoring using two class-conditional Kneser-Ney models with shared backoff counts.

Text is tokenized into subwords so that inflected and compound insults are recognised by their
parts. One interpolated bigram model is trained on toxic texts and one on non-toxic texts:

    P(subword | previous) = (bigram count - D) / count(previous) + backoff * P(subword)
    P(subword)            = (continuation count - D) / distinct bigrams + backoff * shared(subword)

Each n-gram's class-specific count is scaled by a discriminative weight, which grows with the
evidence that the classes use it at different rates. The remaining probability mass goes to
`backoff` and is smoothed with the pooled continuation counts of both classes. A rare insult
therefore has a lower weight than a common one, but never zero, and is not masked by the noise in a
long text.

Only the difference between the two log-likelihoods is needed, so the model stores one log-ratio
per training n-gram, and scoring is a scan with three lookup joins.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expm1,
    get,
    greatest,
    least,
    lit,
    ln,
    log1p,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    signum,
    struct,
    when,
    xxhash64,
)

from starledger.functions.measures import or_zero
from starledger.llm.documents import document_key, drop_rejected
from starledger.llm.tasks import materialize_stage
from starledger.operators.skew import broadcast_if_small, lookup_join

# Maximum number of labelled training documents per class.
MAX_EXAMPLES = 5_000
SUBWORD_LETTERS = 4
DISCOUNT = 0.75
# An n-gram is discriminative when its document frequency ratio between the classes (lift) and its
# G statistic (critical value for p = 0.001) exceed these thresholds. Both are sigmoid midpoints
# rather than hard cutoffs.
LIFT_THRESHOLD = 3
G_STATISTIC_THRESHOLD = 10.83
# Scores are normalized to a window of this many subwords, regardless of text length.
WINDOW_SUBWORDS = 100

_CLASSES = ("ordinary", "toxic")
# Bigrams are deduplicated on this many preceding subwords, so copies and boilerplate count once.
_CONTEXT_SUBWORDS = 4
# Lookup rows hold only two numbers, and a non-broadcast join would shuffle every subword.
_MAX_BROADCAST_RATIOS = 3_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Log-ratios of the toxic to the non-toxic model, as materialized tables with a `ratio` column.

    Known bigrams are looked up in `pairs`. An unseen bigram uses the backoff log-ratio of its
    previous subword (`backoffs`, default 0) plus the unigram log-ratio of its current subword
    (`pieces`, default `neutral_ratio`).
    """

    pairs: DataFrame
    backoffs: DataFrame
    pieces: DataFrame
    neutral_ratio: float
    prior_log_odds: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return (doc_id, score, predicted, log_ratio) per (doc_id, text) row, keeping duplicates.

        `log_ratio` is the toxic minus the non-toxic log-likelihood per subword. `score` ranges from
        0 to 1, and a text is `predicted` toxic at 0.5 or above. Null texts and texts without
        letters or digits get the prior share of toxic labels. Other columns are ignored.
        """
        return self._judge(documents).select(
            "key.doc_id", "score", "predicted", "log_ratio"
        )

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Filter out rows that `score` predicts to be toxic, preserving all columns."""
        toxic_keys = self._judge(documents).filter("predicted = 1").select("key")
        return drop_rejected(documents, materialize_stage(toxic_keys.distinct()))

    def _judge(self, documents: DataFrame) -> DataFrame:
        row_id = monotonically_increasing_id().alias("row")
        tokens = _explode_subwords(documents.select(document_key(), row_id, "text"))
        tables = {
            "of_pair": self.pairs,
            "of_backoff": self.backoffs,
            "of_piece": self.pieces,
        }
        for name, table in tables.items():
            join_key = xxhash64(*table.drop("ratio").columns)
            ratios = table.select(join_key, "ratio").toDF("lookup", name)
            if ratios.count() <= _MAX_BROADCAST_RATIOS:
                ratios = broadcast(ratios)
            tokens = tokens.withColumn("lookup", join_key).join(
                ratios, "lookup", "left"
            )
        backoff_ratio = or_zero("of_backoff") + coalesce(
            "of_piece", lit(self.neutral_ratio)
        )
        ratio = when(col("piece").isNull(), 0.0).otherwise(
            coalesce("of_pair", backoff_ratio)
        )
        totals = tokens.groupBy("row", "key").agg(
            F.sum(ratio).alias("ratio"), count("piece").alias("size")
        )

        ratio, size = col("ratio"), col("size")
        log_odds = (
            (ratio + self.prior_log_odds) * WINDOW_SUBWORDS / (size + WINDOW_SUBWORDS)
        )
        score = 1 / (1 + exp(-log_odds))
        return totals.select(
            "key",
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
            (ratio / greatest(size, lit(1))).alias("log_ratio"),
        )


def train(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on (doc_id, text) documents with (doc_id, toxic) labels of 0 or 1.

    The `max_examples` labels with the smallest id hash are sampled per class, while the prior odds
    use all labels. Rows with a null label or id are ignored, and conflicting labels resolve to
    toxic. If either class has no text, no n-gram is discriminative and predictions fall back to the
    prior odds, which favour non-toxic when there are no labels.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    is_toxic = F.max(col("toxic").cast("boolean")).alias("is_toxic")
    doc_labels = materialize_stage(valid_labels.groupBy("doc_id").agg(is_toxic))
    non_toxic, toxic = (
        doc_labels.filter(col("is_toxic") == value) for value in (False, True)
    )
    samples = [
        df.orderBy(xxhash64("doc_id")).limit(max_examples) for df in (non_toxic, toxic)
    ]
    sampled_labels = broadcast(samples[0].union(samples[1]))

    occurrences = materialize_stage(
        _distinct_occurrences(
            documents.select("doc_id", "text").join(sampled_labels, "doc_id")
        )
    )
    class_sizes = (
        occurrences.select("is_toxic", "doc_id")
        .distinct()
        .agg(*_document_counts())
        .first()
        .asDict()
    )
    bigrams = materialize_stage(
        _count_by_class(occurrences, class_sizes, "previous", "piece")
    )
    unigram_probs, neutral_ratio = _unigram_probabilities(
        bigrams, _count_by_class(occurrences, class_sizes, "piece")
    )
    bigram_probs, backoffs = _bigram_probabilities(bigrams, unigram_probs)
    return ToxicityModel(
        _compute_log_ratios(bigram_probs, "previous", "piece"),
        _compute_log_ratios(backoffs, "previous"),
        _compute_log_ratios(unigram_probs, "piece"),
        neutral_ratio,
        math.log((toxic.count() + 0.5) / (non_toxic.count() + 1)),
    )


def _explode_subwords(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per subword (`piece`), along with the `previous` subword.

    A text without subwords yields a single row with a null `piece`.
    """
    pattern = lit(rf"[\p{{L}}\p{{M}}\p{{N}}]{{1,{SUBWORD_LETTERS}}}")
    tokenized = texts.withColumn(
        "all_pieces", regexp_extract_all(lower("text"), pattern, 0)
    )
    tokens = tokenized.select(
        "*", posexplode_outer("all_pieces").alias("place", "piece")
    )
    return tokens.withColumn("previous", _previous_subword(1))


def _previous_subword(offset: int) -> Column:
    return coalesce(get("all_pieces", col("place") - offset), lit(""))


def _distinct_occurrences(examples: DataFrame) -> DataFrame:
    """Deduplicate bigram occurrences by class and context, keeping the lowest doc_id.

    Returns (previous, piece, is_toxic, doc_id).
    """
    context_hash = xxhash64(
        *(_previous_subword(2 + i) for i in range(_CONTEXT_SUBWORDS))
    )
    tokens = _explode_subwords(examples).filter(col("piece").isNotNull())
    grouped = tokens.groupBy(
        "previous", "piece", "is_toxic", context_hash.alias("surroundings")
    )
    return grouped.agg(F.min("doc_id").alias("doc_id")).drop("surroundings")


def _is_in_class(class_name: str) -> Column:
    return col("is_toxic") == (class_name == "toxic")


def _document_counts() -> list[Column]:
    return [
        count_if(_is_in_class(name)).alias(f"{name}_documents") for name in _CLASSES
    ]


def _count_by_class(
    occurrences: DataFrame, class_sizes: dict[str, int], *keys: str
) -> DataFrame:
    """Count each n-gram per class and add its discriminative weight (`telling`), from 0 to 1.

    The weight uses document counts relative to `class_sizes`, because occurrences within one
    document are not independent.
    """
    count_exprs = (
        or_zero(F.sum(when(_is_in_class(name), col("count")))).alias(name)
        for name in _CLASSES
    )
    by_document = occurrences.groupBy(*keys, "is_toxic", "doc_id").count()
    counts = by_document.groupBy(*keys).agg(*count_exprs, *_document_counts())

    weight = (
        _discriminative_weight(class_sizes) if all(class_sizes.values()) else lit(0.0)
    )
    return counts.select(*keys, *_CLASSES, weight.alias("telling"))


def _discriminative_weight(class_sizes: dict[str, int]) -> Column:
    """Return P(class rates differ) * P(lift is at least `LIFT_THRESHOLD`).

    Half of a G statistic is a log-likelihood ratio, which is used as the log-odds of each factor.
    """
    non_toxic_rate, toxic_rate = (
        col(name) / size for name, size in class_sizes.items()
    )
    lifted_sizes = {
        name: size * when(is_higher, LIFT_THRESHOLD).otherwise(1.0)
        for (name, size), is_higher in zip(
            class_sizes.items(),
            (non_toxic_rate >= toxic_rate, toxic_rate > non_toxic_rate),
        )
    }
    sign = signum(
        greatest(non_toxic_rate, toxic_rate)
        - LIFT_THRESHOLD * least(non_toxic_rate, toxic_rate)
    )
    margins = _g_statistic(class_sizes) - G_STATISTIC_THRESHOLD, sign * _g_statistic(
        lifted_sizes
    )
    return math.prod(1 / (1 + exp(-margin / 2)) for margin in margins)


def _g_statistic(shares: dict[str, int | Column]) -> Column:
    """Compute the G statistic of an n-gram's document counts against expected class `shares`."""
    rate = sum(map(col, shares)) / sum(shares.values())
    terms = (
        col(name) * ln(col(name) / (share * rate)) for name, share in shares.items()
    )
    return 2 * sum(map(or_zero, terms))


def _discounted_count(count_col: str) -> Column:
    return greatest(col(count_col) - DISCOUNT, lit(0.0))


def _unigram_probabilities(
    bigrams: DataFrame, unigrams: DataFrame
) -> tuple[DataFrame, float]:
    """Return per-class unigram probabilities and the log-ratio for out-of-vocabulary subwords."""
    continuations = bigrams.groupBy("piece").agg(
        *(count_if(col(name) > 0).alias(f"{name}_after") for name in _CLASSES),
        count("*").alias("after"),
    )
    unigrams = materialize_stage(
        unigrams.select("piece", "telling").join(continuations, "piece")
    )
    # Add-one smoothing, including the unknown subword, avoids zero probabilities in either class.
    shared_count = (1 - col("telling")) * col("after") + 1
    shared_total = (unigrams.agg(F.sum(shared_count)).first()[0] or 0) + 1

    probabilities, backoffs = {}, {}
    for name in _CLASSES:
        weighted_count = col("telling") * _discounted_count(f"{name}_after")
        weighted_total, total = unigrams.agg(
            F.sum(weighted_count), F.sum(f"{name}_after")
        ).first()
        backoffs[name] = 1 - weighted_total / total if total else 1.0
        probabilities[name] = (
            weighted_count / (total or 1) + backoffs[name] * shared_count / shared_total
        )
    unigram_probs = unigrams.withColumns(probabilities).select("piece", *_CLASSES)
    return unigram_probs, math.log(backoffs["toxic"] / backoffs["ordinary"])


def _bigram_probabilities(
    bigrams: DataFrame, unigrams: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return per-class bigram probabilities and the backoff weights of each previous subword.

    A single occurrence can make a bigram thousands of times more likely than its unigram, even if
    the count is heavily downweighted. Shrinkage is therefore applied to the log of this ratio.
    """

    def build_class_struct(expr_fn: Callable[[str], Column]) -> Column:
        return struct(*(expr_fn(name).alias(name) for name in _CLASSES))

    def total_count(name: str) -> Column:
        return greatest(F.sum(name), lit(1))

    def retained_mass(name: str) -> Column:
        unigram_prob = col("alone")[name]
        discounted_prob = _discounted_count(name) / col("total")[name]
        return unigram_prob * expm1(
            col("telling") * log1p(discounted_prob / unigram_prob)
        )

    def backoff_weight(name: str) -> Column:
        return 1 - F.sum(col("kept")[name])

    def interpolated_prob(name: str) -> Column:
        return col("kept")[name] + col("rest")[name] * col("alone")[name]

    totals = materialize_stage(
        bigrams.groupBy("previous").agg(build_class_struct(total_count).alias("total"))
    )
    unigram_probs = unigrams.select("piece", build_class_struct(col).alias("alone"))
    bigrams = lookup_join(bigrams, broadcast_if_small(totals), ["previous"])
    bigrams = lookup_join(bigrams, broadcast_if_small(unigram_probs), ["piece"])
    bigrams = materialize_stage(
        bigrams.select(
            "previous",
            "piece",
            "alone",
            build_class_struct(retained_mass).alias("kept"),
        )
    )
    backoffs = materialize_stage(
        bigrams.groupBy("previous").agg(
            build_class_struct(backoff_weight).alias("rest")
        )
    )
    bigrams = lookup_join(bigrams, broadcast_if_small(backoffs), ["previous"])
    return (
        bigrams.withColumns({name: interpolated_prob(name) for name in _CLASSES}),
        backoffs.select("previous", "rest.*"),
    )


def _compute_log_ratios(probabilities: DataFrame, *keys: str) -> DataFrame:
    log_ratio = ln(col("toxic") / col("ordinary"))
    return materialize_stage(probabilities.select(*keys, log_ratio.alias("ratio")))
