"""Scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Each text is tokenized into ASCII-lowercased words plus one end-of-sequence (EOS) token, and is
left-padded with beginning-of-sequence (BOS) tokens. The model stores unpruned counts in one
`hash_arrays` table per order, built by `ngram_counts.train`. Scoring is a single scan with no
shuffle, in which every worker memory-maps the tables.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starledger.llm.hash_arrays import HashArrays, distribute_to_workers
from starledger.llm.tasks import sizes_to_bounds, iter_text_slices
from starledger.llm.words import hash_rows, split_lowercase_words
from starledger.sources.filesystem import FileSystem
from starledger.sources.workers import ship_package

# Token ids. Out-of-vocabulary words map to 0.
BEGIN_ID, FIRST_WORD_ID = 1, 2
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_EOS_HASH = np.uint64(0)
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class CountTable:
    """Metadata for a stored count table. `spectrum` holds the counts of counts 1, 2, 3, 4 and 5+.

    A vocabulary row holds a token's count and id. An n-gram row holds its count, which below the
    highest order is the continuation count (distinct preceding tokens). Lower-order rows also hold
    the total count of the n-grams that extend them, and how many of those have count 1, 2 and 3+.
    """

    name: str
    shard_bits: int
    width: int
    empty_shards: list[int]
    total: int
    spectrum: list[int]

    def open(self, model_path: str) -> HashArrays:
        """Memory-map the table. Call this from within a task."""
        table_dir = f"{model_path}/{self.name}"
        return HashArrays(table_dir, self.shard_bits, self.width, self.empty_shards)

    def discounts(self) -> np.ndarray:
        """Return the Kneser-Ney discounts for counts of 0, 1, 2 and 3+."""
        spectrum, estimates = self.spectrum, ()
        if all(spectrum[:4]):
            scale = spectrum[0] / (spectrum[0] + 2 * spectrum[1])
            estimates = [
                n - (n + 1) * scale * spectrum[n] / spectrum[n - 1] for n in (1, 2, 3)
            ]
        return np.array(
            [0, *(estimates if min(estimates, default=0) > 0 else FALLBACK_DISCOUNTS)]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A model stored at `path`, with a vocabulary and one n-gram table per order from 1 upwards."""

    path: str
    vocabulary: CountTable
    ngrams: list[CountTable]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model that `ngram_counts.train` wrote to `path`."""
        fs = FileSystem(spark, path)
        tables = [
            CountTable(**table)
            for table in json.loads(fs.read_text(_metadata_path(path)))
        ]
        return cls(fs.qualified(path), tables[0], tables[1:])

    def save(self, spark: SparkSession) -> None:
        """Write the table metadata file. The model is incomplete until this file exists."""
        metadata = json.dumps(
            [asdict(table) for table in (self.vocabulary, *self.ngrams)]
        )
        FileSystem(spark, self.path).claim(_metadata_path(self.path), metadata)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one row of scores per (doc_id, text) row, regardless of its id or other columns.

        `score` is the text's log10 probability and `perplexity` its per-token perplexity.
        `base_score` is the log10 probability under a unigram model with add-0.5 smoothing, and
        `n_known` counts the tokens seen in training. Null or blank text has only the EOS token.
        Unknown words share one extra vocabulary entry, so an empty model scores everything 0.
        """
        spark = documents.sparkSession
        ship_package(spark)
        for table in (self.vocabulary, *self.ngrams):
            distribute_to_workers(spark, f"{self.path}/{table.name}")
        texts = documents.select("doc_id", "text")
        schema = StructType([texts.schema[0], *StructType.fromDDL(_SCORES_SCHEMA)])
        scores = texts.mapInArrow(self._score_batches, schema)
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def _score_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = self.vocabulary.open(self.path)
        ngrams = [table.open(self.path) for table in self.ngrams]
        smoothed_total = self.vocabulary.total + 0.5 * (
            sum(self.vocabulary.spectrum) + 1
        )
        for batch in iter_text_slices(batches):
            hashes, indices, sizes = hash_tokens(batch["text"])
            rows, inverse = vocabulary.look_up(hashes)
            counts, ids = rows[inverse].T
            sequence = pad_sequences(ids[indices], sizes, len(ngrams))
            per_token = {
                "n_known": (counts > 0).astype(np.int64)[indices],
                "base_score": np.log10((counts + 0.5) / smoothed_total)[indices],
                "score": np.log10(
                    self._probabilities(sequence, ngrams)[sequence != BEGIN_ID]
                ),
            }
            starts = sizes_to_bounds(sizes)[:-1]
            sums = {
                name: np.add.reduceat(values, starts)
                for name, values in per_token.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": sizes} | sums)

    def _probabilities(
        self, sequence: np.ndarray, ngrams: list[HashArrays]
    ) -> np.ndarray:
        """Compute each token's conditional probability, interpolating from the lowest order up."""
        unigrams = self.ngrams[0]
        probs = np.full(len(sequence), 1 / (sum(self.vocabulary.spectrum) + 1))
        contexts = np.array(
            [[unigrams.total, *unigrams.spectrum[:2], sum(unigrams.spectrum[2:])]]
        )
        context_idx = np.zeros(len(sequence), np.int64)
        for order, (table, arrays) in enumerate(zip(self.ngrams, ngrams), start=1):
            discounts = table.discounts()
            totals = np.maximum(contexts[:, 0], 1)
            backoff_weights = np.where(
                contexts[:, 0], contexts[:, 1:] @ discounts[1:] / totals, 1
            )
            rows, row_idx = arrays.look_up(hash_rows(ngram_columns(sequence, order)))
            discounted = rows[:, 0] - discounts[np.minimum(rows[:, 0], 3)]
            probs = (
                discounted[row_idx] / totals[context_idx]
                + backoff_weights[context_idx] * probs
            )
            contexts = rows[:, 1:]
            context_idx = np.roll(row_idx, 1)
        return probs


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and token counts per text."""
    words = split_lowercase_words(texts)
    indices = np.insert(
        words.indices, sizes_to_bounds(words.sizes)[1:], len(words.distinct)
    )
    return np.append(words.distinct_hashes(), _EOS_HASH), indices, words.sizes + 1


def pad_sequences(ids: np.ndarray, sizes: np.ndarray, order: int) -> np.ndarray:
    """Left-pad each text in the concatenated `ids` with `order - 1` BOS tokens."""
    return np.insert(ids, np.repeat(sizes_to_bounds(sizes)[:-1], order - 1), BEGIN_ID)


def ngram_columns(sequence: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Return the n-grams ending at each position of a padded sequence, one column per token."""
    return (np.roll(sequence, lag) for lag in reversed(range(order)))


def _metadata_path(path: str) -> str:
    return f"{path}/model/tables.json"
