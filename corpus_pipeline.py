"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the table directory that also holds the
labels and the benchmark, and processes the full output of the previous stage. Every stage preserves
all input columns, regardless of their names, and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starledger.llm import decontamination, jaccard, mixing, sharding, toxicity
from starledger.llm.jobs import SHARDS, read_corpus_table
from starledger.sources.scratch import materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents predicted to be toxic.

    Null and empty texts are kept unless most labels are toxic. Duplicate rows are kept or dropped
    together.
    """
    model = toxicity.train(docs, read_corpus_table(spark, sf_dir, "labels"))
    return model.drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping each group's lowest id.

    Texts without words never match other documents. Duplicate rows are reduced to one.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow round-robin weights of 1, 2 and 3.

    Each row is sampled at most three times, and texts without words are dropped. A null source is
    treated as a separate source.
    """
    return mixing.resample(docs, mixing.assign_round_robin_weights(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Rows with the same id, including null, share a shard."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialize_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
