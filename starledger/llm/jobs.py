"""Job entry points that run the corpus operators on a directory of Parquet tables.

`tables_dir` contains `documents.parquet` (doc_id, text, source) and, as needed, `labels.parquet`
(doc_id, toxic), `benchmark.parquet` (item_id, text) and `pages.parquet` (page_id, url, html). Jobs
that produce files write them to `output_dir`, which defaults to a new scratch directory.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
)

from starledger.llm import (
    decontamination,
    jaccard,
    licenses,
    mixing,
    ngram_counts,
    sharding,
    token_files,
    toxicity,
    warc,
)
from starledger.llm.known_licenses import built_in_digests
from starledger.llm.words import word_count
from starledger.sources.filesystem import literal_path
from starledger.sources.scratch import scratch_path

# Tokenizer file and end-of-document token id. This tokenizer discards whitespace.
TOKENIZER, END_ID = "word_bpe_49k.json", 1
SHARDS = 24
# Documents are assigned to folds by id. Each model holds out one fold for evaluation.
FOLDS = 5
TOXICITY_FOLD = 0
LANGUAGE_MODEL_FOLD = 1


def read_corpus_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the named Parquet table in `tables_dir`."""
    return spark.read.parquet(literal_path(f"{tables_dir}/{name}.parquet"))


def packed_token_ids(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as Simple-8b token files, read them back and checksum each document.

    The tokenizer is loaded from `tokenizer_dir`, or from $TOKENIZER_DIR by default.
    """
    path = output_dir or scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    documents = read_corpus_table(spark, tables_dir)
    token_files.write_tokens(documents, path, tokenizer_path, END_ID, by_word=True)
    tokens = token_files.read_tokens(spark, path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    documents = read_corpus_table(spark, tables_dir)
    return jaccard.similarity_groups(documents, shingle_words=3, threshold=0.9)


def language_model_scores(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on four of five folds and score all documents to find outliers."""
    documents = read_corpus_table(spark, tables_dir)
    is_held_out = _in_fold(LANGUAGE_MODEL_FOLD)
    path = output_dir or scratch_path(spark, "language-model")
    model = ngram_counts.train(documents.filter(~is_held_out), path, order=3)
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words sampled per document in a corpus-sized mix with source weights 1, 2, 3."""
    documents = read_corpus_table(spark, tables_dir)
    doc_sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    return mixing.mix_sources(
        doc_sizes, mixing.assign_round_robin_weights(documents)
    ).usage()


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the known licenses that match each document's full text, paragraphs or lines."""
    documents = read_corpus_table(spark, tables_dir)
    return licenses.scan_licenses(documents, built_in_digests(spark)).select(
        "doc_id",
        size("licenses").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "scope",
        "digest",
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items it matches."""
    benchmark = read_corpus_table(spark, tables_dir, "benchmark")
    return decontamination.detect_contamination(
        read_corpus_table(spark, tables_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to an indexed WARC archive, then fetch and summarize its records by URL."""
    pages = read_corpus_table(spark, tables_dir, "pages")
    path = output_dir or scratch_path(spark, "archive")
    warc.write_archive(pages, path)
    return warc.fetch_records(pages.select(warc.page_url()), path).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a toxicity classifier on labels from four of five folds and score all documents."""
    documents = read_corpus_table(spark, tables_dir)
    is_held_out = _in_fold(TOXICITY_FOLD)
    labels = read_corpus_table(spark, tables_dir, "labels")
    scores = toxicity.train(documents, labels.filter(~is_held_out)).score(documents)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def shard_assignment(
    spark: SparkSession, tables_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard, slot and stored size, and its shard after adding one shard."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_corpus_table(spark, tables_dir).select(
        "doc_id",
        # A stored record consists of the text plus an 8-byte id.
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(records, num_shards)
    return assigned.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", num_shards + 1)
    )


def _in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)
