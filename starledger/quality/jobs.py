"""Data quality jobs that run against a directory of input tables."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starledger.quality import dump_audits, history, plausibility, store_audits
from starledger.sources.dumps import is_dump
from starledger.sources.scratch import materialize
from starledger.sources.tables import read_current_reviews, read_table

logger = logging.getLogger(__name__)


def file_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect duplicate dumps by content, regardless of file name or compression."""
    return dump_audits.compute_fingerprints(
        _read_dump_files(spark, tables_dir), _read_dump_lines(spark, tables_dir)
    )


def validate_dump_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check dumps for malformed JSON and log each failing file with its first bad line number."""
    files = _read_dump_files(spark, tables_dir)
    lines = _read_dump_lines(spark, tables_dir)
    results = materialize(dump_audits.syntax_check(files, lines))
    for file in results.filter(~col("passed")).toLocalIterator():
        logger.error(
            "%s has %d malformed lines, the first at line %d",
            file.file_path,
            file.malformed_lines,
            file.first_malformed_line,
        )
    return results


def dump_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the dumps to detect schema drift."""
    return dump_audits.field_profile(_read_dump_lines(spark, tables_dir))


def dump_file_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure review key overlap between dumps and how many keys each dump adds."""
    return dump_audits.key_overlap(_read_dump_lines(spark, tables_dir))


def reconcile_dump_with_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run a load by comparing each dump's records with the stored reviews."""
    review_log = read_table(spark, tables_dir, "reviews")
    return dump_audits.reconcile(_read_dump_lines(spark, tables_dir), review_log)


def dump_timestamp_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each dump's valid records with null, epoch-second or future timestamps."""
    files = _read_dump_files(spark, tables_dir)
    lines = _read_dump_lines(spark, tables_dir)
    return plausibility.audit_timestamps(files, lines)


def dump_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag dumps whose ratings drift from the stored distribution, to inspect before loading."""
    reviews = read_current_reviews(spark, tables_dir)
    return plausibility.rating_drift(_read_dump_lines(spark, tables_dir), reviews)


def id_spelling_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find case and whitespace variants of IDs and map each to its most frequent spelling."""
    return plausibility.find_misspelled_ids(read_table(spark, tables_dir, "reviews"))


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the duplicate keys that remain in the review log or the image log."""
    images = read_table(spark, tables_dir, "review_images")
    return store_audits.duplicate_keys(read_table(spark, tables_dir, "reviews"), images)


def reviews_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute null, empty-string and distinct counts and the range of each review column."""
    return store_audits.column_profile(read_table(spark, tables_dir, "reviews"))


def image_link_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find images that are orphaned, missing a URL or shared between reviews."""
    images = read_table(spark, tables_dir, "review_images")
    return store_audits.image_links(images, read_table(spark, tables_dir, "reviews"))


def daily_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report load volume, rows still current and ingestion lag for each load date."""
    return store_audits.daily_loads(read_table(spark, tables_dir, "reviews"))


def review_edit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every version of each review, with its validity period and what the edit changed."""
    return history.edit_history(read_table(spark, tables_dir, "reviews"))


def rating_edit_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize rating transitions in edited reviews and the time elapsed before the edit."""
    return history.rating_transitions(read_table(spark, tables_dir, "reviews"))


def reviews_as_of(
    spark: SparkSession,
    tables_dir: str,
    cutoff: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the review table as of a past ingestion time, to reproduce an earlier report."""
    return history.as_of(read_table(spark, tables_dir, "reviews"), cutoff)


def _read_dump_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_files").filter(is_dump())


def _read_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines").filter(is_dump())
