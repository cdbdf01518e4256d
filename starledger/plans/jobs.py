"""Ingestion, merge, compaction and reporting jobs that run on a directory of tables.

Input tables are read-only. Jobs write to the store at `store_dir` or publish to the database at
`output_dir`; both default to a new scratch directory.
"""

import time
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starledger.analytics.charts import user_histograms
from starledger.analytics.reviewers import user_behavior
from starledger.functions.times import instant
from starledger.operators import bloom
from starledger.operators.cleaning import clean_lines
from starledger.operators.entries import build_dump_entries, deduplicate_entries
from starledger.operators.keys import distinct_feed_keys
from starledger.operators.versions import current_images
from starledger.plans import (
    compaction,
    erasure,
    export,
    feed,
    ingest,
    manifest,
    recovery,
    report,
    running_totals,
)
from starledger.quality.history import changes_between
from starledger.schemas import IMAGE_FIELDS, KEY, REVIEW_FIELDS, REVIEW_IMAGES, REVIEWS
from starledger.sources.database import Database
from starledger.sources.dumps import DumpArchive, is_dump
from starledger.sources.scratch import materialize
from starledger.sources.store import ReviewStore
from starledger.sources.tables import (
    read_current_reviews,
    read_reviews_and_log,
    read_table,
    open_store_by_copy,
    open_store_by_reference,
)

# Default lower bound on ingestion time for the incremental jobs.
LAST_REFRESH = datetime(2024, 12, 1, tzinfo=UTC)
# Default query for `adhoc_sql_query`: counts reviews with media by year and rating.
MEDIA_BY_YEAR_AND_RATING = """
SELECT year(date_from_unix_date(int(floor(unix_seconds(timestamp) / 86400)))) AS year,
       rating,
       count(*) AS review_count,
       count(review_images.insert_seq) AS with_image,
       count_if(attachment_type = 'VIDEO') AS with_video
FROM reviews LEFT JOIN review_images USING (asin, user_id, parent_asin)
WHERE timestamp IS NOT NULL
GROUP BY ALL
"""


def detect_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ingestion status of each file in the data folder and whether it needs loading."""
    listing = read_table(spark, tables_dir, "dump_files")
    statuses = manifest.with_status(
        listing, read_table(spark, tables_dir, "ingested_files")
    )
    return statuses.select("file_path", "status", "due", "last_ingested_at")


def manifest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which ingested files can be reloaded and which have changed or been removed."""
    listing = read_table(spark, tables_dir, "dump_files")
    return manifest.audit(listing, read_table(spark, tables_dir, "ingested_files"))


def ingest_new_files(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest dumps that are new by name and checksum, and return reviews with their source file."""
    table_names = ["reviews", "review_images", "ingested_files"]
    store = open_store_by_copy(spark, tables_dir, *table_names, path=store_dir)
    ingest.ingest(_read_dump_archive(spark, tables_dir), store, skip_copies=True)
    return store.current("reviews").select(
        *KEY, "rating", "helpful_vote", "timestamp", col("source").alias("source_file")
    )


def ingest_rejects(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest all dump lines and return the quarantined ones with their rejection reason."""
    records = materialize(
        clean_lines(read_table(spark, tables_dir, "dump_lines").filter(is_dump()))
    )
    with ReviewStore(spark, store_dir).create().change() as change:
        entries = deduplicate_entries(build_dump_entries(records, change.number))
        join_keys = ["file_path", "line_no", "line"]
        existing = change.read("rejected_lines")
        entries["rejected_lines"] = entries["rejected_lines"].join(
            existing, join_keys, "left_anti"
        )
        change.append_all(entries)
    return change.read("rejected_lines").select(
        "file_path", "line_no", "reason", "line"
    )


def ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and log a full load's read, inserted and rejected counts, per file and in total."""
    start_time = time.monotonic()
    archive = _read_dump_archive(spark, tables_dir)
    lines = read_table(spark, tables_dir, "dump_lines").filter(is_dump())
    line_counts = materialize(ingest.count_lines(archive.listing(), clean_lines(lines)))
    stats = ingest.append_total_row(line_counts)
    ingest.log_stats(stats, start_time)
    return stats


def append_feed_batch(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Clean the feed's records and append all valid ones to the review log."""
    store = ReviewStore(spark, store_dir).create()
    appended = feed.append(store, read_table(spark, tables_dir, "review_feed"))
    return appended.select(col("insert_seq").alias("feed_seq"), *KEY, *REVIEW_FIELDS)


def upsert_reviews(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the reviews table, keeping the latest version of each review."""
    store = open_store_by_reference(spark, tables_dir, "reviews", path=store_dir)
    merged = feed.upsert(store, read_table(spark, tables_dir, "review_feed"), "reviews")
    return merged.select(*KEY, *REVIEW_FIELDS, "outcome")


def upsert_review_images(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the first image of each feed record, keeping the last inserted row per key."""
    store = open_store_by_reference(spark, tables_dir, "review_images", path=store_dir)
    merged = feed.upsert(
        store, read_table(spark, tables_dir, "review_feed"), "review_images"
    )
    return merged.select(*KEY, *IMAGE_FIELDS, "outcome")


def insert_new_reviews(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert only the feed reviews whose key is not already in the store."""
    store = open_store_by_copy(spark, tables_dir, "reviews", path=store_dir)
    inserted = feed.insert_new(store, read_table(spark, tables_dir, "review_feed"))
    return inserted.select(*KEY, *REVIEW_FIELDS)


def recover_rejected_records(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Repair and store quarantined feed records with recoverable errors, such as padded votes.

    If the store has not loaded any feed yet, the feed is appended first.
    """
    store = ReviewStore(spark, store_dir).create()
    if not store.locations("rejected_records"):
        feed.append(store, read_table(spark, tables_dir, "review_feed"))
    recovered = recovery.recover(store)
    return recovered.select(col("insert_seq").alias("feed_seq"), *KEY, *REVIEW_FIELDS)


def existing_review_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which feed keys already exist in the review log or the image log."""
    table_names = ["review_feed", "reviews", "review_images"]
    return feed.existing_keys(
        *(read_table(spark, tables_dir, name) for name in table_names)
    )


def approx_known_keys(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the stored keys and probe it to find definitely new feed keys."""
    log = read_table(spark, tables_dir, "reviews")
    bitset = Database(spark, output_dir).publish(
        "key_filter", bloom.build_filter(log, log.count())
    )
    feed_keys = distinct_feed_keys(read_table(spark, tables_dir, "review_feed"))
    return bloom.probe_filter(feed_keys, bitset, "maybe_stored")


def compact_reviews(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compact the review log to one row per key and rewrite it sorted by key."""
    store = open_store_by_reference(spark, tables_dir, "reviews", path=store_dir)
    return compaction.compact(store, "reviews").select(REVIEWS.names)


def compact_review_images(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compact the image log to one row per key and rewrite it sorted by key."""
    store = open_store_by_reference(spark, tables_dir, "review_images", path=store_dir)
    return compaction.compact(store, "review_images").select(REVIEW_IMAGES.names)


def erase_reviewers(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    day: datetime = datetime(2025, 1, 15, tzinfo=UTC),
) -> DataFrame:
    """Write both logs, excluding all rows of users with a feed record received on `day`."""
    received_at = col("received_at")
    day_end = day + timedelta(days=1)
    erasure_requests = read_table(spark, tables_dir, "review_feed").filter(
        (received_at >= instant(day)) & (received_at < instant(day_end))
    )
    logs = ["reviews", "review_images"]
    store = erasure.erase(
        open_store_by_reference(spark, tables_dir, *logs), erasure_requests, store_dir
    )
    reviews, images = (
        store.read(log).select(
            lit(log).alias("table_name"), "insert_seq", *KEY, "ingest_ts"
        )
        for log in logs
    )
    return reviews.union(images)


def generate_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the standard report and its chart data, and return the summary metrics."""
    store = open_store_by_reference(spark, tables_dir, "reviews")
    return report.summary(report.write_store_report(store, output_dir))


def report_chart_series(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data series for the report's bar, line and scatter charts."""
    return report.write_chart(
        read_current_reviews(spark, tables_dir), "chart_series", output_dir
    )


def report_user_histograms(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report's three histograms for the most active users."""
    reviews, log = read_reviews_and_log(spark, tables_dir)
    histograms = user_histograms(user_behavior(reviews, log=log))
    return Database(spark, output_dir).publish("user_histograms", histograms)


def refresh_monthly_trends(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    since: datetime = LAST_REFRESH,
) -> DataFrame:
    """Incrementally update the monthly trends with rows ingested at or after `since`.

    If the trends table does not exist, it is first backfilled from the earlier rows. Returns the
    updated trends along with each month's previous review count.
    """
    log = read_table(spark, tables_dir, "reviews")
    output_db = Database(spark, output_dir)
    is_new = col("ingest_ts") >= instant(since)
    if running_totals.MONTHLY_TRENDS not in output_db.latest().schemas:
        with output_db.change() as change:
            running_totals.update_monthly_trends(change, log.filter(~is_new))
    with output_db.change() as change:
        before = change.read(running_totals.MONTHLY_TRENDS)
        after = running_totals.update_monthly_trends(change, log.filter(is_new))
    previous_counts = before.select(
        "month", col("review_count").alias("previous_count")
    )
    joined = after.join(previous_counts, "month", "left").fillna({"previous_count": 0})
    return joined.filter(col("previous_count") + col("review_count") > 0).select(
        "month",
        "previous_count",
        "review_count",
        "avg_rating",
        "unique_products",
        "unique_users",
    )


def export_reviews_with_images(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized, deduplicated table of reviews and images, partitioned by year."""
    images = current_images(read_table(spark, tables_dir, "review_images"))
    reviews = read_current_reviews(spark, tables_dir)
    return export.export_with_images(reviews, images, Database(spark, output_dir))


def export_review_changes(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    since: datetime = LAST_REFRESH,
    until: datetime | None = None,
) -> DataFrame:
    """Publish the reviews inserted or updated in [`since`, `until`), for syncing a replica."""
    changes = changes_between(read_table(spark, tables_dir, "reviews"), since, until)
    return Database(spark, output_dir).publish("review_changes", changes)


def adhoc_sql_query(
    spark: SparkSession, tables_dir: str, query: str = MEDIA_BY_YEAR_AND_RATING
) -> DataFrame:
    """Run a SQL query against the current rows of `reviews` and `review_images`."""
    images = current_images(read_table(spark, tables_dir, "review_images"))
    return export.run_sql(query, read_current_reviews(spark, tables_dir), images)


def _read_dump_archive(spark: SparkSession, tables_dir: str) -> DumpArchive:
    files = read_table(spark, tables_dir, "dump_files")
    return DumpArchive(files, read_table(spark, tables_dir, "dump_lines"))
