"""Streaming job entry points that process the available input and return their output table.

When restarted with the same `store_dir` or `output_dir`, a job processes only new files. With a
persistent `output_dir`, the three event-time jobs leave their trailing windows open until `end`
marks the input as complete. After that, new input raises an error.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, when, year

from starledger.operators.entries import FEED_SOURCE
from starledger.plans.running_totals import (
    MONTHLY_TRENDS,
    PRODUCT_TOTALS,
    read_product_totals,
)
from starledger.schemas import KEY
from starledger.sources.database import Database
from starledger.sources.tables import read_table_stream, read_table, open_store_by_copy
from starledger.streaming import live_tables, loads, pairing, windows
from starledger.streaming.runner import StreamJob

# Micro-batch size for processing a backlog in jobs that do not depend on arrival order.
FILES_PER_BATCH = 20_000


def stream_upsert_reviews(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert reviews from the feed, handling redelivered and out-of-order records."""
    store = open_store_by_copy(spark, tables_dir, "reviews", path=store_dir)
    feed = read_table_stream(spark, tables_dir, "review_feed", FILES_PER_BATCH)
    loads.upsert_feed(StreamJob(store, "upsert_feed"), feed).awaitTermination()
    feed_seq = when(col("source") == FEED_SOURCE, col("insert_seq")).alias("feed_seq")
    return store.current("reviews").select(
        *KEY, "rating", "helpful_vote", "timestamp", feed_seq
    )


def stream_first_seen_reviews(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit only the first delivery of each review that is not already in the store."""
    job = StreamJob(Database(spark, output_dir), loads.FIRST_SEEN)
    feed = read_table_stream(spark, tables_dir, "review_feed")
    loads.append_first_seen(
        job, feed, read_table(spark, tables_dir, "reviews")
    ).awaitTermination()
    return job.database.read(loads.FIRST_SEEN)


def stream_monthly_trends(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly trends incrementally from the review log, including late reviews and edits."""
    job = StreamJob(Database(spark, output_dir), MONTHLY_TRENDS)
    log = _review_log_source(spark, tables_dir)
    live_tables.maintain_monthly_trends(job, log).awaitTermination()
    trends = job.database.read(MONTHLY_TRENDS).filter(col("review_count") > 0)
    return trends.select(
        year("month").alias("year"),
        month("month").alias("month"),
        "review_count",
        "avg_rating",
        "unique_products",
        "unique_users",
    )


def stream_product_stats(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each product's review count, average rating and votes, accounting for edits."""
    job = StreamJob(Database(spark, output_dir), PRODUCT_TOTALS)
    log = _review_log_source(spark, tables_dir)
    live_tables.maintain_product_totals(job, log).awaitTermination()
    return read_product_totals(job.database).drop("rating_sum")


def stream_load_monitor(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the feed's deliveries, redeliveries, invalid and late records, and images per hour."""
    job = StreamJob(Database(spark, output_dir), live_tables.FEED_HEALTH)
    feed = read_table_stream(spark, tables_dir, "review_feed", FILES_PER_BATCH)
    live_tables.monitor_feed(job, feed).awaitTermination()
    return job.database.read(live_tables.FEED_HEALTH)


def stream_low_rating_alerts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    end: bool = False,
) -> DataFrame:
    """Emit an alert when several users give a product a low rating within six hours."""
    job = StreamJob(Database(spark, output_dir), windows.ALERTS)
    _validate_input_bounds(job, end or not output_dir, tables_dir, "review_feed")
    feed = read_table_stream(spark, tables_dir, "review_feed")
    windows.alert_on_low_ratings(job, feed).awaitTermination()
    return job.database.read(windows.ALERTS)


def stream_reviewer_sessions(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    end: bool = False,
) -> DataFrame:
    """Sessionize each user's incoming reviews to identify bursts of activity."""
    job = StreamJob(Database(spark, output_dir), windows.SESSIONS)
    _validate_input_bounds(job, end or not output_dir, tables_dir, "review_feed")
    feed = read_table_stream(spark, tables_dir, "review_feed")
    read_feed = partial(read_table, spark, tables_dir, "review_feed")
    windows.track_sessions(job, feed, read_feed).awaitTermination()
    return job.database.read(windows.SESSIONS)


def stream_pair_images_with_reviews(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    end: bool = False,
) -> DataFrame:
    """Join each image row to the review rows with the same key ingested within an hour of it."""
    job = StreamJob(Database(spark, output_dir), pairing.IMAGE_PAIRS)
    _validate_input_bounds(
        job, end or not output_dir, tables_dir, "review_images", "reviews"
    )
    images = read_table_stream(spark, tables_dir, "review_images")
    reviews = read_table_stream(spark, tables_dir, "reviews")
    pairing.pair_images_with_reviews(job, images, reviews).awaitTermination()
    return job.database.read(pairing.IMAGE_PAIRS)


def _review_log_source(spark: SparkSession, tables_dir: str) -> DataFrame | Database:
    store = Database(spark, tables_dir)
    if store.latest().number:
        return store
    return read_table_stream(spark, tables_dir, "reviews", FILES_PER_BATCH)


def _validate_input_bounds(
    job: StreamJob, is_complete: bool, tables_dir: str, *tables: str
) -> None:
    """Reject input added after the declared end, and declare the end if `is_complete`.

    The tables are append-only, so their row counts are enough to detect new input.
    """
    state = str(
        [read_table(job.database.spark, tables_dir, name).count() for name in tables]
    )
    job.require_open_for(state)
    if is_complete:
        job.declare_end(state)
