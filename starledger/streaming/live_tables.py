"""Streaming queries that maintain summary tables from out-of-order and arbitrarily late rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from starledger.functions.measures import sums
from starledger.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND, utc_hour
from starledger.operators.cleaning import clean_feed
from starledger.operators.keys import prefilter_by_batch_keys
from starledger.operators.versions import version_order
from starledger.plans import running_totals
from starledger.schemas import KEY
from starledger.sources.database import Change, Database
from starledger.sources.listing import watch_files
from starledger.streaming.runner import StreamJob

FEED_HEALTH = "feed_health"
LATE_AFTER_SECONDS = SECONDS_PER_DAY

_COUNTERS = [
    "deliveries",
    "redeliveries",
    "invalid_records",
    "valid_records",
    "late_records",
    "with_images",
]


def maintain_monthly_trends(
    job: StreamJob, log: DataFrame | Database
) -> StreamingQuery:
    """Incrementally update `monthly_trends` from a review log stream or a store."""
    job.database.create_table(
        running_totals.MONTHLY_TRENDS, running_totals.MONTHLY_TRENDS_SCHEMA
    )
    return _consume_log(job, log, running_totals.update_monthly_trends)


def maintain_product_totals(
    job: StreamJob, log: DataFrame | Database
) -> StreamingQuery:
    """Incrementally update `product_totals` from a review log stream or a store."""
    job.database.create_table(
        running_totals.PRODUCT_TOTALS, running_totals.PRODUCT_TOTALS_SCHEMA
    )
    return _consume_log(job, log, running_totals.update_product_totals)


def monitor_feed(job: StreamJob, feed: DataFrame) -> StreamingQuery:
    """Maintain hourly counters for a stream of feed records in `feed_health`.

    All counters except `deliveries` and `redeliveries` count a redelivered record only once.
    """
    is_valid = col("reason").isNull()
    delay_micros = unix_micros("received_at") - unix_micros("timestamp")
    deliveries = clean_feed(feed).select(
        "feed_seq",
        utc_hour("received_at").alias("hour_start"),
        is_valid.alias("valid"),
        (is_valid & (delay_micros > LATE_AFTER_SECONDS * MICROS_PER_SECOND)).alias(
            "late"
        ),
        (is_valid & col("image").isNotNull()).alias("has_image"),
    )
    counters_ddl = ", ".join(f"{name} bigint" for name in _COUNTERS)
    job.database.create_table(FEED_HEALTH, f"hour_start timestamp, {counters_ddl}")
    return job.start(deliveries, _count_deliveries)


def _consume_log(
    job: StreamJob,
    log: DataFrame | Database,
    update: Callable[[Change, DataFrame], object],
) -> StreamingQuery:
    """Pass new log rows to `update`. For a store, tail its commits rather than its data files."""
    if isinstance(log, DataFrame):
        return job.start(
            log.select(*KEY, *version_order(log), "rating", "helpful_vote"), update
        )

    def process_new_commits(change: Change, _commits: DataFrame) -> None:
        bookmark_key = f"{job.name}.store_version"
        latest = log.latest()
        update(
            change,
            log.read_added("reviews", change.bookmarks.get(bookmark_key, 0), latest),
        )
        change.bookmarks[bookmark_key] = latest.number

    return job.start(
        watch_files(log.spark, f"{log.path}/_versions", ".json"), process_new_commits
    )


def _count_deliveries(change: Change, deliveries: DataFrame) -> None:
    prior_state, records = running_totals.append_state(
        change,
        "feed_health_records",
        deliveries.groupBy(deliveries.columns).agg(count("*").alias("deliveries")),
        lambda df: df.dropDuplicates(["feed_seq"]),
    )
    seen = (
        prefilter_by_batch_keys(prior_state, records, ["feed_seq"])
        .groupBy("feed_seq")
        .count()
    )
    is_new = col("count").isNull()

    def increment_if_new(condition: Column) -> Column:
        return when(is_new & condition, 1).otherwise(0)

    deltas = records.join(seen, "feed_seq", "left").select(
        "hour_start",
        "deliveries",
        (col("deliveries") - is_new.cast("int")).alias("redeliveries"),
        increment_if_new(~col("valid")).alias("invalid_records"),
        increment_if_new(col("valid")).alias("valid_records"),
        increment_if_new(col("late")).alias("late_records"),
        increment_if_new(col("has_image")).alias("with_images"),
    )
    by_hour = running_totals.union_with_stored(change, FEED_HEALTH, deltas).groupBy(
        "hour_start"
    )
    change.replace(FEED_HEALTH, by_hour.agg(*sums(*_COUNTERS)))
