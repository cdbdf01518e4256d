"""Event-time window aggregations over the feed: low-rating alerts and reviewer sessions.

Both process only fresh records, meaning those received within a day of their event time. As long
as the feed is read in delivery order, that bound is an exact watermark: no fresh record is ever
dropped as late, and each result is written once, when it is final.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    session_window,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from starledger.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND, period_number
from starledger.operators.cleaning import null_to_empty, parse_review_timestamp
from starledger.operators.skew import lookup_join
from starledger.sources.database import Change
from starledger.streaming.runner import StreamJob

ALERTS = "low_rating_alerts"
SESSIONS = "reviewer_sessions"
FRESH_SECONDS = SECONDS_PER_DAY

_SESSIONS_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp,"
    " records bigint, products bigint"
)


def alert_on_low_ratings(
    job: StreamJob, feed: DataFrame, window_hours: int = 6, min_users: int = 3
) -> StreamingQuery:
    """Append to `low_rating_alerts` when many of a product's reviewers rate it below three stars.

    Windows span `window_hours` and slide hourly. A window triggers an alert if at least
    `min_users` users, and at least half of its reviewers, gave a low rating. Distinct users are
    counted with a two-stage aggregation, first per user, so that no state row grows with a
    product's number of reviewers.
    """
    rated = _apply_watermark(
        job, _filter_fresh_records(feed).filter(col("rating").between(1, 5))
    )
    window = F.window("written_at", f"{window_hours} hours", "1 hour")
    per_user = rated.groupBy(window, "asin", "user_id").agg(
        F.min("rating").alias("lowest")
    )
    per_product = per_user.groupBy("window", "asin").agg(
        count("*").alias("users"), count_if(col("lowest") < 3).alias("low_users")
    )
    users = col("users")
    low_users = col("low_users")
    alerts = per_product.filter(
        (low_users >= min_users) & (2 * low_users >= users)
    ).select("asin", col("window.start").alias("window_start"), users, low_users)
    job.database.create_table(ALERTS, alerts.schema)
    return job.start(alerts, lambda change, batch: change.append(ALERTS, batch))


def track_sessions(
    job: StreamJob,
    feed: DataFrame,
    read_feed: Callable[[], DataFrame],
    gap_seconds: int = 1800,
) -> StreamingQuery:
    """Append user sessions, split on gaps longer than `gap_seconds`, to `reviewer_sessions`.

    Streaming state holds only each open session's start and end time, even for a bot that never
    pauses. Record and product counts are computed when a session closes, from the delivered
    records that `read_feed` returns as a batch DataFrame.
    """
    records = _apply_watermark(
        job, _filter_fresh_records(feed).filter(col("user_id") != "")
    )
    sessions = records.groupBy(
        "user_id", session_window("written_at", f"{gap_seconds} seconds")
    )
    session_bounds = sessions.agg(
        F.min("written_at").alias("session_start"),
        F.max("written_at").alias("session_end"),
    )

    def append_sessions(change: Change, closed_sessions: DataFrame) -> None:
        change.append(
            SESSIONS, _add_session_counts(closed_sessions, read_feed(), gap_seconds)
        )

    job.database.create_table(SESSIONS, _SESSIONS_SCHEMA)
    return job.start(session_bounds.drop("session_window"), append_sessions)


def _add_session_counts(
    sessions: DataFrame, feed: DataFrame, gap_seconds: int
) -> DataFrame:
    earliest_start = sessions.agg(F.min(unix_seconds("session_start"))).first()[0]
    recent = feed.filter(col("received_at") >= timestamp_seconds(lit(earliest_start)))
    # A user's sessions never share a time bin of `gap_seconds`, so the bin works as a join key.
    records = _filter_fresh_records(recent).withColumn(
        "slot", period_number("written_at", gap_seconds)
    )
    bin_bounds = (
        period_number(column, gap_seconds)
        for column in ("session_start", "session_end")
    )
    binned_sessions = sessions.withColumn("slot", explode(sequence(*bin_bounds)))
    per_product = (
        lookup_join(records, binned_sessions, ["user_id", "slot"])
        .groupBy(*sessions.columns, "asin")
        .agg(count_distinct("feed_seq").alias("records"))
    )
    return per_product.groupBy(sessions.columns).agg(
        F.sum("records").alias("records"), count("*").alias("products")
    )


def _filter_fresh_records(feed: DataFrame) -> DataFrame:
    delay_micros = unix_micros("received_at") - unix_micros(parse_review_timestamp())
    return feed.filter(
        delay_micros.between(0, FRESH_SECONDS * MICROS_PER_SECOND)
    ).select(
        "feed_seq",
        null_to_empty("asin"),
        null_to_empty("user_id"),
        "rating",
        parse_review_timestamp().alias("written_at"),
    )


def _apply_watermark(job: StreamJob, records: DataFrame) -> DataFrame:
    # Add one second because Spark treats a row exactly on the watermark as late.
    return job.with_watermark(records, "written_at", FRESH_SECONDS + 1)
