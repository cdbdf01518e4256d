"""Version history, point-in-time snapshots and change data capture from the review log."""

from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    unix_seconds,
    when,
)

from starledger.functions.digests import digest
from starledger.functions.times import SECONDS_PER_DAY, instant, period_number
from starledger.operators.keys import broadcast_keys
from starledger.operators.skew import ROWS_PER_TASK, apply_by_group_size
from starledger.operators.versions import (
    current_reviews,
    filter_dated,
    insert_order,
    latest_per_key,
    version_order,
)
from starledger.schemas import KEY, REVIEW_FIELDS


def edit_history(log: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return each timestamped review version with its validity interval and what changed.

    Each distinct timestamp of a key is one version, with values from the last inserted row. Title
    and text are compared by digest to avoid shuffling them.
    """
    content = struct("rating", digest("title", "text").alias("wording")).alias(
        "content"
    )
    rows = filter_dated(log).select(*KEY, *version_order(log), content)
    versions = apply_by_group_size(
        rows, KEY, _link_versions_per_key, _link_versions_per_day, rows_per_task
    )
    return versions.select(
        *KEY,
        col("version").cast("int"),
        col("timestamp").alias("valid_from"),
        "valid_to",
        "content.rating",
        col("previous.rating").alias("previous_rating"),
        (col("content.wording") != col("previous.wording")).alias("text_changed"),
    )


def as_of(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the reviews current just before `cutoff`, flagging any that a later load replaced."""
    row = struct(*version_order(log), "rating", "helpful_vote")
    latest_versions = log.groupBy(KEY).agg(
        F.max(when(col("ingest_ts") < instant(cutoff), row)).alias("then"),
        F.max(row).alias("now"),
    )
    return latest_versions.filter(col("then").isNotNull()).select(
        *KEY,
        "then.insert_seq",
        "then.rating",
        "then.helpful_vote",
        "then.timestamp",
        (col("now") > col("then")).alias("replaced_since"),
    )


def changes_between(
    log: DataFrame, since: datetime, until: datetime | None = None
) -> DataFrame:
    """Return the reviews 'inserted' or 'updated' by loads in [`since`, `until`).

    Applying these changes to the earlier snapshot yields the later one. Replays and late-arriving
    stale versions are no-ops and are excluded. Earlier texts are shuffled as digests and, for small
    batches, only for the affected keys.
    """
    ingest_ts = col("ingest_ts")
    if until:
        log = log.filter(ingest_ts < instant(until))
    non_text_fields = [name for name in REVIEW_FIELDS if name not in ("title", "text")]
    content = struct(digest("title", "text").alias("wording"), *non_text_fields)
    rows = log.withColumns({"place": struct(*version_order(log)), "content": content})
    baseline = rows.filter(ingest_ts < instant(since))
    incoming = rows.filter(ingest_ts >= instant(since))
    affected_keys = broadcast_keys(incoming)
    if affected_keys is not None:
        baseline = baseline.join(affected_keys, KEY, "left_semi")

    existing = current_reviews(baseline).select(
        *KEY, struct("place", "content").alias("before")
    )
    before = col("before")
    is_updated = (col("place") > before["place"]) & (
        col("content") != before["content"]
    )
    change_type = (
        when(before.isNull(), "inserted").when(is_updated, "updated").alias("change")
    )
    joined = current_reviews(incoming).join(existing, KEY, "left")
    return joined.select(*KEY, *REVIEW_FIELDS, change_type).filter(
        col("change").isNotNull()
    )


def rating_transitions(log: DataFrame) -> DataFrame:
    """Count edited reviews by first and current rating, with the average days between the two.

    A review counts as edited if it has more than one distinct non-null timestamp.
    """
    epoch_seconds = unix_seconds("timestamp")
    tiebreakers = insert_order(log)
    by_review = filter_dated(log).groupBy(KEY)
    transitions = by_review.agg(
        max_by("rating", struct(-epoch_seconds, *tiebreakers)).alias("first_rating"),
        max_by("rating", struct(epoch_seconds, *tiebreakers)).alias("current_rating"),
        ((F.max(epoch_seconds) - F.min(epoch_seconds)) / SECONDS_PER_DAY).alias("days"),
    )
    edited = transitions.filter(col("days") > 0).groupBy(
        "first_rating", "current_rating"
    )
    return edited.agg(count("*").alias("review_count"), avg("days").alias("avg_days"))


def _link_versions_per_key(rows: DataFrame) -> DataFrame:
    # Partitioning by the key up front lets both windows share one shuffle.
    versions = latest_per_key(
        rows.repartition(*KEY), [*KEY, "timestamp"], insert_order(rows)
    )
    return _link_versions(versions, Window.partitionBy(KEY))


def _link_versions_per_day(rows: DataFrame) -> DataFrame:
    """Link versions within each (key, day) partition, then across day boundaries."""
    versions = latest_per_key(rows, [*KEY, "timestamp"], insert_order(rows))
    by_day = versions.withColumn("day", period_number("timestamp", SECONDS_PER_DAY))
    linked = _link_versions(by_day, Window.partitionBy(*KEY, "day"))
    daily_summary = linked.groupBy(*KEY, "day").agg(
        count("*").alias("size"),
        F.min("timestamp").alias("opening"),
        max_by("content", "timestamp").alias("closing"),
    )
    window = Window.partitionBy(KEY).orderBy("day")
    boundaries = daily_summary.select(
        *KEY,
        "day",
        (F.sum("size").over(window) - col("size")).alias("versions_before"),
        lag("closing").over(window).alias("day_before"),
        lead("opening").over(window).alias("day_after"),
    )
    merged = linked.join(boundaries, [*KEY, "day"]).withColumns(
        {
            "version": col("version") + col("versions_before"),
            "valid_to": coalesce("valid_to", "day_after"),
            "previous": coalesce("previous", "day_before"),
        }
    )
    return merged.select(linked.columns).drop("day")


def _link_versions(versions: DataFrame, partition_spec: WindowSpec) -> DataFrame:
    window = partition_spec.orderBy("timestamp")
    return versions.withColumns(
        {
            "version": row_number().over(window),
            "valid_to": lead("timestamp").over(window),
            "previous": lag("content").over(window),
        }
    )
