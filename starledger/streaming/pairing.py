"""Streaming interval join of the image and review logs on review key and ingestion time.

A native stream-stream join would put every review row in the state store, although few have an
image, and would send all rows of a frequently replayed key to one task. Instead, each micro-batch
runs a batch join, where Spark can split skewed partitions, and only rows that may still match
are buffered for the next batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from starledger.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND
from starledger.operators.skew import lookup_join
from starledger.schemas import KEY
from starledger.sources.database import Change
from starledger.streaming.runner import StreamJob

IMAGE_PAIRS = "image_review_pairs"
PENDING_ROWS = "image_review_pairs_waiting"

_PAIRS_SCHEMA = (
    "image_seq bigint, review_seq bigint, asin string, user_id string, parent_asin string,"
    " large_image_url string, rating smallint"
)


def pair_images_with_reviews(
    job: StreamJob,
    images: DataFrame,
    reviews: DataFrame,
    within_seconds: int = SECONDS_PER_HOUR,
) -> StreamingQuery:
    """Append same-key pairs ingested at most `within_seconds` apart to `image_review_pairs`.

    Each stream must arrive in `ingest_ts` order, but one may run ahead of the other. An image is
    emitted once the review watermark passes the end of its join window. Unmatched images are
    written with null review columns.
    """
    tolerance = within_seconds * MICROS_PER_SECOND
    ingest_micros = unix_micros("ingest_ts")
    is_image = col("image_seq").isNotNull()

    def prepare_input(log: DataFrame, seq_alias: str, value_column: str) -> DataFrame:
        df = log.select(
            col("insert_seq").alias(seq_alias), *KEY, value_column, "ingest_ts"
        )
        return job.with_end_marker(df, "ingest_ts")

    def join_batch(change: Change, batch: DataFrame) -> None:
        image_watermark, review_watermark = _advance_watermarks(change, job.name, batch)
        buffered = change.read(PENDING_ROWS).unionByName(batch)
        emit_cutoff = review_watermark - tolerance
        ready_images = buffered.filter(is_image & (ingest_micros < emit_cutoff))
        _append_pairs(change, ready_images, buffered.filter(~is_image), tolerance)
        retention_cutoff = when(is_image, emit_cutoff).otherwise(
            min(image_watermark, emit_cutoff) - tolerance
        )
        change.replace(PENDING_ROWS, buffered.filter(ingest_micros >= retention_cutoff))

    combined = prepare_input(images, "image_seq", "large_image_url").unionByName(
        prepare_input(reviews, "review_seq", "rating"), allowMissingColumns=True
    )
    job.database.create_table(IMAGE_PAIRS, _PAIRS_SCHEMA)
    job.database.create_table(PENDING_ROWS, combined.schema)
    return job.start(combined, join_batch)


def _advance_watermarks(change: Change, job_name: str, batch: DataFrame) -> list[int]:
    """Bookmark and return the maximum ingestion time seen on each stream, in microseconds."""
    ts = unix_micros("ingest_ts")
    seq_columns = ["image_seq", "review_seq"]
    latest = batch.agg(
        *(F.max(when(col(seq).isNotNull(), ts)) for seq in seq_columns)
    ).first()
    watermarks = {
        f"{job_name}.{seq}": max(
            change.bookmarks.get(f"{job_name}.{seq}", 0), batch_max or 0
        )
        for seq, batch_max in zip(seq_columns, latest)
    }
    change.bookmarks |= watermarks
    return list(watermarks.values())


def _append_pairs(
    change: Change, images: DataFrame, reviews: DataFrame, tolerance: int
) -> None:
    # With time bins twice as wide as the tolerance, an image's join window spans exactly two bins.
    # Joining on the bin avoids comparing same-key rows that are far apart in time.
    ingest_micros = unix_micros("ingest_ts")
    first_bin = floor((ingest_micros - tolerance) / (2 * tolerance))
    binned_images = images.select(
        "image_seq",
        *KEY,
        "large_image_url",
        ingest_micros.alias("image_loaded"),
        explode(array(first_bin, first_bin + 1)).alias("slot"),
    )
    review_bin = floor(ingest_micros / (2 * tolerance)).alias("slot")
    binned_reviews = reviews.select(
        "review_seq", *KEY, "rating", "ingest_ts", review_bin
    )
    candidates = lookup_join(binned_reviews, binned_images, [*KEY, "slot"])
    matches = candidates.filter(F.abs(ingest_micros - col("image_loaded")) <= tolerance)
    pairs = change.append(
        IMAGE_PAIRS, matches.drop("slot", "ingest_ts", "image_loaded")
    )
    unmatched = images.join(
        pairs.select("image_seq").distinct(), "image_seq", "left_anti"
    )
    change.append(IMAGE_PAIRS, unmatched.drop("ingest_ts"))
