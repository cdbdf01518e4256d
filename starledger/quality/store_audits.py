"""Data quality checks for the stored logs. Inputs are the full logs, before deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    least,
    length,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from starledger.functions.digests import digest
from starledger.functions.measures import or_zero, sums
from starledger.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND, utc_day
from starledger.operators.keys import distinct_keys, flag_keys
from starledger.operators.quantiles import values_at_ranks
from starledger.operators.skew import lookup_join
from starledger.operators.versions import (
    current_images,
    current_reviews,
    insert_order,
    version_order,
)
from starledger.schemas import IMAGE_FIELDS, IMAGE_URLS, KEY, REVIEW_FIELDS
from starledger.sources.scratch import materialize
from starledger.sources.store import ReviewStore

LATE_AFTER_SECONDS = 7 * SECONDS_PER_DAY


def duplicate_keys(reviews: DataFrame, images: DataFrame) -> DataFrame:
    """Find duplicate keys in either log. A single distinct version indicates exact replays."""
    review_duplicates = _find_duplicates("reviews", reviews, REVIEW_FIELDS)
    return review_duplicates.unionByName(
        _find_duplicates("review_images", images, IMAGE_FIELDS)
    )


def column_profile(review_log: DataFrame) -> DataFrame:
    """Profile each column of the current reviews: null, empty and exact distinct counts, and range.

    Ranges use length for strings and epoch seconds for timestamps.
    Titles and texts are hashed before any shuffle.
    """
    text_cols = ["title", "text"]
    reviews = current_reviews(
        review_log.withColumns(
            {f"{name}_length": length(name) for name in text_cols}
            | {name: digest(name) for name in text_cols}
        )
    )
    numeric_cols = ["rating", "helpful_vote", "verified_purchase", "timestamp"]
    profile_exprs = (
        {name: (col(name), length(name)) for name in KEY}
        | {name: (col(name), col(f"{name}_length")) for name in text_cols}
        | {name: (lit(None), col(name)) for name in numeric_cols}
    )
    structs = [
        struct(
            lit(name).alias("column_name"),
            string_value.cast("binary").alias("string"),
            size.cast("bigint").alias("size"),
        )
        for name, (string_value, size) in profile_exprs.items()
    ]
    by_value = reviews.select(inline(array(*structs))).groupBy(
        "column_name", "string", "size"
    )
    size, count = col("size"), col("count")
    profile = (
        by_value.count()
        .groupBy("column_name")
        .agg(
            F.sum(when(size.isNull(), count)).alias("null_count"),
            F.sum(when(col("string").isNotNull() & (size == 0), count)).alias(
                "empty_count"
            ),
            F.count(size).alias("distinct_count"),
            F.min(size).alias("min_value"),
            F.max(size).alias("max_value"),
        )
    )
    column_names = explode(lit(list(profile_exprs))).alias("column_name")
    all_columns = review_log.sparkSession.range(1).select(column_names)
    return all_columns.join(profile, "column_name", "left").fillna(
        0, ["null_count", "empty_count", "distinct_count"]
    )


def image_links(images: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find current images that are orphaned, are missing a URL or share a `large_image_url`."""
    checked = materialize(
        flag_keys(current_images(images), distinct_keys(reviews), "reviewed").select(
            *KEY,
            "large_image_url",
            (~col("reviewed")).alias("no_review"),
            (least(*(or_zero(length(url)) for url in IMAGE_URLS)) == 0).alias(
                "missing_url"
            ),
        )
    )
    counts = (
        checked.filter(col("large_image_url") != "").groupBy("large_image_url").count()
    )
    flagged = lookup_join(
        checked, counts.filter(col("count") > 1), ["large_image_url"], "left"
    )
    return flagged.select(
        *KEY, "no_review", "missing_url", col("count").isNotNull().alias("shared_url")
    ).filter(col("no_review") | col("missing_url") | col("shared_url"))


def daily_loads(review_log: DataFrame) -> DataFrame:
    """Report batches, rows, new keys, rows still current and ingestion lag per load date."""
    lag = unix_micros("ingest_ts") - unix_micros("timestamp")
    with_lag = review_log.withColumns({"load_date": utc_day("ingest_ts"), "lag": lag})
    volume = with_lag.groupBy("load_date").agg(
        count_distinct("ingest_ts").alias("batches"),
        F.count("*").alias("rows_inserted"),
        count_if(col("lag") > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias(
            "late_rows"
        ),
    )
    key_dates = with_lag.groupBy(KEY).agg(
        min_by("load_date", struct(*insert_order(review_log))).alias("new_keys"),
        max_by("load_date", struct(*version_order(review_log))).alias("still_current"),
    )
    metrics = ["new_keys", "still_current"]
    key_counts = (
        key_dates.unpivot([], metrics, "role", "load_date")
        .groupBy("load_date")
        .agg(*(count_if(col("role") == metric).alias(metric) for metric in metrics))
    )
    median_ranks = {"lower": lambda n: ceil(n / 2), "upper": lambda n: floor(n / 2) + 1}
    lags = values_at_ranks(
        with_lag,
        ["load_date"],
        "lag",
        median_ranks,
        bucket_width=SECONDS_PER_DAY * MICROS_PER_SECOND,
    )
    daily_stats = volume.join(key_counts, "load_date", "left").join(
        lags, "load_date", "left"
    )
    return daily_stats.fillna(0, metrics).select(
        "load_date",
        "batches",
        "rows_inserted",
        *metrics,
        "late_rows",
        ((col("lower") + col("upper")) / (2 * MICROS_PER_SECOND)).alias(
            "median_lag_seconds"
        ),
    )


def file_contributions(store: ReviewStore) -> DataFrame:
    """Count the ingestion markers, current rows and quarantined rows of each loaded file."""
    paths_by_metric = {
        "stored_reviews": store.current("reviews").select("source"),
        "stored_images": store.current("review_images").select("source"),
        "quarantined": store.read("rejected_lines").select("file_path"),
    }
    markers = store.read("ingested_files").groupBy("file_path")
    file_stats = markers.agg(F.count("*").alias("times_marked"))
    for metric, paths in paths_by_metric.items():
        counts = (
            paths.toDF("file_path").groupBy("file_path").agg(F.count("*").alias(metric))
        )
        file_stats = file_stats.join(counts, "file_path", "left")
    return file_stats.fillna(0)


def load_outcomes(store: ReviewStore) -> DataFrame:
    """Report whether each attempted file ever `failed` and is `loaded`, with its row counts."""
    markers = store.read("ingested_files").groupBy("file_path")
    loaded = markers.agg(
        lit(True).alias("loaded"), F.sum("total_inserted").alias("inserted")
    )
    failed = store.read("unreadable_files").select(
        "file_path", lit(True).alias("failed")
    )
    file_stats = loaded.join(file_contributions(store), "file_path")
    status = (
        file_stats.join(failed.distinct(), "file_path", "full").fillna(False).fillna(0)
    )
    return status.select(
        "file_path", "failed", "loaded", "inserted", "quarantined", "stored_reviews"
    )


def _find_duplicates(table: str, log: DataFrame, fields: list[str]) -> DataFrame:
    # Hash epoch microseconds, since local timestamp strings are ambiguous when DST ends.
    values = (
        unix_micros(name) if name == "timestamp" else col(name) for name in fields
    )
    content_hash = digest(*(value.cast("string") for value in values))
    versions = log.groupBy(*KEY, content_hash.alias("content")).agg(
        F.count("*").alias("copies"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )
    key_stats = versions.groupBy(KEY).agg(
        *sums("copies"),
        F.count("*").alias("distinct_versions"),
        F.min("first_ingest_ts").alias("first_ingest_ts"),
        F.max("last_ingest_ts").alias("last_ingest_ts"),
    )
    return key_stats.filter(col("copies") > 1).select(
        lit(table).alias("table_name"), "*"
    )
