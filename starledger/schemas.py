"""Column groups and explicit schemas for all tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Composite key of a review: product variant, reviewer and product family.
KEY = ["asin", "user_id", "parent_asin"]
REVIEW_FIELDS = [
    "title",
    "text",
    "rating",
    "helpful_vote",
    "verified_purchase",
    "timestamp",
]
IMAGE_URLS = ["small_image_url", "medium_image_url", "large_image_url"]
IMAGE_FIELDS = [*IMAGE_URLS, "attachment_type"]

# Logical insertion order of stored rows, independent of when or how often they were loaded:
# imported rows (no source), dump lines by path, then feed records. `load_no` distinguishes versions
# of the same dump file; `insert_seq` is the position in the imported log, the file or the feed.
INSERT_ORDER = ["source", "load_no", "insert_seq"]
# Load metrics recorded for each dump file.
LOAD_COUNTS = ["lines_read", "total_inserted", "images_processed", "errors"]


def _struct(*bases: StructType, **columns: DataType) -> StructType:
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


_IDS = _struct(**dict.fromkeys(KEY, StringType()))
_IMAGE = _struct(**dict.fromkeys(IMAGE_FIELDS, StringType()))
_COUNTS = _struct(**dict.fromkeys(LOAD_COUNTS, LongType()))
_INSERT_SEQ = _struct(insert_seq=LongType())
_LINEAGE = _struct(load_no=LongType(), source=StringType())

REVIEWS = _struct(
    _INSERT_SEQ,
    _IDS,
    title=StringType(),
    text=StringType(),
    rating=ShortType(),
    helpful_vote=LongType(),
    verified_purchase=BooleanType(),
    timestamp=TimestampType(),
    ingest_ts=TimestampType(),
)
REVIEW_IMAGES = _struct(_INSERT_SEQ, _IDS, _IMAGE, ingest_ts=TimestampType())
REVIEW_FEED = _struct(
    _struct(feed_seq=LongType(), received_at=TimestampType()),
    _IDS,
    title=StringType(),
    text=StringType(),
    rating=DoubleType(),
    helpful_vote=StringType(),
    verified_purchase=BooleanType(),
    timestamp=LongType(),
    images=ArrayType(_IMAGE),
)
DUMP_LINES = _struct(file_path=StringType(), line_no=LongType(), line=StringType())
DUMP_FILES = _struct(
    file_path=StringType(),
    file_name=StringType(),
    size_bytes=LongType(),
    checksum=StringType(),
    arrived_at=TimestampType(),
)
INGESTED_FILES = _struct(
    file_name=StringType(), checksum=StringType(), ingested_at=TimestampType()
)

INPUT_TABLES = {
    "reviews": REVIEWS,
    "review_images": REVIEW_IMAGES,
    "review_feed": REVIEW_FEED,
    "dump_lines": DUMP_LINES,
    "dump_files": DUMP_FILES,
    "ingested_files": INGESTED_FILES,
}

STORE_TABLES = {
    "reviews": _struct(REVIEWS, _LINEAGE),
    "review_images": _struct(REVIEW_IMAGES, _LINEAGE),
    "rejected_lines": _struct(
        DUMP_LINES, reason=StringType(), ingest_ts=TimestampType()
    ),
    "rejected_records": _struct(
        REVIEW_FEED, reason=StringType(), ingest_ts=TimestampType()
    ),
    "ingested_files": _struct(
        DUMP_FILES, _COUNTS, load_no=LongType(), ingested_at=TimestampType()
    ),
    "unreadable_files": DUMP_FILES,
}


def require_columns(actual: StructType, declared: StructType, table: str) -> None:
    """Raise ValueError unless both schemas have the same columns and types, in any order."""
    found, expected = (
        {field.simpleString() for field in schema} for schema in (actual, declared)
    )
    if found != expected:
        raise ValueError(
            f"rows do not fit {table}: missing {sorted(expected - found)}, "
            f"unexpected {sorted(found - expected)}"
        )
