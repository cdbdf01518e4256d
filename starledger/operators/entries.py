"""Routing of a batch of records to the store's target tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starledger.functions.times import instant
from starledger.operators.cleaning import (
    filter_valid,
    clean_feed,
    filter_rejected,
    get_rejected_feed_records,
)
from starledger.operators.versions import RESOLVERS
from starledger.schemas import STORE_TABLES

# The `source` value for rows from the record feed. It sorts after every dump path.
FEED_SOURCE = "\U0010ffff feed"


def build_dump_entries(records: DataFrame, load_no: int) -> dict[str, DataFrame]:
    """Split cleaned dump lines into reviews, images and quarantined lines, keyed by table name."""
    lineage = {"source": col("file_path"), "insert_seq": col("line_no")}
    enriched = records.withColumns(lineage | load_metadata_columns(load_no))
    return _select_schema_columns(
        **_build_log_rows(enriched), rejected_lines=filter_rejected(enriched)
    )


def build_feed_entries(feed: DataFrame) -> dict[str, DataFrame]:
    """Split raw feed records into reviews, images and quarantined records, keyed by table name.

    The load number is left null so that a redelivered record never supersedes a newer one.
    """
    load_metadata = load_metadata_columns(None)
    lineage = {"source": lit(FEED_SOURCE), "insert_seq": col("feed_seq")}
    return _select_schema_columns(
        **_build_log_rows(clean_feed(feed).withColumns(lineage | load_metadata)),
        rejected_records=get_rejected_feed_records(feed).withColumns(load_metadata),
    )


def deduplicate_entries(entries: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Deduplicate a batch's entries, keeping the highest-precedence review and image per key."""
    return entries | {
        table: resolve(entries[table]) for table, resolve in RESOLVERS.items()
    }


def load_metadata_columns(load_no: int | None) -> dict[str, Column]:
    """Return a batch's `load_no` and `ingest_ts` as literals, so they match across all tables."""
    now = datetime.now(UTC).replace(microsecond=0)
    return {"load_no": lit(load_no).cast("bigint"), "ingest_ts": instant(now)}


def _build_log_rows(records: DataFrame) -> dict[str, DataFrame]:
    valid = filter_valid(records)
    with_image = valid.filter(col("image").isNotNull())
    return {"reviews": valid, "review_images": with_image.select("*", "image.*")}


def _select_schema_columns(**tables: DataFrame) -> dict[str, DataFrame]:
    return {table: df.select(STORE_TABLES[table].names) for table, df in tables.items()}
