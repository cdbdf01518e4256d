"""Helpers for joining operator results back to the source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from starledger.operators.skew import broadcast_if_small


def document_key() -> Column:
    """Build a join key from `doc_id` and a hash of `text` to disambiguate null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def to_keyed_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Return (key, row), nesting all columns in the `row` struct to avoid name collisions."""
    return documents.select(key.alias("key"), struct("*").alias("row"))


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose `document_key` appears in `rejected`, preserving all columns.

    `rejected` must be materialized and have a `key` column.
    """
    keyed_rows = to_keyed_rows(documents, document_key())
    return keyed_rows.join(broadcast_if_small(rejected), "key", "left_anti").select(
        "row.*"
    )
