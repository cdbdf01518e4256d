"""Readers for job input tables.

`tables_dir` is a folder with one `<name>.parquet` file or folder per table. Jobs that only read
reviews and review images also accept the path of a review store.
"""

import posixpath
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starledger.functions.times import instant
from starledger.operators.versions import current_reviews
from starledger.schemas import INPUT_TABLES, STORE_TABLES
from starledger.sources.database import MissingTableError
from starledger.sources.filesystem import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    FileSystem,
    literal_path,
)
from starledger.sources.store import ReviewStore


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    store = ReviewStore(spark, tables_dir)
    if store.latest().number:
        return store.read(name)
    return _read_parquet(spark, tables_dir, name, INPUT_TABLES[name])


def read_current_reviews(
    spark: SparkSession, tables_dir: str, derived: dict[str, Column] | None = None
) -> DataFrame:
    """Read the deduplicated review log, the starting point for most analyses.

    The `derived` columns are computed first, so their source columns need not be shuffled.
    """
    reviews, _ = read_reviews_and_log(spark, tables_dir, derived)
    return reviews


def read_reviews_and_log(
    spark: SparkSession, tables_dir: str, derived: dict[str, Column] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the current reviews and the underlying log from the same snapshot."""
    store = ReviewStore(spark, tables_dir)
    version = store.latest()
    if version.number:
        return store.current("reviews", version, derived=derived), store.read(
            "reviews", version
        )
    log = _read_parquet(spark, tables_dir, "reviews", INPUT_TABLES["reviews"])
    return current_reviews(log.withColumns(derived or {})), log


def read_recent_log(spark: SparkSession, tables_dir: str, since: datetime) -> DataFrame:
    """Read the review log rows with a timestamp at or after `since`.

    An older row never supersedes a newer one, so filtering before deduplication yields the same
    current rows. The filter is then pushed down to the scan, and older rows are not shuffled.
    """
    return read_table(spark, tables_dir, "reviews").filter(
        col("timestamp") >= instant(since)
    )


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and newly added Parquet files of an input table.

    By default a micro-batch includes all pending files, so their relative order does not matter.
    """
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(
        **NO_FILE_AGE_LIMIT_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file through a glob pattern.
    folder, basename = posixpath.split(_resolve_table_path(spark, tables_dir, name))
    return reader.parquet(f"{literal_path(folder)}/{{{basename}}}")


def open_store_by_reference(
    spark: SparkSession, tables_dir: str, *tables: str, path: str | None = None
) -> ReviewStore:
    """Open the store at `path`, initializing a new one by referencing the input tables in place."""
    store = ReviewStore(spark, path).create()
    with store.change() as change:
        for table in tables:
            if not change.base.folders[table]:
                change.attach(table, _resolve_table_path(spark, tables_dir, table))
    return store


def open_store_by_copy(
    spark: SparkSession, tables_dir: str, *tables: str, path: str | None = None
) -> ReviewStore:
    """Open the store at `path`, initializing a new one with a copy of the input tables."""
    store = ReviewStore(spark, path).create()
    with store.change() as change:
        tables_to_copy = {
            table: _read_parquet(spark, tables_dir, table, STORE_TABLES[table])
            for table in tables
            if not change.base.folders[table]
        }
        change.append_all(tables_to_copy)
    return store


def _read_parquet(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        literal_path(_resolve_table_path(spark, tables_dir, name))
    )


def _resolve_table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    path = f"{tables_dir}/{name}.parquet"
    if not FileSystem(spark, path).exists(path):
        raise MissingTableError(f"there is no table {name!r}: {path} does not exist")
    return path
