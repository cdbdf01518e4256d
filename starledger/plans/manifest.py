"""Compare a folder listing with the manifest of ingested files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from starledger.operators.skew import lookup_join
from starledger.sources.dumps import is_dump

_FILE_KEY = ["file_name", "checksum"]


def filter_new_or_modified(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return files with no manifest entry matching their path, size and arrival time."""
    return listing.join(
        manifest, ["file_path", "size_bytes", "arrived_at"], "left_anti"
    )


def audit(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the load count, version count and current state of each file name in the manifest.

    `state` is 'gone' if the name is no longer listed, 'present' if a listed version was ingested,
    'unverifiable' if no load recorded a checksum, and 'changed' otherwise.
    """
    listed_versions = listing.groupBy(_FILE_KEY).agg(lit(True).alias("listed"))
    loaded_versions = manifest.groupBy(_FILE_KEY).agg(
        count("*").alias("loads"), F.max("ingested_at").alias("last_ingested_at")
    )
    is_listed = col("listed").isNotNull()
    is_loaded = col("loads").isNotNull()
    checksum_count = count_if(is_loaded & col("checksum").isNotNull())
    state = (
        when(~bool_or(is_listed), "gone")
        .when(bool_or(is_listed & is_loaded), "present")
        .when(checksum_count == 0, "unverifiable")
        .otherwise("changed")
    )
    file_summary = (
        loaded_versions.join(listed_versions, _FILE_KEY, "full")
        .groupBy("file_name")
        .agg(
            F.sum("loads").alias("loads"),
            checksum_count.alias("checksums"),
            F.max("last_ingested_at").alias("last_ingested_at"),
            state.alias("state"),
        )
    )
    return file_summary.filter(is_loaded)


def with_status(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add `status`, `due` and `last_ingested_at`, classifying files by name and checksum.

    The first matching status applies: 'ignored' (not a dump), 'done' (same name and checksum
    already ingested), 'repeat' (duplicate of a listed file whose path sorts earlier), 'changed'
    (known name, different checksum), 'renamed' (known checksum, different name) or 'new'. The last
    three are due for ingestion.
    """
    first_copies = (
        listing.filter(is_dump())
        .groupBy(_FILE_KEY)
        .agg(F.min("file_path").alias("first_copy"))
    )
    files = lookup_join(listing, first_copies, _FILE_KEY, "left")
    lookups = {
        "both_seen": _FILE_KEY,
        "name_seen": ["file_name"],
        "checksum_seen": ["checksum"],
    }
    for col_name, join_keys in lookups.items():
        last_load = manifest.groupBy(join_keys).agg(
            F.max("ingested_at").alias(col_name)
        )
        files = lookup_join(files, last_load, join_keys, "left")
    status = (
        when(~is_dump(), "ignored")
        .when(col("both_seen").isNotNull(), "done")
        .when(col("first_copy") < col("file_path"), "repeat")
        .when(col("name_seen").isNotNull(), "changed")
        .when(col("checksum_seen").isNotNull(), "renamed")
        .otherwise("new")
    )
    return files.select(
        *listing.columns,
        status.alias("status"),
        status.isin("changed", "renamed", "new").alias("due"),
        col("name_seen").alias("last_ingested_at"),
    )
