"""Load review dumps into the store.

Files are loaded in batches. Each batch commits its reviews, images, quarantined lines and manifest
entries atomically, so an interrupted run can be resumed without data loss or duplicates.
"""

import logging
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from starledger.functions.measures import or_zero
from starledger.operators.cleaning import clean_lines
from starledger.operators.entries import (
    build_dump_entries,
    load_metadata_columns,
    deduplicate_entries,
)
from starledger.operators.ranking import top_per_group
from starledger.operators.skew import lookup_join
from starledger.schemas import DUMP_FILES, LOAD_COUNTS
from starledger.sources.database import Change, ConflictError, Database, Version
from starledger.sources.dumps import DUMP_SUFFIX, DumpFolder, DumpSource
from starledger.sources.scratch import materialize, scratch_scope
from starledger.sources.store import ReviewStore

logger = logging.getLogger(__name__)

# The `file_path` value of the total row in a run's statistics.
TOTAL_LABEL = "(total)"

_BATCH_COUNT_BOOKMARK = "ingest.portions"


class UnreadableFilesError(OSError):
    """Raised when a load stored all readable files but had to skip unreadable ones."""


def ingest_folder(
    spark: SparkSession,
    data_folder: str,
    store_dir: str | None = None,
    skip_copies: bool = False,
) -> ReviewStore:
    """Load the dumps under `data_folder` into the store at `store_dir`, creating it if absent."""
    source = DumpFolder(spark, data_folder)
    store = ReviewStore(spark, store_dir).create()
    ingest(source, store, skip_copies)
    return store


def ingest(
    source: DumpSource, store: ReviewStore, skip_copies: bool = False
) -> DataFrame:
    """Load pending dumps and return every dump's `action` and counts; see `classify_files`.

    Files that cannot be decompressed are reported and retried on the next run. If two runs
    overlap, the slower one fails with a `ConflictError`.
    """
    start_time = time.monotonic()
    base_version = store.latest()
    logger.info("ingest into %s started", store.path)
    files = classify_files(
        source,
        source.listing(),
        store.read("ingested_files", base_version),
        skip_copies,
    )
    batches = source.portions(due(files))
    if not batches and files.isEmpty():
        logger.warning("there are no %s files to load", DUMP_SUFFIX)
    with store.change() as change:
        report_unreadable(change, files)
    for index, batch in enumerate(batches):
        with scratch_scope(store.spark), store.change() as change:
            if (
                _get_loaded_batch_count(change.base)
                != _get_loaded_batch_count(base_version) + index
            ):
                raise ConflictError(f"another run is loading files into {store.path}")
            load_files(change, source, batch)
        log_batch(f"portion {index + 1} of {len(batches)}", change)

    loaded = store.read("ingested_files").filter(col("load_no") > base_version.number)
    log_stats(append_total_row(loaded), start_time)
    counts = loaded.select("file_path", *LOAD_COUNTS)
    return files.join(counts, "file_path", "left").fillna(0, LOAD_COUNTS)


def open_run_log(store: ReviewStore) -> Database:
    """Open the database where `record_run` writes `files`, separate from the store's tables."""
    return Database(store.spark, f"{store.path}/_runs")


def record_run(store: ReviewStore, files: DataFrame) -> None:
    """Save an `ingest` result under the next `run` number, then raise if any file is unreadable."""
    with open_run_log(store).change() as change:
        recorded = change.append("files", files.withColumn("run", lit(change.number)))
    require_readable(recorded)


def require_readable(classified_files: DataFrame) -> None:
    """Raise `UnreadableFilesError` if any of the judged files cannot be unpacked."""
    if count := classified_files.filter(col("action") == "unreadable").count():
        raise UnreadableFilesError(
            f"{count} files could not be unpacked and were left out"
        )


def classify_files(
    source: DumpSource,
    listing: DataFrame,
    manifest: DataFrame,
    skip_copies: bool = False,
) -> DataFrame:
    """Return the listed dumps with their `checksum` and `action`, ignoring file times and sizes.

    A file is 'skipped' if its path and checksum match a `manifest` entry. With `skip_copies`, it
    is skipped if its name and checksum match an entry or a listed file whose path sorts earlier.
    Other files are 'unreadable', or are pending as 'changed' (name in the manifest) or 'new'.
    """
    known_names = manifest.select("file_name", lit(True).alias("known")).distinct()
    flagged_files = lookup_join(listing, known_names, ["file_name"], "left")
    # Files with new names are validated during the checksum read; others only if pending.
    files = source.examined(flagged_files, unpack=col("known").isNull())
    file_key = ["file_name" if skip_copies else "file_path", "checksum"]
    pending = lookup_join(
        files, manifest.select(file_key).distinct(), file_key, "left_anti"
    )
    if skip_copies:
        pending = top_per_group(pending, file_key, ["file_path"], 1)
    pending = pending.select(files.columns)
    is_checked = col("readable").isNotNull()
    checked = pending.filter(is_checked).union(
        source.examined(pending.filter(~is_checked), unpack=True)
    )
    action = (
        when(col("readable").isNull(), "skipped")
        .when(~col("readable"), "unreadable")
        .when(col("known"), "changed")
        .otherwise("new")
    )
    check_results = checked.select("file_path", "readable")
    classified_files = files.drop("readable").join(check_results, "file_path", "left")
    return materialize(
        classified_files.select(*DUMP_FILES.names, action.alias("action"))
    )


def due(classified_files: DataFrame) -> DataFrame:
    """Return the files to load: those classified as 'new' or 'changed'."""
    return classified_files.filter(col("action").isin("new", "changed")).drop("action")


def report_unreadable(change: Change, classified_files: DataFrame) -> None:
    """Log each file that cannot be unpacked, and list its content once in `unreadable_files`."""
    unreadable = classified_files.filter(col("action") == "unreadable").drop("action")
    count = 0
    for count, file in enumerate(_iterate_rows(unreadable), start=1):
        logger.error("%s cannot be unpacked and is left out", file.file_path)
    if count:
        existing = change.read("unreadable_files")
        new_files = unreadable.join(existing, ["file_path", "checksum"], "left_anti")
        change.append("unreadable_files", new_files)


def load_files(change: Change, source: DumpSource, files: DataFrame) -> None:
    """Write the rows of the listed files and add the files to the manifest with their counts.

    Concurrent changes could load the same file, so a bookmark makes the later commit fail.
    """
    records = materialize(clean_lines(source.lines(files)))
    manifest_rows = count_lines(files, records).withColumns(
        load_metadata_columns(change.number)
    )
    entries = deduplicate_entries(build_dump_entries(records, change.number))
    entries["ingested_files"] = manifest_rows.withColumnRenamed(
        "ingest_ts", "ingested_at"
    )
    change.append_all(entries)
    change.bookmarks[_BATCH_COUNT_BOOKMARK] = _get_loaded_batch_count(change.base) + 1


def log_batch(name: str, change: Change) -> None:
    """Log the total counts for the files loaded by a committed change."""
    if logger.isEnabledFor(logging.INFO):
        manifest_rows = change.read("ingested_files").filter(
            col("load_no") == change.number
        )
        totals = manifest_rows.agg(
            *(or_zero(F.sum(metric)) for metric in LOAD_COUNTS)
        ).first()
        counts = ", ".join(
            f"{metric}={total}" for metric, total in zip(LOAD_COUNTS, totals)
        )
        logger.info("%s is stored: %s", name, counts)


def count_lines(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add `LOAD_COUNTS` to each file, computed from its cleaned lines before deduplication."""
    is_valid = col("reason").isNull()
    counts = records.groupBy("file_path").agg(
        F.count("*").alias("lines_read"),
        count_if(is_valid).alias("total_inserted"),
        count_if(is_valid & col("image").isNotNull()).alias("images_processed"),
        count_if(~is_valid).alias("errors"),
    )
    return files.join(counts, "file_path", "left").fillna(0, LOAD_COUNTS)


def append_total_row(file_stats: DataFrame) -> DataFrame:
    """Return the per-file counts followed by a total row."""
    files_processed = lit(1).cast("bigint").alias("files_processed")
    per_file = file_stats.select("file_path", files_processed, *LOAD_COUNTS)
    totals = (or_zero(F.sum(name)) for name in per_file.columns[1:])
    return per_file.union(per_file.agg(lit(TOTAL_LABEL), *totals))


def log_stats(stats: DataFrame, start_time: float) -> None:
    """Log the rows from `append_total_row` and the time since the monotonic `start_time`."""
    for row in _iterate_rows(stats):
        counts = ", ".join(f"{name}={row[name]}" for name in stats.columns[1:])
        logger.log(
            logging.WARNING if row.errors else logging.INFO,
            "%s: %s",
            row.file_path,
            counts,
        )
    logger.info("finished in %.1f s", time.monotonic() - start_time)


def _iterate_rows(files: DataFrame) -> Iterator[Row]:
    """Iterate over rows for logging. Each partition triggers a job, so coalesce small ones."""
    return files.hint("rebalance").toLocalIterator()


def _get_loaded_batch_count(version: Version) -> int:
    return version.bookmarks.get(_BATCH_COUNT_BOOKMARK, 0)
