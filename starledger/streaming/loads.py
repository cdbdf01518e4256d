"""Streaming ingestion of dump files and feed records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starledger.operators.cleaning import filter_valid, clean_feed
from starledger.operators.entries import build_feed_entries, deduplicate_entries
from starledger.operators.keys import filter_new_keys
from starledger.operators.ranking import top_per_group
from starledger.plans import ingest
from starledger.plans.feed import exclude_quarantined
from starledger.plans.manifest import filter_new_or_modified
from starledger.schemas import KEY
from starledger.sources.database import Change
from starledger.sources.dumps import DumpFolder
from starledger.sources.scratch import materialize
from starledger.streaming.runner import StreamJob

logger = logging.getLogger(__name__)

FIRST_SEEN = "first_seen_reviews"


def watch_folder(job: StreamJob, folder: DumpFolder) -> StreamingQuery:
    """Ingest a folder's existing and newly arriving dump files into the job's review store.

    Streaming and batch loads share a manifest, so neither reprocesses the other's files. A file
    that cannot be decompressed is reported, then retried whenever the folder changes. Unlike a
    batch load, the stream only reopens an ingested file if its size or modification time changes.
    """

    def ingest_batch(change: Change, listing: DataFrame) -> None:
        manifest = change.read("ingested_files")
        files = ingest.classify_files(
            folder, filter_new_or_modified(listing, manifest), manifest
        )
        ingest.report_unreadable(change, files)
        for chunk in folder.portions(ingest.due(files)):
            ingest.load_files(change, folder, chunk)

    def log_counts(change: Change) -> None:
        ingest.log_batch(job.name, change)

    return job.start(folder.watch(), ingest_batch, log_counts)


def require_no_unreadable_files(job: StreamJob, folder: DumpFolder) -> None:
    """Raise `UnreadableFilesError` if a file skipped by an earlier load is still unreadable.

    The stream only retries such files when the folder changes, so this check cannot rely on its
    micro-batches.
    """
    manifest, failed = (
        job.database.read(name) for name in ("ingested_files", "unreadable_files")
    )
    if not failed.isEmpty():
        pending = filter_new_or_modified(folder.listing(), manifest).join(
            failed, "file_path", "left_semi"
        )
        ingest.require_readable(ingest.classify_files(folder, pending, manifest))


def upsert_feed(job: StreamJob, feed: DataFrame) -> StreamingQuery:
    """Upsert a stream of feed records into the job's review store.

    Each micro-batch appends its highest-precedence row per key, which is resolved against the
    stored row on read. The cost is independent of store size, and records may be arbitrarily late.
    """

    def upsert_batch(change: Change, batch: DataFrame) -> None:
        entries = deduplicate_entries(build_feed_entries(batch))
        entries["rejected_records"] = exclude_quarantined(
            change, entries["rejected_records"]
        )
        _log_counts(job, change.append_all(entries))

    return job.start(feed, upsert_batch)


def append_first_seen(
    job: StreamJob, feed: DataFrame, stored: DataFrame
) -> StreamingQuery:
    """Append the first valid delivery of each key not in `stored` to `first_seen_reviews`.

    The output table doubles as the deduplication state, so keys never expire.
    """
    valid_records = filter_valid(clean_feed(feed)).select(
        *KEY, "feed_seq", "received_at", "rating", "helpful_vote", "timestamp"
    )

    def append_new_reviews(change: Change, batch: DataFrame) -> None:
        first_deliveries = materialize(
            top_per_group(batch, KEY, ["feed_seq"], 1).drop("rank")
        )
        existing_keys = stored.select(KEY).union(change.read(FIRST_SEEN).select(KEY))
        change.append(FIRST_SEEN, filter_new_keys(existing_keys, first_deliveries))

    job.database.create_table(FIRST_SEEN, valid_records.schema)
    return job.start(valid_records, append_new_reviews)


def _log_counts(job: StreamJob, written: dict[str, DataFrame]) -> None:
    if logger.isEnabledFor(logging.INFO):
        counts = ", ".join(f"{table}={df.count()}" for table, df in written.items())
        logger.info("%s: wrote %s", job.name, counts)
