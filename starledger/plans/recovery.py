"""Reprocess quarantined feed records that can be repaired unambiguously."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, regexp_replace, struct, translate, when

from starledger.operators.cleaning import null_to_empty, get_rejected_feed_records
from starledger.operators.entries import build_feed_entries
from starledger.schemas import REVIEW_FEED
from starledger.sources.scratch import materialize, scratch_scope
from starledger.sources.store import ReviewStore

logger = logging.getLogger(__name__)

# Matches an integer with an optional sign and optional commas as thousands separators.
_FORMATTED_INTEGER_PATTERN = r"\A[+-]?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)\z"


def recover(store: ReviewStore) -> DataFrame:
    """Move distinct records that are valid after `repair_records` from quarantine to the logs.

    Returns the appended review rows, which keep their feed position for conflict resolution.
    Recovery is idempotent because records leave quarantine in the same transaction. Unrecoverable
    records stay there unmodified.
    """
    with scratch_scope(store.spark), store.change() as change:
        quarantined = change.read("rejected_records")
        records = quarantined.select(REVIEW_FEED.names).distinct()
        entries = build_feed_entries(materialize(repair_records(records)))
        del entries["rejected_records"]
        recovered = change.append_all(entries)["reviews"]
        remaining = change.replace(
            "rejected_records", _filter_unrecoverable(quarantined)
        )
    logger.info(
        "recovered %d records, %d stay in quarantine",
        recovered.count(),
        remaining.count(),
    )
    return recovered


def repair_records(records: DataFrame) -> DataFrame:
    """Fix recoverable errors in raw feed records. Ratings and timestamps are never imputed.

    Strips padding, plus signs and thousands separators from votes, replaces null text with '',
    and drops null entries from the images array.
    """
    return records.withColumns(
        {
            "helpful_vote": _normalize_votes(),
            "text": null_to_empty("text"),
            "images": array_compact("images"),
        }
    )


def _filter_unrecoverable(quarantined: DataFrame) -> DataFrame:
    repaired = repair_records(quarantined.withColumn("original", struct("*")))
    return get_rejected_feed_records(repaired).select("original.*")


def _normalize_votes() -> Column:
    votes = regexp_replace("helpful_vote", r"\A\s+|\s+\z", "")
    return when(
        votes.rlike(_FORMATTED_INTEGER_PATTERN), translate(votes, "+,", "")
    ).otherwise(votes)
