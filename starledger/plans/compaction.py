"""Compact appended tables into one folder and drop superseded rows from the logs."""

import logging

from pyspark.sql import DataFrame

from starledger.operators.skew import ROWS_PER_TASK, Transform, apply_by_group_size
from starledger.operators.versions import RESOLVERS
from starledger.schemas import KEY
from starledger.sources.database import Database, MissingTableError

logger = logging.getLogger(__name__)


def compact(
    database: Database, table: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Rewrite a table into one folder, deduplicating it if it is `reviews` or `review_images`.

    Readers see the old table until the rewrite is committed, and concurrently appended rows are
    preserved.
    """
    with database.change() as change:
        df = change.read(table)
        if table in RESOLVERS:
            df = _deduplicate_and_sort(df, RESOLVERS[table], rows_per_task)
        compacted = change.replace(table, df)
    logger.info("compacted %s in %s", table, database.path)
    return compacted


def compact_all(database: Database) -> None:
    """Compact the logs and any other table with multiple folders, such as streaming output."""
    folders = database.latest().folders
    if not folders:
        raise MissingTableError(f"there are no tables in {database.path}")
    for table in folders:
        if table in RESOLVERS or len(folders[table]) > 1:
            compact(database, table)


def _deduplicate_and_sort(
    log: DataFrame, deduplicate: Transform, rows_per_task: int
) -> DataFrame:
    """Return one row per key, range-partitioned and sorted by the full key.

    This spreads a hot product over several files and lets a filter on `asin` skip all others. A
    single range shuffle both sorts the log and co-locates each key's rows. Only keys with too many
    duplicates for one task are deduplicated beforehand.
    """
    pre_deduplicated = apply_by_group_size(
        log, KEY, lambda df: df, deduplicate, rows_per_task
    )
    return deduplicate(pre_deduplicated.repartitionByRange(*KEY)).sortWithinPartitions(
        KEY
    )
