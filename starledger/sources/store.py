"""The review store: two append-only logs, their quarantine tables, and the ingestion manifest.

Loads only append, so their cost depends on batch size rather than store size. Duplicates across
loads are resolved on read and permanently removed by compaction.
"""

from typing import Self

from pyspark.sql import Column, DataFrame

from starledger.operators.versions import RESOLVERS, resolve_incrementally
from starledger.schemas import STORE_TABLES
from starledger.sources.database import Database, Version

# Default store location, relative to the data folder.
STORE_FOLDER = "_store"


class ReviewStore(Database):
    """A database containing the tables defined in `STORE_TABLES`."""

    def create(self) -> Self:
        """Create the store folder and any missing tables."""
        with self.change() as change:
            for table, schema in STORE_TABLES.items():
                change.create(table, schema)
        return self

    def current(
        self,
        table: str,
        version: Version | None = None,
        derived: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Return `reviews` or `review_images`, deduplicated to one row per review key.

        A log is only ever overwritten with deduplicated rows, so this is a plain scan after
        compaction. After a subsequent small load, only the affected keys are shuffled. The
        `derived` columns are computed before that shuffle.
        """
        base, delta = (version or self.latest()).split(table)
        compacted = self.read(table, base).withColumns(derived or {})
        if not delta.folders[table]:
            return compacted
        added = self.read(table, delta).withColumns(derived or {})
        resolve = RESOLVERS[table]
        return (
            resolve_incrementally(compacted, added, resolve)
            if base.folders[table]
            else resolve(added)
        )
