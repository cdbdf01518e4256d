"""A directory of Parquet tables with atomic multi-table commits.

Spark writes every change to a new subfolder, which becomes visible only once a numbered manifest
lists it. Readers therefore never see a partial load, and an interrupted job is safe to rerun.
Files are never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starledger.schemas import require_columns
from starledger.session import run_concurrently
from starledger.sources.filesystem import FileSystem, literal_path
from starledger.sources.scratch import scratch_path


class MissingTableError(LookupError):
    """The requested table does not exist in the database."""


class ConflictError(RuntimeError):
    """A concurrent commit conflicts with this transaction. The job is safe to retry."""


@dataclass
class Version:
    """A database snapshot: each table's schema and data folders, plus the stream bookmarks."""

    number: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    bookmarks: dict[str, int] = field(default_factory=dict)

    def split(self, table: str) -> tuple["Version", "Version"]:
        """Split a table into two views: the base from its last overwrite, and appended data."""
        base = [
            folder
            for folder in self.folders.get(table, [])
            if folder.endswith("-whole")
        ]
        appended = [
            folder for folder in self.folders.get(table, []) if folder not in base
        ]
        return replace(self, folders={table: base}), replace(
            self, folders={table: appended}
        )


class Database:
    """Versioned tables under `path`, or a new database in scratch space if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        path = str(path or scratch_path(spark, "tables"))
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = self.files.qualified(path)

    def latest(self) -> Version:
        """Find the latest version by exponential search, relying on consecutive version numbers."""
        number, step = 0, 1
        while step:
            if self.files.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return self.version(number)

    def version(self, number: int) -> Version:
        """Load a version by number. Version 0 is the empty database."""
        if not number:
            return Version()
        return Version(**json.loads(self.files.read_text(self._version_file(number))))

    def locations(self, table: str, version: Version | None = None) -> list[str]:
        """Return a table's Parquet folders, for tools that read them directly."""
        version = version or self.latest()
        if table not in version.schemas:
            raise MissingTableError(f"there is no table {table!r} in {self.path}")
        folders = version.folders[table]
        return [
            folder if ":" in folder else f"{self.path}/{folder}" for folder in folders
        ]

    def read(self, table: str, version: Version | None = None) -> DataFrame:
        """Read a table at `version` (default: latest). Later commits do not affect the result."""
        version = version or self.latest()
        locations = self.locations(table, version)
        return _read_parquet(
            self.spark, StructType.fromJson(version.schemas[table]), *locations
        )

    def read_added(self, table: str, after: int, version: Version) -> DataFrame:
        """Read rows appended since version `after`, up to `version`; all rows if `after` is 0."""
        if not after:
            return self.read(table, version)
        commits = (
            self.version(number) for number in range(after + 1, version.number + 1)
        )
        added = {
            folder
            for commit in commits
            for folder in commit.split(table)[1].folders[table]
        }
        new_folders = sorted(added - set(self.version(after).folders[table]))
        return self.read(table, replace(version, folders={table: new_folders}))

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction and commit its writes atomically on exit, unless the block raises."""
        latest = self.latest()
        transaction = Change(self, latest)
        yield transaction
        while not transaction.is_empty():
            version = transaction.applied_to(latest)
            if self.files.claim(
                self._version_file(version.number), json.dumps(asdict(version))
            ):
                return
            latest = self.latest()

    def create_table(self, table: str, schema: StructType | str) -> None:
        """Create an empty table from a StructType or DDL string if it does not exist."""
        with self.change() as txn:
            txn.create(
                table, StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )

    def publish(self, table: str, rows: DataFrame, **options: Any) -> DataFrame:
        """Atomically overwrite a table with `rows` and return the written data."""
        with self.change() as txn:
            return txn.replace(table, rows, **options)

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}/tables.json"


class Change:
    """A transaction that stages writes. Write `options` are passed to `DataFrameWriter.save`."""

    def __init__(self, database: Database, base: Version) -> None:
        self.database = database
        self.base = base
        self.number = base.number + 1
        self.bookmarks = dict(base.bookmarks)
        self._schemas = dict(base.schemas)
        self._added: dict[str, list[str]] = {}
        self._replaced: dict[str, set[str]] = {}

    def create(self, table: str, schema: StructType) -> None:
        """Register a table if it does not exist."""
        self._schemas.setdefault(table, schema.jsonValue())

    def read(self, table: str) -> DataFrame:
        """Read a table from the base snapshot, including this transaction's staged writes."""
        return self.database.read(table, self.applied_to(self.base))

    def has_files(self, table: str) -> bool:
        """Check whether `read` would find any files for a table, without running a Spark job."""
        return bool(self.applied_to(self.base).folders.get(table))

    def attach(self, table: str, path: str) -> None:
        """Add existing Parquet data to a table without copying it. Missing columns read as null."""
        location = FileSystem(self.database.spark, path).qualified(path)
        self._added.setdefault(table, []).append(location)

    def append(self, table: str, rows: DataFrame, **options: Any) -> DataFrame:
        """Append `rows` to a table and return the written data."""
        return self._write(table, "added", rows, options)

    def replace(self, table: str, rows: DataFrame, **options: Any) -> DataFrame:
        """Overwrite a table with `rows`, preserving concurrent appends by other writers."""
        self._replaced[table] = set(self.base.folders.get(table, []))
        self._added[table] = []
        return self._write(table, "whole", rows, options)

    def append_all(
        self, tables: Mapping[str, DataFrame], **options: Any
    ) -> dict[str, DataFrame]:
        """Run `append` on several tables concurrently."""
        writes = [partial(self.append, *entry, **options) for entry in tables.items()]
        return dict(zip(tables, run_concurrently(self.database.spark, writes)))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run `replace` on several tables concurrently."""
        writes = [partial(self.replace, *entry) for entry in tables.items()]
        return dict(zip(tables, run_concurrently(self.database.spark, writes)))

    def is_empty(self) -> bool:
        """Return True if there are no staged writes, new tables or bookmark updates."""
        metadata = (self._schemas, self.bookmarks)
        return not self._added and metadata == (self.base.schemas, self.base.bookmarks)

    def applied_to(self, latest: Version) -> Version:
        """Build the next version on top of `latest`, which may include concurrent commits."""
        bookmark_updates = dict(self.bookmarks.items() - self.base.bookmarks.items())
        for name in bookmark_updates:
            if latest.bookmarks.get(name) != self.base.bookmarks.get(name):
                raise ConflictError(
                    f"another writer moved {name!r} in {self.database.path}"
                )
        schemas = self._schemas | latest.schemas
        folders = {}
        for table in schemas:
            active, replaced = latest.folders.get(table, []), self._replaced.get(
                table, set()
            )
            if not replaced.issubset(active):
                raise ConflictError(
                    f"another writer rewrote {table!r} in {self.database.path}"
                )
            retained = [folder for folder in active if folder not in replaced]
            folders[table] = retained + self._added.get(table, [])
        return Version(
            latest.number + 1, schemas, folders, latest.bookmarks | bookmark_updates
        )

    def _write(
        self, table: str, mode: str, rows: DataFrame, options: dict[str, Any]
    ) -> DataFrame:
        self.create(table, rows.schema)
        schema = StructType.fromJson(self._schemas[table])
        require_columns(rows.schema, schema, table)
        folder = f"{table}/{self.number:010d}-{uuid.uuid4().hex}-{mode}"
        location = f"{self.database.path}/{folder}"
        rows.select(schema.names).write.save(location, format="parquet", **options)
        self._added.setdefault(table, []).append(folder)
        return _read_parquet(self.database.spark, schema, location)


def _read_parquet(
    spark: SparkSession, schema: StructType, *locations: str
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .parquet(*map(literal_path, locations))
        .select(schema.names)
    )
