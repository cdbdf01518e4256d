"""Readers for review dumps: gzip-compressed JSON Lines files.

Dumps come either as a directory tree or, already decompressed, as a pair of archive tables. Both
sources expose a file listing and the numbered lines of selected files, so any load can use either.
"""

import gzip
import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat, count, lit, substring_index, udf

from starledger.operators.ranking import rank_all
from starledger.operators.skew import lookup_join
from starledger.sources.filesystem import FileSystem
from starledger.sources.listing import list_files, watch_files
from starledger.sources.scratch import materialize
from starledger.sources.workers import open_file, ship_package

DUMP_SUFFIX = ".jsonl.gz"
# Maximum number of files per load from a folder. Limits the work lost if a job is interrupted.
FILES_PER_LOAD = 50_000
# Target compressed bytes per task. Files up to this size are decompressed and parsed in one task.
PACKED_BYTES_PER_TASK = 16 * 2**20

_CHUNK_BYTES = 8 * 2**20


def is_dump() -> Column:
    """Return a predicate that is true when `file_path` has the dump suffix."""
    return col("file_path").endswith(DUMP_SUFFIX)


class DumpArchive:
    """A dump source backed by two tables: a file listing and the decompressed lines."""

    def __init__(self, files: DataFrame, lines: DataFrame) -> None:
        self._files = files
        self._lines = lines

    def listing(self) -> DataFrame:
        """Return one row per dump file."""
        return self._files.filter(is_dump())

    def portions(self, files: DataFrame) -> list[DataFrame]:
        """Return all files as a single batch, since each batch would rescan the lines table."""
        return [] if files.isEmpty() else [files]

    def lines(self, files: DataFrame) -> DataFrame:
        """Return (file_path, line_no, line) rows for the given files."""
        return lookup_join(
            self._lines, files.select("file_path"), ["file_path"], "left_semi"
        )

    def examined(self, files: DataFrame, unpack: Column | bool) -> DataFrame:
        """Mark all files as `readable`, keeping the `checksum` reported by their file store."""
        return files.withColumn("readable", lit(True))


class DumpFolder:
    """A dump source that reads `path` recursively, regardless of file name or size.

    Spark's built-in readers skip empty files and names starting with `_` or `.`, and fail on names
    containing a colon. Instead, the tree is listed once and tasks stream the files through Arrow.
    """

    def __init__(
        self, spark: SparkSession, path: str, files_per_load: int = FILES_PER_LOAD
    ) -> None:
        fs = FileSystem(spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(f"the data folder {path} does not exist")
        ship_package(spark)
        self.spark = spark
        self.path = fs.qualified(path).rstrip("/")
        self.files_per_load = files_per_load

    def listing(self, suffix: str = DUMP_SUFFIX) -> DataFrame:
        """List the files ending in `suffix`. Only metadata is read, so `checksum` is null."""
        return _as_listing(list_files(self.spark, self.path, suffix))

    def watch(self) -> DataFrame:
        """Return a stream that emits the full `listing` whenever a dump is added or replaced."""
        return _as_listing(watch_files(self.spark, self.path, DUMP_SUFFIX))

    def portions(self, files: DataFrame) -> list[DataFrame]:
        """Split the listed files into batches of at most `files_per_load`, in path order."""
        num_batches = math.ceil(files.count() / self.files_per_load)
        if num_batches <= 1:
            return [files] * num_batches
        ranked = materialize(rank_all(files, ["file_path"]))
        batch_no = ceil(col("rank") / self.files_per_load)
        return [
            ranked.filter(batch_no == i).drop("rank") for i in range(1, num_batches + 1)
        ]

    def examined(self, files: DataFrame, unpack: Column | bool) -> DataFrame:
        """Set `checksum` to the SHA-256 of each file's raw bytes, even if the file is corrupt.

        Files selected by `unpack` get a gzip integrity check in the same pass: `readable`
        indicates whether they decompress fully, and is null for the other files.
        """
        num_tasks, _, _ = self._measure(files)
        if not num_tasks:
            return files.limit(0).withColumn("readable", lit(True))
        # Mark the UDF nondeterministic so Spark won't open a file twice or before repartitioning.
        inspect_udf = udf(
            _inspect_file, "checksum string, readable boolean", useArrow=True
        )
        location = concat(lit(f"{self.path}/"), "file_path")
        inspection = inspect_udf.asNondeterministic()(location, lit(unpack))
        inspected = files.repartition(num_tasks).withColumn("finding", inspection)
        columns = {name: col("finding")[name] for name in ("checksum", "readable")}
        return materialize(inspected.withColumns(columns).drop("finding"))

    def lines(self, files: DataFrame) -> DataFrame:
        """Read (file_path, line_no, line) rows from the given readable files, opening no others.

        Gzip is not splittable, so one task decompresses each file. Lines from files larger than
        the per-core share are then repartitioned so that parsing, the costly step, is parallel.
        """
        num_tasks, total_bytes, largest_bytes = self._measure(files)
        limit = max(
            total_bytes // self.spark.sparkContext.defaultParallelism,
            PACKED_BYTES_PER_TASK,
        )

        def read_files(predicate: Column) -> DataFrame:
            paths = (
                files.filter(predicate)
                .select("file_path")
                .repartition(max(num_tasks, 1))
            )
            schema = "file_path string, line_no bigint, line binary"
            return paths.mapInArrow(partial(_read_lines, self.path), schema)

        lines = read_files(col("size_bytes") <= limit)
        if largest_bytes > limit:
            lines = lines.union(
                read_files(col("size_bytes") > limit).repartition("line_no")
            )
        return lines.withColumn("line", col("line").cast("string"))

    def _measure(self, files: DataFrame) -> tuple[int, int, int]:
        """Return the target task count, total size and largest file size for the listed files."""
        stats = files.agg(count("*"), F.sum("size_bytes"), F.max("size_bytes")).first()
        num_files, total_bytes, largest_bytes = (value or 0 for value in stats)
        num_tasks = max(
            total_bytes // PACKED_BYTES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        return min(num_files, num_tasks), total_bytes, largest_bytes


DumpSource = DumpArchive | DumpFolder


def _as_listing(rows: DataFrame) -> DataFrame:
    return rows.select(
        "file_path",
        substring_index("file_path", "/", -1).alias("file_name"),
        "size_bytes",
        lit(None).cast("string").alias("checksum"),
        "arrived_at",
    )


class _HashingReader:
    """A file wrapper that computes the SHA-256 of the bytes read through it."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._file.read(size)
        self._digest.update(data)
        return data

    def checksum(self) -> str:
        """Read any remaining bytes and return the hex digest of the whole file."""
        while self.read(_CHUNK_BYTES):
            pass
        return self._digest.hexdigest()


def _inspect_file(location: str, unpack: bool) -> tuple[str, bool | None]:
    with open_file(location) as file:
        reader = _HashingReader(file)
        readable = _can_decompress(reader) if unpack else None
        return reader.checksum(), readable


def _can_decompress(reader: _HashingReader) -> bool:
    """Check gzip integrity. Storage errors don't imply corruption, so they fail the task."""
    try:
        with gzip.open(reader) as file:
            while file.read(_CHUNK_BYTES):
                pass
    except (gzip.BadGzipFile, EOFError, zlib.error):
        return False
    return True


def _read_lines(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        with open_file(f"{folder}/{path}") as compressed, gzip.open(compressed) as file:
            offset = 0
            while chunk := file.read(_CHUNK_BYTES) + file.readline():
                lines = pa.array(chunk.removesuffix(b"\n").split(b"\n"), pa.binary())
                line_nos, offset = np.arange(len(lines)) + offset + 1, offset + len(
                    lines
                )
                yield pa.record_batch(
                    {
                        "file_path": pa.repeat(path, len(lines)),
                        "line_no": line_nos,
                        "line": lines,
                    }
                )
