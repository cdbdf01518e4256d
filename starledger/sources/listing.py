"""Recursive file listing, in batch or streaming mode, including files Spark treats as hidden."""

import hashlib
import sys
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from starledger.sources.scratch import materialize
from starledger.sources.workers import arrow_uri, ship_package

_LISTING_SCHEMA = "file_path string, size_bytes bigint, arrived_at timestamp"
# Use several subtrees per core to reduce skew from uneven subtree sizes.
_SUBTREES_PER_CORE = 4

# A directory's filesystem path, and whether to list it recursively.
_TreeSplit = tuple[str, bool]


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List files ending in `suffix` under a fully qualified folder, with paths relative to it.

    Subtrees are listed in parallel tasks. The result is materialized, so it does not reflect
    later changes to the folder.
    """
    ship_package(spark)
    uri = arrow_uri(folder)
    partitions = _partition_tree(uri, _max_tasks(spark))

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            yield from _walk(uri, suffix, partitions[index])

    partition_ids = spark.range(len(partitions), numPartitions=len(partitions))
    return materialize(partition_ids.mapInArrow(list_partition_files, _LISTING_SCHEMA))


def watch_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Stream the full `list_files` result as one micro-batch whenever the listing changes."""
    # Pickle by value: the process that polls the source lacks the application's packages.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(_ListingDataSource)
    reader = spark.readStream.format(_ListingDataSource.name())
    return reader.load(uri=arrow_uri(folder), suffix=suffix, tasks=_max_tasks(spark))


def _max_tasks(spark: SparkSession) -> int:
    return _SUBTREES_PER_CORE * spark.sparkContext.defaultParallelism


def _partition_tree(uri: str, tasks: int) -> list[list[_TreeSplit]]:
    """Split a tree into at most `tasks` partitions, expanding it breadth-first only as needed."""
    fs, root = pyarrow.fs.FileSystem.from_uri(uri)
    expanded, subtrees = [], deque([root])
    while subtrees and len(subtrees) < tasks:
        expanded.append(subtrees.popleft())
        selector = pyarrow.fs.FileSelector(
            expanded[-1], allow_not_found=expanded[-1] != root
        )
        entries = fs.get_file_info(selector)
        subtrees += (
            entry.path
            for entry in entries
            if entry.type == pyarrow.fs.FileType.Directory
        )
    splits = [(path, False) for path in expanded] + [(path, True) for path in subtrees]
    return [splits[index::tasks] for index in range(min(tasks, len(splits)))]


def _walk(uri: str, suffix: str, splits: list[_TreeSplit]) -> Iterator[pa.RecordBatch]:
    """Yield file metadata for the splits, skipping directories deleted since partitioning."""
    fs, root = pyarrow.fs.FileSystem.from_uri(uri)
    for path, recursive in splits:
        selector = pyarrow.fs.FileSelector(
            path, allow_not_found=True, recursive=recursive
        )
        entries = fs.get_file_info(selector)
        files = [
            entry for entry in entries if entry.is_file and entry.path.endswith(suffix)
        ]
        paths = [file.path[len(root) :].lstrip("/") for file in files]
        columns = {
            "file_path": pa.array(paths, pa.string()),
            "size_bytes": pa.array([file.size for file in files], pa.int64()),
            "arrived_at": pa.array(
                [file.mtime for file in files], pa.timestamp("us", "UTC")
            ),
        }
        yield from pa.table(columns).to_batches(10_000)


class _ListingDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "starledger_listings"

    def schema(self) -> str:
        return _LISTING_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        options = self.options
        return _ListingReader(options["uri"], options["suffix"], int(options["tasks"]))


class _ListingReader(DataSourceStreamReader):
    """Stream reader whose offset is a listing digest, so an unchanged folder triggers no batch."""

    def __init__(self, uri: str, suffix: str, tasks: int) -> None:
        self._uri = uri
        self._suffix = suffix
        self._tasks = tasks

    def initialOffset(self) -> dict:
        return {"listing": ""}

    def latestOffset(self) -> dict:
        """Sum file metadata hashes locally, one split at a time, as polling cannot launch tasks."""
        splits = [
            split
            for group in _partition_tree(self._uri, self._tasks)
            for split in group
        ]
        batches = _walk(self._uri, self._suffix, splits)
        serialized = (
            repr(file).encode() for batch in batches for file in batch.to_pylist()
        )
        digest = sum(
            int.from_bytes(hashlib.sha256(entry).digest()) for entry in serialized
        )
        return {"listing": f"{digest:x}"}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(splits) for splits in _partition_tree(self._uri, self._tasks)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield from _walk(self._uri, self._suffix, partition.value)
