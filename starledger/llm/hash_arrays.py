"""Lookup table from 64-bit hashes to rows of counts, stored as sorted, memory-mapped arrays.

Each shard covers a hash range and is one file of little-endian 64-bit integers: the entry count,
the sorted entries, and the distinct rows of counts. An entry packs the hash, minus its shard bits,
with a row index in the low bits. Few rows are distinct, so each n-gram takes eight bytes, and the
false positive rate is below one in ten million lookups.
"""

import posixpath
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from starledger.llm.packing import shard_for_hashes
from starledger.llm.tasks import run_bounds
from starledger.llm.words import hash_rows
from starledger.sources.workers import create_file, resolve_arrow_filesystem


def write_shard(
    folder: str, shard_bits: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
) -> None:
    """Write one shard's distinct hashes and their counts. The write is idempotent."""
    row_indices, unique_row_hashes = pd.factorize(hash_rows(columns))
    rows = np.empty((len(unique_row_hashes), len(columns)), "<i8")
    for column_index, column in enumerate(columns):
        rows[row_indices, column_index] = column
    entries = ((hashes << shard_bits) & ~_row_mask(rows)) | row_indices.astype(
        np.uint64
    )
    with create_file(
        f"{folder}/{_file_name(shard_for_hashes(hashes[:1], shard_bits)[0])}"
    ) as output:
        for section in (
            np.array([len(entries)], "<i8"),
            np.sort(entries).astype("<u8"),
            rows,
        ):
            output.write(section.tobytes())


def distribute_to_workers(spark: SparkSession, folder: str) -> None:
    """Copy a table to each executor for memory mapping, unless it is on a mounted filesystem."""
    if not _is_mounted(folder):
        spark.sparkContext.addFile(folder, recursive=True)


class HashArrays:
    """Worker-side table reader. Workers on the same machine share one copy in the page cache."""

    def __init__(
        self, folder: str, shard_bits: int, width: int, empty: Sequence[int]
    ) -> None:
        name = posixpath.basename(folder)
        self._path = (
            resolve_arrow_filesystem(folder)[1]
            if _is_mounted(folder)
            else SparkFiles.get(name)
        )
        self._shard_bits = shard_bits
        self._width = width
        self._empty = set(empty)
        self._mapped: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of counts per distinct hash (zeros if absent) and each input's row index."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        counts = np.zeros((len(unique_hashes), self._width), np.int64)
        shards = shard_for_hashes(unique_hashes, self._shard_bits)
        for start, end in pairwise(run_bounds(shards)):
            if (shard := int(shards[start])) in self._empty:
                continue
            entries, rows = self._mapped.get(shard) or self._map(shard)
            mask = _row_mask(rows)
            keys = (unique_hashes[start:end] << self._shard_bits) & ~mask
            candidates = entries.take(np.searchsorted(entries, keys), mode="clip")
            hits = np.flatnonzero((candidates & ~mask) == keys)
            counts[start + hits] = rows[candidates[hits] & mask]
        return counts, inverse

    def _map(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        with pa.memory_map(f"{self._path}/{_file_name(shard)}") as file:
            data = np.frombuffer(file.read_buffer(), "<u8")
        entries, rows = np.split(data[1:], [int(data[0])])
        self._mapped[shard] = entries, rows.view("<i8").reshape(-1, self._width)
        return self._mapped[shard]


def _row_mask(rows: np.ndarray) -> np.uint64:
    return np.uint64(2 ** (len(rows) - 1).bit_length() - 1)


def _file_name(shard: int) -> str:
    return f"{shard:06d}.hashes"


def _is_mounted(folder: str) -> bool:
    return folder.startswith("file:")
