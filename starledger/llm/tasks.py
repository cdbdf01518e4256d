"""Helpers for vectorized text processing in bounded-size slices and for materializing results."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from starledger.session import default_settings
from starledger.sources.filesystem import FileSystem
from starledger.sources.scratch import materialize

# Bytes of text a task processes at once. Intermediate arrays use roughly 30x as much memory.
SLICE_BYTES = 4 * 2**20

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize_stage(df: DataFrame) -> DataFrame:
    """Materialize a corpus-sized stage and clean up its shuffle files as soon as it is written."""
    with default_settings(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df)


def total_text_bytes(documents_df: DataFrame) -> int:
    """Return the total UTF-8 size of the `text` column, used to split work into bounded groups."""
    return documents_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def resolve_new_output_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified output path. Raise FileExistsError if it already exists."""
    fs = FileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(f"{path} exists already")
    return fs.qualified(path)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield rows in order, in slices whose `text` size exceeds `SLICE_BYTES` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for start, end in pairwise(
            run_bounds((np.cumsum(sizes) - sizes) // SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over `data`, split at the element offsets `bounds`."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )
