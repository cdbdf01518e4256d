"""Write a corpus as a single stream of token ids in Simple-8b files, and read documents back.

A corpus directory contains `tokens/*.s8b` and the Parquet table `documents`, which indexes each
document's token ids. Spark commits the index last, and readers only use the files it references,
so failed or duplicate task attempts are harmless.

A token file consists of little-endian 64-bit integers: the encoded blocks, the word offset of each
block plus the final end offset, the token count, and `MAGIC`. Every block but the last holds
`simple8b.BLOCK_VALUES` ids, so any range of ids can be fetched with three small reads.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import BinaryType, StructType

from starledger.llm import simple8b
from starledger.llm.tasks import (
    binary_array,
    sizes_to_bounds,
    resolve_new_output_path,
    materialize_stage,
    iter_text_slices,
)
from starledger.llm.tokenizing import worker_encoder
from starledger.operators.skew import repartition_for_parallelism
from starledger.sources.filesystem import FileSystem, literal_path
from starledger.sources.scratch import scratch_scope
from starledger.sources.workers import create_file, open_file, ship_package

MAGIC = b"SIMPLE8B"
# Chunk size in token ids. Documents that start in the same chunk of a file are decoded in one read.
IDS_PER_READ = 2**20


def write_tokens(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    by_word: bool = False,
) -> None:
    """Tokenize (doc_id, text) rows and write them in `doc_id` order to the new directory `path`.

    `by_word` encodes each distinct word once, which is several times faster. It produces the same
    ids if the tokenizer discards whitespace, and must not be used otherwise.

    `eos_id` is appended to every document. Null text is treated as empty and yields only `eos_id`.
    Every row is written: null doc ids sort first, and duplicate doc ids are ordered by text. Other
    columns are ignored. Empty input produces a corpus with no token files.
    """
    spark = documents_df.sparkSession
    path = resolve_new_output_path(spark, path)
    ship_package(spark)
    tokenizer_json_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts_df = documents_df.select("doc_id", "text")
    location_schema = StructType.fromDDL("file string, offset bigint, n_tokens bigint")
    schema = StructType([texts_df.schema[0], *location_schema])

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = iter_text_slices(batches)
        if (first_slice := next(slices, None)) is None:
            return
        encoder = worker_encoder(tokenizer_json_bc.value)
        encode = encoder.encode_words if by_word else encoder.encode_texts
        file_name = f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.s8b"
        with create_file(f"{path}/tokens/{file_name}") as output:
            writer = _TokenWriter(output)
            for batch in chain([first_slice], slices):
                ids, bounds = encode(batch["text"])
                sizes = np.diff(bounds) + 1
                offsets = writer.size + sizes_to_bounds(sizes)[:-1]
                writer.add(np.insert(ids, bounds[1:], eos_id))
                columns = [
                    batch["doc_id"],
                    pa.repeat(file_name, len(sizes)),
                    offsets,
                    sizes,
                ]
                yield pa.record_batch(columns, names=schema.names)
            writer.finish()

    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with scratch_scope(spark):
        index_df = materialize_stage(sorted_df.mapInArrow(write_partition, schema))
        _with_start_offsets(index_df).write.parquet(f"{path}/documents")


def read_tokens(
    spark: SparkSession, path: str, predicate: Column | None = None
) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for each document, optionally filtered by `predicate`.

    `start` is the document's offset in the global token stream, and `ids` holds little-endian
    unsigned 32-bit integers. For each chunk, only the blocks from the first to the last selected
    document are read.
    """
    path = FileSystem(spark, path).qualified(path)
    ship_package(spark)
    index_df = spark.read.parquet(literal_path(f"{path}/documents"))
    columns = ["doc_id", "start", "n_tokens"]

    def read_chunk(rows: pa.Table) -> pa.Table:
        offsets = rows["offset"].to_numpy()
        sizes = rows["n_tokens"].to_numpy()
        start = int(offsets.min())
        end = int((offsets + sizes).max())
        ids = read_range(f"{path}/tokens/{rows['file'][0]}", start, end).astype("<u4")
        selected_ids = np.concatenate(
            [ids[pos : pos + size] for pos, size in zip(offsets - start, sizes)]
        )
        return rows.select(columns).append_column(
            "ids", binary_array(selected_ids, sizes_to_bounds(sizes))
        )

    filtered_df = index_df if predicate is None else index_df.filter(predicate)
    chunked_df = filtered_df.withColumn("stretch", expr(f"offset DIV {IDS_PER_READ}"))
    schema = StructType(list(index_df.select(columns).schema)).add("ids", BinaryType())
    grouped = repartition_for_parallelism(chunked_df, "file", "stretch").groupBy(
        "file", "stretch"
    )
    return grouped.applyInArrow(read_chunk, schema)


def read_range(path: str, start: int, end: int) -> np.ndarray:
    """Read the token ids at offsets [start, end). Raise ValueError for an invalid file or range."""
    with open_file(path) as file:
        footer = file.read_at(16, max(file.size() - 16, 0))
        num_ids = int.from_bytes(footer[:8], "little")
        if footer[8:] != MAGIC or not 0 <= start <= end <= num_ids:
            raise ValueError(f"{path} is no token file with the ids {start} to {end}")
        index_offset = file.size() - 16 - 8 * (_num_blocks(num_ids) + 1)
        first_block, offset_in_block = divmod(start, simple8b.BLOCK_VALUES)
        num_entries = _num_blocks(end) - first_block + 1
        offsets = np.frombuffer(
            file.read_at(8 * num_entries, index_offset + 8 * first_block), "<i8"
        )
        words = np.frombuffer(
            file.read_at(8 * (offsets[-1] - offsets[0]), 8 * offsets[0]), "<u8"
        )
    return simple8b.decode(words)[offset_in_block : offset_in_block + end - start]


class _TokenWriter:
    """Streaming token file writer that buffers less than one block of ids."""

    def __init__(self, output: pa.NativeFile) -> None:
        self.size = 0
        self._output = output
        self._waiting = np.empty(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []

    def add(self, ids: np.ndarray) -> None:
        self.size += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(
            ids, [len(ids) - len(ids) % simple8b.BLOCK_VALUES]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._waiting)
        offsets = sizes_to_bounds(np.concatenate(self._block_sizes))
        self._output.write(
            np.append(offsets, self.size).astype("<i8").tobytes() + MAGIC
        )

    def _write_blocks(self, ids: np.ndarray) -> None:
        words, sizes = simple8b.encode(ids)
        self._output.write(words.astype("<u8", copy=False).tobytes())
        self._block_sizes.append(sizes)


def _num_blocks(num_ids: int) -> int:
    return -(-num_ids // simple8b.BLOCK_VALUES)


def _with_start_offsets(index_df: DataFrame) -> DataFrame:
    """Add each document's offset in the global token stream. There is one file per partition."""
    file_sizes_df = index_df.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    file_start = F.sum("size").over(Window.orderBy("file")) - col("size")
    joined_df = index_df.join(
        broadcast(file_sizes_df.select("file", file_start.alias("before"))), "file"
    )
    return joined_df.select(
        *index_df.columns, (col("before") + col("offset")).alias("start")
    )
