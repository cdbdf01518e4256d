"""Per-document word shingle sets, ordered by document frequency across the corpus.

Documents are hash-partitioned into blocks of bounded size. Each block pre-aggregates its shingles
and sends one count per distinct shingle to the shard that owns it; the shard returns a one-byte
frequency band per shingle. A shingle that appears in every document therefore costs only one
record per block, and document ids are never shuffled along with shingles.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from starledger.llm import packing
from starledger.llm.tasks import (
    binary_array,
    sizes_to_bounds,
    run_bounds,
    total_text_bytes,
)
from starledger.llm.words import hash_rows, split_lowercase_words
from starledger.sources.workers import ship_package

# A token stores the shingle hash in these low bits and the frequency band (the bit length of the
# document frequency) above them. Sorting tokens therefore orders them from rare to common.
HASH_BITS = 57

# Number of hash bits used to count shingles within a shard. Collisions are rare and inflate a
# shingle's frequency equally for all documents, so they cause no missed matches.
_CELL_BITS = 32
_SETS_SCHEMA = "size bigint, digest binary, tokens array<bigint>"


def build_ordered_sets(
    documents_df: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    bytes_per_block: int,
) -> DataFrame:
    """Return (doc_id, size, digest, tokens) for each (doc_id, text) row.

    `size` is the number of distinct shingles and `digest` is a fingerprint of the set. `tokens`
    holds only the shingles shared with another document, sorted. A document with too few shared
    shingles to reach the similarity `threshold` cannot match, so its digest and tokens are null.
    """
    ship_package(documents_df.sparkSession)
    texts_df = documents_df.select("doc_id", "text")
    total_bytes = total_text_bytes(documents_df)
    shard_bits = packing.shard_bits_for(total_bytes, 2 * bytes_per_block)
    block_id = pmod(
        xxhash64("doc_id", "text"),
        lit(max(1, math.ceil(total_bytes / bytes_per_block))),
    )

    def group_by_block() -> GroupedData:
        return texts_df.withColumn("block", block_id).groupBy("block")

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block(shingle_size, shard_bits, block)

    def build_sets(block: pa.Table, shard_bands: pa.Table) -> pa.Table:
        return _build_block_sets(shingle_size, threshold, block, shard_bands)

    counts_df = group_by_block().applyInArrow(
        count_shingles, f"{packing.packed_schema(2)}, block bigint"
    )
    bands_df = counts_df.groupBy("shard").applyInArrow(
        _compute_frequency_bands, "block bigint, shard int, bands binary"
    )
    schema = StructType([texts_df.schema[0], *StructType.fromDDL(_SETS_SCHEMA)])
    return (
        group_by_block()
        .cogroup(bands_df.groupBy("block"))
        .applyInArrow(build_sets, schema)
    )


def _hash_shingles(
    block: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingle hashes and distinct (row, shingle index) pairs."""
    words = split_lowercase_words(block["text"].combine_chunks())
    # Zero-pad non-empty texts that are shorter than one shingle.
    pad_sizes = np.where(words.sizes > 0, np.maximum(shingle_size - words.sizes, 0), 0)
    pad_positions = np.repeat(sizes_to_bounds(words.sizes)[1:], pad_sizes)
    word_hashes = np.insert(words.distinct_hashes()[words.indices], pad_positions, 0)
    row_indices = np.repeat(np.arange(block.num_rows), words.sizes + pad_sizes)

    num_windows = max(len(word_hashes) - shingle_size + 1, 0)
    is_same_row = row_indices[:num_windows] == row_indices[shingle_size - 1 :]
    hashes = hash_rows(word_hashes[i : i + num_windows] for i in range(shingle_size))[
        is_same_row
    ]
    distinct_hashes, shingle_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort((row_indices[:num_windows][is_same_row] << 32) | shingle_indices)
    pairs = pairs[run_bounds(pairs)[:-1]]
    return distinct_hashes, pairs >> 32, pairs & (2**32 - 1)


def _count_block(shingle_size: int, shard_bits: int, block: pa.Table) -> pa.Table:
    distinct_hashes, _, shingle_indices = _hash_shingles(block, shingle_size)
    buckets = (distinct_hashes << shard_bits) >> (64 - _CELL_BITS)
    counts = packing.pack(
        packing.shard_for_hashes(distinct_hashes, shard_bits),
        [buckets, np.bincount(shingle_indices)],
    )
    return pa.table(counts).append_column(
        "block", pa.repeat(block["block"][0], counts.num_rows)
    )


def _compute_frequency_bands(counts: pa.Table) -> pa.Table:
    """Return the frequency bands of each block's shingles in this shard, in input order."""
    buckets, block_counts = packing.unpack(counts)
    _, bucket_indices = np.unique(buckets, return_inverse=True)
    bands = np.frexp(np.bincount(bucket_indices, block_counts))[1].astype(np.uint8)[
        bucket_indices
    ]
    packed_bands = binary_array(bands, sizes_to_bounds(counts["records"].to_numpy()))
    return counts.select(["block", "shard"]).append_column("bands", packed_bands)


def _build_block_sets(
    shingle_size: int, threshold: Fraction, block: pa.Table, shard_bands: pa.Table
) -> pa.Table:
    distinct_hashes, row_indices, shingle_indices = _hash_shingles(block, shingle_size)
    bands = packing.concat_bytes(shard_bands.sort_by("shard")["bands"]).astype(np.int64)
    tokens = (
        (bands << HASH_BITS) | (distinct_hashes & (2**HASH_BITS - 1)).astype(np.int64)
    )[shingle_indices]
    is_shared = (tokens >> HASH_BITS) > 1
    sizes = np.bincount(row_indices, minlength=block.num_rows)
    shared_counts = np.bincount(row_indices[is_shared], minlength=block.num_rows)
    shared_counts[
        shared_counts * threshold.denominator < sizes * threshold.numerator
    ] = 0

    digests, token_lists = [], []
    for (start, end), num_shared in zip(
        pairwise(sizes_to_bounds(sizes)), shared_counts
    ):
        sorted_tokens = np.sort(tokens[start:end]) if num_shared else None
        digests.append(xxhash.xxh3_128_digest(sorted_tokens) if num_shared else None)
        token_lists.append(sorted_tokens[-num_shared:] if num_shared else None)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(token_lists, pa.list_(pa.int64())),
        }
    )
