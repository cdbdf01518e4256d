"""Distributed n-gram counting for training a `LanguageModel`.

The corpus is scanned for its vocabulary, then for the highest-order n-grams. Each lower order is
derived from the distinct n-grams of the order above in one shuffle. N-grams are partitioned by the
hash of the whole n-gram and pre-aggregated map-side, so neither frequent words nor heavily
duplicated texts cause skew. The task that aggregates a shard also writes its file.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit

from starledger.llm import language_model as lm
from starledger.llm.hash_arrays import distribute_to_workers, write_shard
from starledger.llm.packing import (
    downcast_ints,
    pack,
    packed_schema,
    shard_bits_for,
    shard_for_hashes,
    unpack,
)
from starledger.llm.tasks import (
    resolve_new_output_path,
    run_bounds,
    materialize_stage,
    total_text_bytes,
    iter_text_slices,
)
from starledger.llm.words import hash_rows
from starledger.sources.scratch import scratch_scope
from starledger.sources.workers import ship_package

# Maximum bytes of input text per shard. A single task aggregates each shard in memory.
TEXT_BYTES_PER_SHARD = 8 * 2**20

# Lower-order counts are already materialized. Shuffling them in sequential parts avoids keeping a
# second full copy on disk.
_LOWER_ORDER_PARTS = 2
# Number of count columns for a lower-order n-gram; see `CountTable`.
_LOWER_ORDER_WIDTH = 5
_SPECTRUM_SIZE = 5

Columns = Sequence[np.ndarray]


def train(
    documents: DataFrame,
    path: str,
    order: int = 3,
    bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> lm.LanguageModel:
    """Count all n-grams in `text` up to `order` and write the model to the new directory `path`.

    Every row is counted, including duplicates; null or blank text adds one EOS token. No other
    column is read. Empty input produces a model with an empty vocabulary.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select("text")
    path = resolve_new_output_path(spark, path)
    shard_bits = shard_bits_for(total_text_bytes(texts), bytes_per_shard)
    ship_package(spark)
    with scratch_scope(spark):
        counts = [
            texts.mapInArrow(partial(_count_tokens, shard_bits), packed_schema(2))
        ]
        vocabulary, _ = _store(
            counts, _write_vocabulary, path, "vocabulary", shard_bits, width=2
        )
        distribute_to_workers(spark, f"{path}/{vocabulary.name}")

        count_top_order = partial(_count_ngrams, path, vocabulary, order)
        counts, ngrams = [
            texts.mapInArrow(count_top_order, packed_schema(order + 1))
        ], []
        for length in range(order, 0, -1):
            width = 1 if length == order else _LOWER_ORDER_WIDTH
            num_lower_order_cols = length - 1 + _LOWER_ORDER_WIDTH if length > 1 else 0
            write_fn, label = partial(_write_ngrams, length), f"order{length}"
            table, counts = _store(
                counts, write_fn, path, label, shard_bits, width, num_lower_order_cols
            )
            ngrams.insert(0, table)
    model = lm.LanguageModel(path, vocabulary, ngrams)
    model.save(spark)
    return model


def _store(
    parts: Sequence[DataFrame],
    write_fn: Callable[[str, int, Columns], tuple[np.ndarray, list[pa.RecordBatch]]],
    path: str,
    label: str,
    shard_bits: int,
    width: int,
    num_lower_order_cols: int = 0,
) -> tuple[lm.CountTable, list[DataFrame]]:
    """Shuffle packed counts and write each shard. Return the table and the lower-order counts."""
    # The name must be unique because executors identify their copy of a table by name alone.
    name = f"{label}-{uuid.uuid4().hex}"

    def write_and_summarize_shard(rows: pa.Table) -> pa.Table:
        sums, lower_order_batches = write_fn(f"{path}/{name}", shard_bits, unpack(rows))
        capped = np.minimum(sums, _SPECTRUM_SIZE).astype(np.int64)
        summary = {
            "shard": rows["shard"][:1],
            "records": pa.nulls(1, pa.int32()),
            "total": [int(sums.sum())],
            "spectrum": [np.bincount(capped, minlength=_SPECTRUM_SIZE + 1)[1:]],
        }
        return pa.concat_tables(
            map(pa.table, [*lower_order_batches, summary]), promote_options="default"
        )

    schema = (
        f"{packed_schema(num_lower_order_cols)}, total bigint, spectrum array<bigint>"
    )
    results = (
        materialize_stage(
            part.groupBy("shard").applyInArrow(write_and_summarize_shard, schema)
        )
        for part in parts
    )
    combined = reduce(lambda acc, df: acc.union(df), results)
    is_summary = col("total").isNotNull()
    metrics = [col("total"), *(col("spectrum")[n] for n in range(_SPECTRUM_SIZE))]
    sums = (coalesce(F.sum(metric), lit(0)) for metric in metrics)
    shards, total, *spectrum = (
        combined.filter(is_summary).agg(collect_set("shard"), *sums).first()
    )
    empty_shards = sorted(set(range(2**shard_bits)) - set(shards))
    table = lm.CountTable(name, shard_bits, width, empty_shards, total, spectrum)
    lower_order = combined.filter(~is_summary).drop("total", "spectrum")
    num_parts = min(_LOWER_ORDER_PARTS, 2**shard_bits)
    return table, [
        lower_order.filter(col("shard") % num_parts == part)
        for part in range(num_parts)
    ]


def _count_tokens(
    shard_bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        hashes, indices, _ = lm.hash_tokens(batch["text"])
        hashes, _, counts = _sum_by_hash(hashes, [], [np.bincount(indices)])
        yield pack(shard_for_hashes(hashes, shard_bits), [hashes, *counts])


def _write_vocabulary(
    folder: str, shard_bits: int, columns: Columns
) -> tuple[np.ndarray, list]:
    """Write a vocabulary shard, giving frequent tokens smaller ids to reduce shuffle size."""
    hashes, _, (counts,) = _sum_by_hash(columns[0].astype(np.uint64), [], columns[1:])
    ranks = np.argsort(np.argsort(-counts.astype(np.int64), kind="stable"))
    ids = (
        lm.FIRST_WORD_ID + (ranks << shard_bits) + shard_for_hashes(hashes, shard_bits)
    )
    write_shard(folder, shard_bits, hashes, [counts, ids])
    return counts, []


def _count_ngrams(
    path: str, vocabulary: lm.CountTable, order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocab_lookup = vocabulary.open(path)
    for batch in iter_text_slices(batches):
        hashes, indices, sizes = lm.hash_tokens(batch["text"])
        rows, inverse = vocab_lookup.look_up(hashes)
        sequence = lm.pad_sequences(
            downcast_ints(rows[inverse, 1])[indices], sizes, order
        )
        is_token = sequence != lm.BEGIN_ID
        ngrams = [column[is_token] for column in lm.ngram_columns(sequence, order)]
        yield _aggregate_and_pack(
            ngrams, [np.ones(len(indices), np.uint8)], vocabulary.shard_bits
        )


def _write_ngrams(
    length: int, folder: str, shard_bits: int, columns: Columns
) -> tuple[np.ndarray, list[pa.RecordBatch]]:
    """Write an n-gram shard. Return its counts and the lower-order suffix and prefix counts."""
    hashes, ngrams, sums = _sum_by_hash(
        hash_rows(columns[:length]), columns[:length], columns[length:]
    )
    write_shard(folder, shard_bits, hashes, sums)
    if length == 1:
        return sums[0], []
    # A run of BOS tokens is a valid context but never occurs as an n-gram.
    is_observed = sums[0] > 0
    ngrams, counts = [column[is_observed] for column in ngrams], sums[0][is_observed]
    ones = np.ones(len(counts), np.uint8)
    zeros = np.zeros(len(counts), np.uint8)
    continuation_counts = [ones, zeros, zeros, zeros, zeros]
    context_counts = [zeros, counts, counts == 1, counts == 2, counts > 2]
    return counts, [
        _aggregate_and_pack(ngrams[1:], continuation_counts, shard_bits),
        _aggregate_and_pack(ngrams[:-1], context_counts, shard_bits),
    ]


def _aggregate_and_pack(
    ngrams: Columns, counts: Columns, shard_bits: int
) -> pa.RecordBatch:
    hashes, ngrams, sums = _sum_by_hash(hash_rows(ngrams), ngrams, counts)
    shards = shard_for_hashes(hashes, shard_bits)
    token_sort_idx = np.argsort(ngrams[0])
    sort_idx = token_sort_idx[np.argsort(shards[token_sort_idx], kind="stable")]
    return pack(shards[sort_idx], [column[sort_idx] for column in (*ngrams, *sums)])


def _sum_by_hash(
    hashes: np.ndarray, keys: Columns, counts: Columns
) -> tuple[np.ndarray, Columns, Columns]:
    """Group by hash and return the sorted distinct hashes, their keys and their summed counts."""
    sort_idx = np.argsort(hashes)
    starts = run_bounds(hashes[sort_idx])[:-1]
    unique_idx = sort_idx[starts]
    sums = [
        downcast_ints(np.add.reduceat(column[sort_idx], starts, dtype=np.uint64))
        for column in counts
    ]
    return hashes[unique_idx], [column[unique_idx] for column in keys], sums
