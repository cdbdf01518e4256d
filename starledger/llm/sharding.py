"""Shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Adding
shards moves only the rows assigned to the new shards, the minimum needed to keep them balanced.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from starledger.operators.ranking import rank_all
from starledger.sources.workers import ship_package

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard for each 64-bit key. Vectorized; takes about ln(num_shards) iterations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _MULTIPLIER + 1
        next_shards = (shard_ids[active_indices] + 1) * (2**31 / ((state >> 33) + 1))
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard id for a key column. Keys are hashed as strings; null is a valid key."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(SparkSession.active())

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(col(key).cast("string")))


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard), replacing any columns with those names.

    Slots are contiguous from 0, in a pseudorandom order that is set by `seed` and independent of
    partitioning. Rows with the same key get adjacent slots in read order. Neither a shard nor a
    key has to fit in a single task. Empty input produces empty output.
    """
    key_str = col(key).cast("string")
    keyed_df = df.select(
        struct("*").alias("row"),
        shard_for_key(key, num_shards).alias("shard"),
        xxhash64(lit(seed), key_str).alias("lot"),
        key_str.alias("key"),
        monotonically_increasing_id().alias("read_as"),
    )
    ranked_df = rank_all(keyed_df, ["shard", "lot", "key", "read_as"])
    min_ranks_df = broadcast(
        ranked_df.groupBy("shard").agg(F.min("rank").alias("first"))
    )
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return ranked_df.join(min_ranks_df, "shard").select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        (col("rank") - col("first")).alias("slot"),
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Assign shards and write Parquet to the new directory `path`, partitioned by shard."""
    sharded_df = assign_shards(df, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(path)


def find_shard_moves(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return (key, shard, grown_shard) for rows that move when resharding to `new_num_shards`."""
    assignments_df = df.select(
        key,
        shard_for_key(key, num_shards).alias("shard"),
        shard_for_key(key, new_num_shards).alias("grown_shard"),
    )
    return assignments_df.filter(col("shard") != col("grown_shard"))
