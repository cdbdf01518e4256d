"""Utilities for handling skewed keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

# Groups with at most this many rows are always processed in a single task.
ROWS_PER_TASK = 25_000
# Row limit for broadcasting a narrow table (a few numeric columns).
MAX_BROADCAST_ROWS = 1_000_000

_SLOTS = 2**14
# Cap on the task count. Larger workloads exceed the per-task target instead.
_MAX_TASKS = 100_000

Transform = Callable[[DataFrame], DataFrame]


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup with few rows per key, allowing skew join optimization.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits skewed join partitions across tasks. It only splits them if neither the preceding nor
    the following operator shares the join's partitioning, as an aggregate on the same key would.
    Adding the key's hash to the join keys gives the join a distinct partitioning.
    """
    key_hash = F.hash(*on)
    left = df.withColumn("_hash", key_hash)
    right = lookup.withColumn("_hash", key_hash)
    return left.join(right, ["_hash", *on], how).drop("_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is within the limit."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def apply_by_group_size(
    df: DataFrame,
    key_cols: Sequence[str],
    default_transform: Transform,
    skew_transform: Transform,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Apply `skew_transform` to split skewed groups and the cheap `default_transform` to the rest.

    Both transforms must give the same result for any group. Skew is detected by counting rows in
    a fixed number of hash slots, which takes one scan of the key and a minimal shuffle. A slot is
    skewed if it exceeds `rows_per_task` and holds several times an even share of the rows.
    """
    slot = pmod(xxhash64(*key_cols), lit(_SLOTS))
    counts = df.groupBy(slot).count()
    large_slots = dict(counts.filter(col("count") > rows_per_task).collect())
    rows_per_slot = sum(large_slots.values()) / _SLOTS
    skewed_slots = [
        slot_id for slot_id, count in large_slots.items() if count > 3 * rows_per_slot
    ]
    if not skewed_slots:
        return default_transform(df)
    is_skewed = slot.isin(skewed_slots)
    return default_transform(df.filter(~is_skewed)).unionByName(
        skew_transform(df.filter(is_skewed))
    )


def estimate_task_count(df: DataFrame, total_work: float, per_task: int) -> int:
    """Estimate the task count that targets `per_task` units of work each and uses all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(min(math.ceil(total_work / per_task), _MAX_TASKS), cores)


def repartition_for_parallelism(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition small, compute-heavy input with an explicit count to prevent AQE coalescing."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *key_cols)
