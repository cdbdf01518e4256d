"""An exact set similarity join on minimum overlap that avoids shuffling all candidate pairs.

Pairing all owners of each item is quadratic in the highest item frequency. Three optimisations
reduce that cost without losing any pairs:

- Items with a single owner are dropped. Owners whose remaining sets are identical are deduplicated,
  and only the smallest owner is compared, as the group's representative (`leader`).
- Two sets that share k items must share one that is not among the k - 1 most frequent of either
  (the prefix filter of Chaudhuri, Ganti and Kaushik, ICDE 2006). Those frequent items form a set's
  `tail`, and an item in both owners' tails never generates a candidate pair.
- Owners are hashed into blocks, and each pair of blocks maps to a cell in a triangular grid. The
  full overlap of two owners is counted within their cell, so the caller can filter or rank pairs
  before any are shuffled.
"""

import math
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_union,
    bit_count,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

from starledger.functions.digests import multiset_fingerprint, bit
from starledger.functions.measures import or_zero
from starledger.operators.ranking import top_per_group
from starledger.operators.skew import ROWS_PER_TASK, lookup_join, estimate_task_count
from starledger.sources.scratch import materialize

# The block count is chosen to meet these targets for co-occurrences per cell and for one item's
# owners per block. A task keeps a counter for every candidate pair in its cell.
MEETINGS_PER_CELL = 500_000
OWNERS_PER_GRID_LINE = 2_000
# Stop items are encoded as a bitmask in a single integer.
MAX_STOP_ITEMS = 63

_CELL_COLUMNS = ("task", "x", "y")


class Overlaps(NamedTuple):
    """The result of `find_overlaps`.

    `owners` has (owner, leader, twins, size), where `leader` represents a group of identical sets
    and `twins` is the number of owners in that group.
    `pairs` has one (left, right, shared) row per pair of representatives with enough overlap, and
    is recomputed on each read. A representative of multiple owners is also paired with itself.
    """

    owners: DataFrame
    pairs: DataFrame


def find_overlaps(
    members: DataFrame,
    min_shared: int,
    muted: Sequence = (),
    once_per: str | None = None,
) -> Overlaps:
    """Find pairs of sets sharing at least `min_shared` items, given distinct (owner, item) rows.

    The most frequent items can be passed in `muted` as stop items. They count towards the overlap
    but generate no candidates, so the caller must handle pairs that share only stop items.
    Alternatively, for struct items, `once_per` names a field whose distinct values are counted.
    """
    if min_shared < 2 or len(muted) > MAX_STOP_ITEMS:
        raise ValueError(
            f"min_shared must be at least 2, with at most {MAX_STOP_ITEMS} muted items"
        )
    if muted and once_per:
        raise ValueError("muted items cannot be counted by a field")
    item_counts = (
        members.groupBy("item")
        .agg(count("*").alias("weight"))
        .filter(col("weight") > 1)
    )
    weighted = materialize(lookup_join(members, item_counts, ["item"]))
    owners = materialize(_group_identical_sets(weighted, min_shared, once_per))
    representatives = owners.filter(col("owner") == col("leader"))
    postings = materialize(
        _build_postings(weighted, representatives, min_shared - 1, muted)
    )

    pairs = representatives.filter(col("twins") > 1).select("owner", "leader", "size")
    for cell_postings in _partition_into_cells(postings):
        pair_counts = _count_shared_items(
            _find_cooccurrences(cell_postings), min_shared - 1, once_per
        )
        pairs = pairs.union(pair_counts.filter(col("shared") >= min_shared))
    return Overlaps(owners, pairs.toDF("left", "right", "shared"))


def _group_identical_sets(
    weighted: DataFrame, min_size: int, once_per: str | None
) -> DataFrame:
    size = count_distinct(col("item")[once_per]) if once_per else count("*")
    sets = weighted.groupBy("owner").agg(
        size.alias("size"), multiset_fingerprint("item").alias("content")
    )
    eligible_sets = sets.filter(col("size") >= min_size)
    groups = eligible_sets.groupBy("content").agg(
        F.min("owner").alias("leader"), count("*").alias("twins")
    )
    return lookup_join(eligible_sets, groups, ["content"]).select(
        "owner", "leader", "twins", "size"
    )


def _build_postings(
    weighted: DataFrame, representatives: DataFrame, tail_length: int, muted: Sequence
) -> DataFrame:
    """Return each representative's non-stop items with its set `size`, `tail` and stop item `mask`."""
    stop_pos = (
        array_position(lit(list(muted)), col("item")).cast("int") if muted else lit(0)
    )
    top_items = top_per_group(
        weighted, ["owner"], [desc("weight"), desc("item")], tail_length
    )
    tail = collect_list(when(stop_pos == 0, col("item"))).alias("tail")
    set_info = (
        top_items.groupBy("owner")
        .agg(tail)
        .join(representatives.select("owner", "size"), "owner")
    )
    masks = (
        weighted.filter(stop_pos > 0)
        .groupBy("owner")
        .agg(bit_or(bit(stop_pos)).alias("mask"))
    )
    set_info = set_info.join(masks, "owner", "left").fillna({"mask": 0})
    postings = lookup_join(
        weighted.filter(stop_pos == 0).drop("weight"), set_info, ["owner"]
    )
    return postings.withColumn("in_tail", array_contains("tail", col("item")))


def _partition_into_cells(postings: DataFrame) -> list[DataFrame]:
    """Distribute postings to the cells where they co-occur, as DataFrames with disjoint owner pairs.

    An owner with more rows than an average block would skew its cells. Such owners get negative
    block ids, whose cells are instead partitioned by item and aggregated afterwards.
    """
    prefix_count = count_if(~col("in_tail"))
    owner_count = count("*")
    pair_count = prefix_count * (owner_count - (prefix_count + 1) / 2)
    item_stats = postings.groupBy("item").agg(
        pair_count.alias("meetings"),
        owner_count.alias("owners"),
        F.max("size").alias("size"),
    )
    summary = item_stats.filter(col("meetings") > 0).agg(
        F.sum("meetings"), F.sum("owners"), F.max("owners"), F.max("size")
    )
    total_pairs, total_rows, max_owners, max_set_size = (
        value or 0 for value in summary.first()
    )
    parallelism = postings.sparkSession.sparkContext.defaultParallelism
    num_cells = max(math.ceil(total_pairs / MEETINGS_PER_CELL), parallelism)
    num_blocks = math.ceil(
        max(math.sqrt(2 * num_cells), max_owners / OWNERS_PER_GRID_LINE)
    )

    skew_limit = max(total_rows // num_blocks, ROWS_PER_TASK)
    bucket = pmod(F.hash("owner"), lit(num_blocks))
    block = when(col("size") > skew_limit, -1 - bucket).otherwise(bucket)
    cell_postings = _replicate_to_cells(postings.withColumn("block", block))
    # Assign cells to tasks explicitly: hash collisions would overload some tasks, more so as cells increase.
    num_tasks = estimate_task_count(
        cell_postings, num_blocks * (num_blocks + 1) // 2, per_task=1
    )
    cell_id = shiftright(col("y").cast("bigint") * (col("y") + 1), 1) + col("x")
    cell_postings = cell_postings.withColumn(
        "task", pmod(cell_id, lit(num_tasks)).cast("int")
    )
    unskewed = cell_postings.filter(col("x") >= 0).repartitionById(num_tasks, "task")
    return (
        [unskewed, cell_postings.filter(col("x") < 0)]
        if max_set_size > skew_limit
        else [unskewed]
    )


def _replicate_to_cells(postings: DataFrame) -> DataFrame:
    """Replicate each posting to the cells (x, y) pairing its block with blocks containing its item."""
    block, in_tail = col("block"), col("in_tail")
    item_blocks = postings.groupBy("item").agg(
        collect_set(when(~in_tail, block)).alias("head_blocks"),
        collect_set(when(in_tail, block)).alias("tail_blocks"),
    )
    all_blocks = array_union("head_blocks", "tail_blocks")
    replicated = lookup_join(
        postings, item_blocks.filter(F.size("head_blocks") > 0), ["item"]
    ).withColumn(
        "other", explode(when(in_tail, col("head_blocks")).otherwise(all_blocks))
    )
    return replicated.select(
        least(block, "other").alias("x"),
        greatest(block, "other").alias("y"),
        "item",
        struct("owner", "tail", "mask").alias("holder"),
        "block",
        "in_tail",
    )


def _find_cooccurrences(cell_postings: DataFrame) -> DataFrame:
    """Return a (cell, item, host, guest) row per owner pair and shared item not in both tails."""

    def collect_owners(axis: str, in_tail: bool) -> Column:
        condition = (col("block") == col(axis)) & (col("in_tail") == in_tail)
        return collect_list(when(condition, col("holder")))

    def make_pairing(left: Column, right: Column, is_self_join: Column) -> Column:
        return struct(
            left.alias("hosts"), right.alias("guests"), is_self_join.alias("is_mutual")
        )

    on_diagonal = col("x") == col("y")
    pairings = array(
        make_pairing(
            collect_owners("x", False), collect_owners("y", False), on_diagonal
        ),
        make_pairing(collect_owners("x", False), collect_owners("y", True), lit(False)),
        when(
            ~on_diagonal,
            make_pairing(
                collect_owners("y", False), collect_owners("x", True), lit(False)
            ),
        ),
    )
    key = [*_CELL_COLUMNS, "item"]
    return (
        cell_postings.groupBy(key)
        .agg(pairings.alias("parties"))
        .select(*key, inline("parties"))
        .select(*key, "is_mutual", "guests", explode("hosts").alias("host"))
        .select(*key, "is_mutual", "host", explode("guests").alias("guest"))
        .filter(~col("is_mutual") | (col("host.owner") < col("guest.owner")))
    )


def _count_shared_items(
    cooccurrences: DataFrame, tail_length: int, once_per: str | None
) -> DataFrame:
    """Return (left, right, shared), summing each pair's co-occurrences and tail and mask overlap."""
    if once_per:
        tail_values = array_distinct(
            array_intersect("host.tail", "guest.tail")[once_per]
        )
        value = col("item")[once_per]
        prefix_count = count_distinct(when(~array_contains(tail_values, value), value))
        tail_count = F.size(tail_values)
    else:
        matches = (
            or_zero((get("host.tail", i) == get("guest.tail", j)).cast("int"))
            for i, j in product(range(tail_length), repeat=2)
        )
        prefix_count = count("*")
        tail_count = sum(
            matches, bit_count(col("host.mask").bitwiseAND(col("guest.mask")))
        )
    owner_cols = "host.owner", "guest.owner"
    pair = least(*owner_cols).alias("left"), greatest(*owner_cols).alias("right")
    counts = cooccurrences.groupBy(*_CELL_COLUMNS, *pair).agg(
        (prefix_count + F.max(tail_count)).alias("shared")
    )
    return counts.drop(*_CELL_COLUMNS)
