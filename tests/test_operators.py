"""Test the distributed operators against brute-force implementations in plain Python."""

import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    floor,
    lit,
    spark_partition_id,
    when,
)

from starledger.operators import overlaps
from starledger.operators.components import connected_components
from starledger.operators.quantiles import values_at_ranks
from starledger.operators.ranking import rank_all
from starledger.quality.dump_audits import compute_fingerprints
from tests.builders import columns
from tests.comparing import collect_sorted_rows, settings


def make_pairs_df(spark, pairs, first_col, second_col):
    return columns(spark, **dict(zip((first_col, second_col), map(list, zip(*pairs)))))


def expand_overlaps_to_duplicates(result):
    """Assert that representative pairs are unique and expand them to owners of duplicate sets."""
    owners_by_representative = defaultdict(list)
    for owner, representative in collect_sorted_rows(result.owners, "owner", "leader"):
        owners_by_representative[representative].append(owner)
    representative_pairs = collect_sorted_rows(result.pairs)
    assert len({frozenset(pair[:2]) for pair in representative_pairs}) == len(
        representative_pairs
    )
    return {
        (min(a, b), max(a, b)): shared
        for left, right, shared in representative_pairs
        for a, b in itertools.product(
            owners_by_representative[left], owners_by_representative[right]
        )
        if a != b
    }


def test_rank_all_numbers_rows_across_partitions(spark):
    values = random.Random(0).sample(range(10**6), 2000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = rank_all(columns(spark, value=values), [desc("value")])
    assert collect_sorted_rows(ranked_df, "rank", "value") == list(
        enumerate(sorted(values, reverse=True), 1)
    )


def test_values_at_ranks_match_sorted_groups(spark):
    rng = random.Random(0)
    choices = [None, -(2**63), 2**63 - 1, *range(-40, 40), *range(0, 10**9, 10**8)]
    rows = [
        (int(rng.expovariate(0.5)), rng.choice(choices), rng.randint(1, 3))
        for _ in range(600)
    ]
    groups = defaultdict(list)
    for group, value, weight in rows:
        if value is not None:
            groups[group] += [value] * weight
    expected = [
        (
            group,
            min(values),
            sorted(values)[math.ceil(len(values) / 2) - 1],
            max(values),
        )
        for group, values in sorted(groups.items())
    ]

    input_df = columns(
        spark, **dict(zip(["group", "value", "times"], map(list, zip(*rows))))
    )
    ranks = {
        "least": lambda _: lit(1),
        "median": lambda n: ceil(n / 2),
        "most": lambda n: n,
    }
    result_df = values_at_ranks(
        input_df, ["group"], "value", ranks, "times", bucket_width=16
    )
    assert collect_sorted_rows(result_df) == expected


def test_components_span_long_chains_and_large_stars(spark):
    nodes = [f"n{i}" for i in random.Random(0).sample(range(10**6), 900)]
    chain = nodes[:500]
    star = nodes[500:899]
    isolated = nodes[899]
    edges = [
        *itertools.pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        (isolated, isolated),
    ]
    result_df = connected_components(make_pairs_df(spark, edges * 2, "left", "right"))
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(group)) for group in (chain, star) for node in group
    )


@pytest.mark.parametrize("min_shared", [2, 3, 4])
def test_overlaps_match_brute_force_pairwise_comparison(spark, monkeypatch, min_shared):
    monkeypatch.setattr(overlaps, "OWNERS_PER_GRID_LINE", 7)
    rng = random.Random(min_shared)
    sets = {
        owner: {int(rng.expovariate(0.2)) for _ in range(rng.randint(1, 9))}
        for owner in range(90)
    }
    sets |= {100 + i: sets[i % 3] | {1000 + i} for i in range(12)}
    expected = {
        (a, b): len(sets[a] & sets[b])
        for a, b in itertools.combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= min_shared
    }

    memberships = [(owner, item) for owner, items in sets.items() for item in items]
    result = overlaps.find_overlaps(
        make_pairs_df(spark, memberships, "owner", "item"), min_shared
    )
    assert expand_overlaps_to_duplicates(result) == expected


@pytest.mark.parametrize("once_per", [None, "kind"])
def test_overlaps_are_exact_with_skewed_owners(spark, monkeypatch, once_per):
    monkeypatch.setattr(overlaps, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(overlaps, "MEETINGS_PER_CELL", 40)
    rng = random.Random(0)
    items = list(itertools.product(range(40), range(5)))
    sets = [set(rng.sample(items, 180)) for _ in range(2)]
    sets += [set(rng.sample(items[:25], rng.randint(3, 9))) for _ in range(40)]
    sets += sets[2:6]
    expected = {}
    for a, b in itertools.combinations(range(len(sets)), 2):
        shared = {item[0] if once_per else item for item in sets[a] & sets[b]}
        expected |= {(a, b): len(shared)} if len(shared) >= 3 else {}

    memberships_df = spark.createDataFrame(
        [
            (owner, item)
            for owner, owner_items in enumerate(sets)
            for item in owner_items
        ],
        "owner int, item struct<kind: int, variant: int>",
    )
    assert (
        expand_overlaps_to_duplicates(
            overlaps.find_overlaps(memberships_df, 3, once_per=once_per)
        )
        == expected
    )


def test_each_task_counts_pairs_for_at_most_one_grid_cell(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "MEETINGS_PER_CELL", 4000)
    # All owners share three items. Two more, shared with adjacent owners, make each set distinct.
    items = array(lit(-1), lit(-2), lit(-3), "id", col("id") + 1)
    memberships_df = spark.range(600).select("id", explode(items)).toDF("owner", "item")
    pairs_df = overlaps.find_overlaps(memberships_df, 3).pairs
    partition_sizes = [
        size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 * 599 // 2
    assert max(partition_sizes) < 1.5 * overlaps.MEETINGS_PER_CELL


def test_overlaps_scale_linearly_with_hot_items_and_duplicate_sets(spark):
    # Pairing all owners of an item would take 5 * 10^9 steps here.
    owner = col("id")
    third_item = when(owner < 50_000, lit(-3)).otherwise(floor(owner / 2))
    items = array(lit(-1), lit(-2), third_item)
    memberships_df = spark.range(100_000).select(owner, explode(items))
    _, pairs_df = overlaps.find_overlaps(memberships_df.toDF("owner", "item"), 3)
    assert pairs_df.count() == 1 + 25_000


def test_fingerprints_ignore_line_order_but_not_duplicate_lines(spark):
    contents = {
        "original": ["x", "y"],
        "reordered": ["y", "x"],
        "x twice": ["x", "x", "y"],
        "y twice": ["x", "y", "y"],
        "joined": ["xy"],
        "blank": [""],
        "empty": [],
        "also empty": [],
    }
    lines = [(path, text) for path, texts in contents.items() for text in texts]
    result_df = compute_fingerprints(
        columns(spark, file_path=list(contents)),
        make_pairs_df(spark, lines, "file_path", "line"),
    )

    def find_copies(path):
        return [
            other
            for other in contents
            if sorted(contents[other]) == sorted(contents[path])
        ]

    assert collect_sorted_rows(
        result_df, "file_path", "line_count", "first_copy", "copies"
    ) == sorted(
        (path, len(texts), min(find_copies(path)), len(find_copies(path)))
        for path, texts in contents.items()
    )
    assert result_df.select("fingerprint").distinct().count() == 6
