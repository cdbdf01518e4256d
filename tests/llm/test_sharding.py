"""Jump hashing matches the published algorithm, and slots are contiguous within each shard."""

from collections import Counter

import numpy as np
import pytest

from starledger.llm import jobs, sharding
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, read_sample_rows

KEYS = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    sizes = Counter(shard for shard, _ in assignments)
    assert set(assignments) == {
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    }


@pytest.mark.parametrize("shards", [1, 2, 24, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = [0, 2**64 - 1, *KEYS[:500].tolist()]
    expected = [reference_jump_hash(key, shards) for key in keys]
    assert sharding.jump_hash(np.array(keys, np.uint64), shards).tolist() == expected


def test_shards_are_balanced_and_keys_move_only_to_new_shard():
    before = sharding.jump_hash(KEYS, 24)
    after = sharding.jump_hash(KEYS, 25)
    assert set(after[before != after]) == {24}
    assert np.allclose(np.bincount(after), len(KEYS) / 25, rtol=0.1)


def test_slots_are_contiguous_with_hot_key_and_independent_of_row_order(spark):
    rows = [
        (n if n % 3 else 7, f"text {n}") for n in range(600)
    ] + make_edge_case_rows()
    documents_df = make_documents_df(spark, rows)
    assigned_df = sharding.assign_shards(documents_df, 5)
    assert collect_sorted_rows(
        assigned_df.drop("shard", "slot")
    ) == collect_sorted_rows(documents_df.drop("shard", "slot"))
    assert_contiguous_slots(collect_sorted_rows(assigned_df, "shard", "slot"))
    reassigned_df = sharding.assign_shards(make_documents_df(spark, rows[::-1]), 5)
    assert collect_sorted_rows(
        reassigned_df, "doc_id", "shard", "slot"
    ) == collect_sorted_rows(assigned_df, "doc_id", "shard", "slot")


def test_resharding_matches_reported_moves(spark, tmp_path):
    df = spark.range(300).toDF("doc_id")
    assignments = []
    for num_shards in (3, 5):
        sharding.write_shards(df, str(tmp_path / str(num_shards)), num_shards)
        assignments.append(
            collect_sorted_rows(
                spark.read.parquet(str(tmp_path / str(num_shards))), "doc_id", "shard"
            )
        )
    moves = [
        (*old, new[1]) for old, new in zip(*assignments, strict=True) if old != new
    ]
    assert collect_sorted_rows(sharding.find_shard_moves(df, 3, 5)) == moves and {
        row[2] for row in moves
    } == {3, 4}


def test_sample_documents_populate_all_shards(spark, sample_tables):
    assignments = jobs.shard_assignment(spark, sample_tables).collect()
    texts = dict(read_sample_rows(sample_tables, "documents", "doc_id", "text"))
    assert_contiguous_slots([(row.shard, row.slot) for row in assignments])
    assert {row.shard for row in assignments} == set(range(24)) and len(
        assignments
    ) == len(texts)
    for row in assignments:
        assert row.grown_shard in (row.shard, 24)
        assert row.size == len(texts[row.doc_id].encode()) + 8
