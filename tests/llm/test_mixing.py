"""Source mixing is deterministic and meets its token targets, overall and in every prefix."""

from collections import Counter, defaultdict

import pytest

from starledger.llm import jobs, mixing
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import read_sample_rows, split_words

WEIGHTS = {"big": 1, "mid": 2, "tiny": 3, None: 1, "blank": 2, "muted": 0}
ROWS = [
    *((n, "big", 20 + n % 50) for n in range(300)),
    *((300 + n, "mid", 90) for n in range(50)),
    *[(400, "tiny", 7), (400, "tiny", 7), (None, "tiny", 11), (401, "tiny", None)],
    *[
        (402, None, 5000),
        (403, "blank", 0),
        (403, "blank", 0),
        (404, "muted", 9),
        (405, "new", 9),
    ],
]
BLOCK_TOKENS = 32


def compute_token_targets(sizes, weights):
    targets = dict.fromkeys(sizes, 0)
    remaining_tokens = sum(sizes.values())
    remaining_weight = sum(weights.values())
    for source in sorted(
        filter(weights.get, weights), key=lambda key: sizes[key] / weights[key]
    ):
        targets[source] = min(
            3 * sizes[source], remaining_tokens * weights[source] / remaining_weight
        )
        remaining_tokens = remaining_tokens - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def assert_meets_targets(usage_df, rows, weights):
    sizes, sampled_tokens = Counter(), Counter()
    for _, source, size in rows:
        sizes[source] += size or 0
    targets = compute_token_targets(sizes, weights)
    usage_rows = usage_df.collect()
    assert Counter((row.doc_id, row.source, row.size) for row in usage_rows) == Counter(
        (doc_id, source, size or 0) for doc_id, source, size in rows
    )
    for row in usage_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[source] - targets[source]) <= 0.5 + 1e-6 for source in sizes
    )


def run_mix_sources(spark, rows, partitions=2):
    sizes_df = spark.createDataFrame(rows, "doc_id bigint, source string, size int")
    weights_df = spark.createDataFrame(
        list(WEIGHTS.items()), "source string, weight int"
    )
    return mixing.mix_sources(
        sizes_df.coalesce(partitions), weights_df.coalesce(1), block_tokens=BLOCK_TOKENS
    )


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix_sources(spark, ROWS)


def test_each_source_meets_token_target(mix):
    assert_meets_targets(mix.usage(), ROWS, WEIGHTS)


def test_slots_contain_full_blocks_and_every_prefix_has_target_proportions(mix):
    slots = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "place").collect():
        assert 0 <= piece.first_token < piece.first_token + piece.n_tokens <= piece.size
        assert piece.place == sum(previous.n_tokens for previous in slots[piece.slot])
        slots[piece.slot].append(piece)
    assert list(slots) == list(range(len(slots)))
    assert all(
        len({piece.source for piece in pieces}) == 1 for pieces in slots.values()
    )

    slot_sources = [pieces[0].source for pieces in slots.values()]
    partial_block_sources = [
        last.source
        for *_, last in slots.values()
        if last.place + last.n_tokens != BLOCK_TOKENS
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))
    totals = Counter(slot_sources)
    running_counts = Counter()
    for count, source in enumerate(slot_sources, start=1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - count * totals[name] / len(slot_sources)) < 4
            for name in totals
        )


def test_mix_is_independent_of_row_order(spark, mix):
    assert collect_sorted_rows(
        run_mix_sources(spark, ROWS[::-1], partitions=3).pieces
    ) == collect_sorted_rows(mix.pieces)


def test_sample_sources_meet_weighted_targets(spark, sample_tables):
    documents = read_sample_rows(sample_tables, "documents", "doc_id", "source", "text")
    rows = [
        (doc_id, source, len(split_words(text))) for doc_id, source, text in documents
    ]
    weights = {
        name: n % 3 + 1 for n, name in enumerate(sorted({row[1] for row in rows}))
    }
    assert_meets_targets(jobs.source_mix(spark, sample_tables), rows, weights)
