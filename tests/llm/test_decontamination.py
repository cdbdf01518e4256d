"""Test that the prefix join finds the same benchmark passages as a brute-force search."""

import math
import re

import pytest

from starledger.llm import decontamination, jobs, plain_sql
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The benchmark items are synthetic.
BENCHMARK_ITEM = (
    "Which of these 12 rivers flows through Köln before it reaches the North Sea coast?"
)
BENCHMARK_ITEMS = [
    *[
        (9, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (2, "two, words"),
        (3, "ONE"),
        (4, "again " * 12),
    ],
    *[(5, None), (6, "?!"), (None, "no id here"), (7, "a short item of six words")],
    *((20 + n, generate_text(("item", n), 12, 4)) for n in range(6)),
]
DOCUMENTS = [
    (
        1,
        f"Intro. {BENCHMARK_ITEM.replace('Which', 'WHICH').replace(' ', ' -- ')} Outro.",
    ),
    (2, " ".join(BENCHMARK_ITEM.split()[3:13])),
    (3, " ".join(BENCHMARK_ITEM.split()[3:12])),
    (4, BENCHMARK_ITEM.replace("Köln", "KÖLN")),
    (5, "here is a short item of six words and a short item of six"),
    (6, generate_text("few words", 6000, 4)),
]


def brute_force_contamination(rows, containment):
    windows = set()
    for item_id, text in BENCHMARK_ITEMS:
        words = tuple(split_words(text, WORD_PATTERN))
        starts = range(max(len(words) - 9, 1) if words else 0)
        windows |= {(item_id, words[start : start + 10]) for start in starts}
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = (
            tuple(split_words(text, WORD_PATTERN)),
            set(),
            set(),
        )
        for item_id, window in windows:
            shingle_size = min(3, len(window))
            offsets = range(len(window) - shingle_size + 1)
            doc_shingles = list(zip(*(words[shift:] for shift in range(shingle_size))))
            window_shingles = [
                window[offset : offset + shingle_size] for offset in offsets
            ]
            for start in range(len(words) - len(window) + 1):
                overlap = sum(
                    map(
                        tuple.__eq__,
                        window_shingles,
                        doc_shingles[start : start + len(window_shingles)],
                    )
                )
                if overlap >= math.ceil(containment * len(window_shingles)):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


@pytest.mark.parametrize("containment, broadcast_bytes", [(1.0, 4000), (0.6, 10**6)])
def test_contamination_matches_brute_force(spark, containment, broadcast_bytes):
    rows = DOCUMENTS + make_edge_case_rows()
    result_df = decontamination.detect_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        10,
        containment,
        broadcast_bytes,
    )
    actual = collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids")
    assert_same_rows(actual, brute_force_contamination(rows, containment))


def test_empty_benchmark_produces_no_matches(spark):
    result_df = decontamination.detect_contamination(
        make_documents_df(spark, DOCUMENTS), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result_df, "n_hit", "item_ids", "spans") == [
        (0, [], [])
    ] * len(DOCUMENTS)


def test_word_extraction_splits_on_and_lowercases_only_ascii(spark):
    texts = [
        f"Ab{chr(code_point)}Cd".encode()
        for code_point in [*range(0x250), 0x3A3, 0x212A, 0x10400]
    ]
    # Include deliberately invalid UTF-8.
    texts += [b"Ab\x80Cd", b"Ab \xff\xfe I", b"Ab\xc3", b"Ab\xe2 Cd", b"", None]
    raw_df = spark.createDataFrame(list(enumerate(texts)), "number int, bytes binary")
    words_df = raw_df.withColumn("text", raw_df.bytes.cast("string")).select(
        "number", decontamination._extract_words()
    )
    assert [words for _, words in collect_sorted_rows(words_df)] == [
        (
            None
            if text is None
            else split_words(text.decode(errors="replace"), WORD_PATTERN)
        )
        for text in texts
    ]


def test_word_extraction_avoids_regex_ranges_and_uses_ascii_fast_path(spark):
    plan = get_physical_plan(
        make_documents_df(spark, DOCUMENTS).select(decontamination._extract_words())
    )
    (separators,) = re.findall(r"\[\^(.*?)\]\+", plan)
    assert "-" not in separators
    assert re.search(r"THEN lower\(text#\d+\) ELSE translate", plan)


def test_sample_documents_match_reference_query(spark, sample_tables):
    result_df = jobs.benchmark_contamination(spark, sample_tables)
    query = plain_sql.BENCHMARK_CONTAMINATION
    assert_matches_sql(result_df, query, sample_tables, "documents", "benchmark")
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
