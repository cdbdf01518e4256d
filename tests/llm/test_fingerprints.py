"""Test that fingerprints are robust to edits and distinguish unrelated texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starledger.llm import fingerprints
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text


def compute_similarity(left, right):
    digests = (fingerprints.fingerprint_bytes(text.encode()) for text in (left, right))
    return fingerprints.compare_fingerprints(*digests)


@settings(deadline=None)
@given(st.text("abc", max_size=90), st.text("abcd", max_size=90))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j]
                if left_char == right_char
                else 1 + min(row[-1], prev_row[j + 1])
            )
    assert fingerprints.edit_distance(left, right) == row[-1]


@pytest.mark.parametrize("words", [60, 700, 40_000])
def test_similarity_decreases_as_more_text_is_replaced(words):
    text = generate_text(1, words)
    unrelated_text = generate_text(2, words)
    midpoint = len(text) // 2
    small_edit_score = compute_similarity(
        text, f"A {text[:midpoint]} new {text[midpoint:]}"
    )
    half_replaced_score = compute_similarity(
        text, text[:midpoint] + unrelated_text[midpoint:]
    )
    assert (
        1
        == compute_similarity(text, text)
        > small_edit_score
        > 0.8
        > half_replaced_score
        > 0.3
    )
    assert compute_similarity(text, unrelated_text) == 0


def test_shared_suffix_of_long_texts_contributes_to_similarity():
    suffix = generate_text("shared", 20_000)
    assert (
        0.3
        < compute_similarity(
            generate_text(1, 20_000) + suffix, generate_text(2, 20_000) + suffix
        )
        < 0.8
    )


@pytest.mark.parametrize("replaced", [0, 1])
def test_both_halves_affect_similarity_with_many_chunk_boundaries(replaced):
    def generate_half(seed):
        # Synthetic text, joined by a window that triggers a chunk boundary at block sizes up to 8192.
        return " the an ".join(generate_text((seed, n), 200) for n in range(600))[
            :375_000
        ]

    halves = [generate_half(0), generate_half(1)]
    text = "".join(halves)
    halves[replaced] = generate_half(2)
    assert len(text) == 750_000
    assert compute_similarity(text, "".join(halves)) == pytest.approx(0.5, abs=0.15)
    _, fine_signature, _ = fingerprints.fingerprint_bytes(text.encode()).split(":")
    assert len(fine_signature) > text.count(" the an ")


def test_only_equal_or_adjacent_block_sizes_are_compared():
    text = generate_text(1, 8000)
    assert compute_similarity(text, text[: len(text) // 2]) > 0.5
    assert compute_similarity(text, text[: len(text) // 8]) == 0


def test_repeated_text_does_not_dominate_similarity():
    text = generate_text(1, 300)
    assert (
        compute_similarity(text + " once more." * 200, text + " once more." * 300) > 0.8
    )


def test_column_functions_match_python_functions(spark):
    fingerprints_df = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "print", fingerprints.fingerprint("text")
    )
    null_col = lit(None).cast("string")
    similarity_df = fingerprints_df.select(
        "doc_id",
        "print",
        *(
            fingerprints.fingerprint_similarity("print", other)
            for other in ("print", null_col)
        ),
    )
    expected = [
        (doc_id, fingerprints.fingerprint_bytes((text or "").encode()), 1.0, None)
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(collect_sorted_rows(similarity_df), expected)
    assert max(len(row[1]) for row in expected) < 768
    assert (
        collect_sorted_rows(
            make_documents_df(spark, []).select(fingerprints.fingerprint("text"))
        )
        == []
    )
