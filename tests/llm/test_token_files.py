"""Round-trip tests for Simple-8b encoding and token files."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from starledger.llm import jobs, simple8b, token_files
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.comparing import settings as session_settings
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def build_expected_stream(rows, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: [(v is not None, v) for v in row]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


def reference_simple8b_encode(values):
    while values:
        for selector, (count, width) in enumerate(
            zip(simple8b.COUNTS, simple8b.WIDTHS.tolist())
        ):
            if len(values) >= count and max(values[:count]) < 2**width:
                yield selector << 60 | sum(
                    v << i * width for i, v in enumerate(values[:count])
                )
                values = values[count:]
                break


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 400)), max_size=12),
    st.integers(0),
)
def test_any_bit_width_round_trips_and_blocks_decode_independently(runs, seed):
    rng = np.random.default_rng(seed)
    parts = [
        rng.integers(2**width, size=count, dtype=np.uint64) for width, count in runs
    ]
    values = np.concatenate([np.empty(0, np.uint64), *parts])
    words, block_sizes = simple8b.encode(values)
    assert np.array_equal(simple8b.decode(words), values)
    for block_index, block in enumerate(np.split(words, np.cumsum(block_sizes))):
        start = block_index * simple8b.BLOCK_VALUES
        assert np.array_equal(
            simple8b.decode(block), values[start : start + simple8b.BLOCK_VALUES]
        )


def test_encoding_matches_greedy_reference():
    values = [0] * 365 + [int(2 ** (n / 10)) - 1 for n in range(600)]
    assert simple8b.encode(np.array(values))[0].tolist() == list(
        reference_simple8b_encode(values)
    )


def test_value_wider_than_60_bits_is_escaped():
    words, _ = simple8b.encode(np.array([2**63 + 5], np.uint64))
    assert words.tolist() == [8, 15 << 60 | 5]


@pytest.mark.parametrize(
    "name, by_word", [(jobs.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_in_id_order_across_files(
    spark, tmp_path, name, by_word
):
    rows = (
        [(50 - n, generate_text(n, 200)) for n in range(60)]
        + make_edge_case_rows()
        + [(70, "a<|endoftext|> b")]
    )
    path = str(tmp_path / "a corpus [1]")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write_tokens(
            make_documents_df(spark, rows), path, get_tokenizer_path(name), 7, by_word
        )
    expected = list(build_expected_stream(rows, name, 7))
    assert len(os.listdir(f"{path}/tokens")) > 1
    assert_same_rows(
        collect_sorted_rows(token_files.read_tokens(spark, path)), expected
    )
    filtered_df = token_files.read_tokens(spark, path, col("doc_id").isin(3, 17))
    assert collect_sorted_rows(filtered_df) == [
        row for row in expected if row[0] in (3, 17)
    ]


def test_empty_corpus_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    args = (
        make_documents_df(spark, []),
        str(tmp_path / "corpus"),
        get_tokenizer_path(jobs.TOKENIZER),
        1,
    )
    token_files.write_tokens(*args)
    assert token_files.read_tokens(spark, args[1]).isEmpty()
    with pytest.raises(FileExistsError):
        token_files.write_tokens(*args)


def test_invalid_file_format_is_rejected(tmp_path):
    (tmp_path / "other").write_bytes(bytes(64))
    with pytest.raises(ValueError, match="no token file"):
        token_files.read_range(f"file:{tmp_path}/other", 0, 0)


def test_sample_token_ids_match_tokenizer_output(spark, sample_tables):
    rows = read_sample_rows(sample_tables, "documents", "doc_id", "text")
    stream = build_expected_stream(rows, jobs.TOKENIZER, jobs.END_ID)
    expected = [(*row[:3], zlib.crc32(row[3])) for row in stream]
    assert collect_sorted_rows(jobs.packed_token_ids(spark, sample_tables)) == expected
