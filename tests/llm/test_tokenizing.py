"""Per-word encoding matches full-text encoding while passing few words to the tokenizer.

All texts in this file, including the corrupted one, are synthetic.
"""

import os
import random
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from starledger.llm import jobs, tokenizing


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)))


def assert_word_and_text_encodings_match(encoder, texts):
    assert all(
        map(np.array_equal, encoder.encode_words(texts), encoder.encode_texts(texts))
    )


def test_plain_word_is_encoded_once_regardless_of_case_and_punctuation(
    tokenizer, monkeypatch
):
    tokenizer_spy = Mock(wraps=tokenizer)
    monkeypatch.setattr(tokenizing, "Tokenizer", Mock(from_str=lambda _: tokenizer_spy))
    text = "käse Käse KÄSE käse, Käse, KÄSE,"
    ids, _ = tokenizing.Encoder(tokenizer.to_str()).encode_words(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    batch_inputs = [
        word
        for call in tokenizer_spy.encode_batch_fast.mock_calls
        for word in call.args[0]
    ]
    assert "".join(batch_inputs) == ","
    assert tokenizer_spy.model.tokenize.call_count == 1


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_encodings_match_on_random_text_as_cache_fills(tokenizer, monkeypatch, kind):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 500)
    edge_cases = [
        "J\u030c",
        "e\u0301",
        "İ",
        "ΟΣ",
        "漢",
        "\u2003",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    parts = [*map(chr, range(256)), *edge_cases, "<|ENDOFTEXT|>", *" .,!?)Ab " * 20]
    rng = random.Random(0)
    encoder = tokenizing.Encoder(tokenizer.to_str())
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=60)) for _ in range(500)]
        assert_word_and_text_encodings_match(
            encoder, pa.array([*texts, None, *parts], kind)
        )
    assert_word_and_text_encodings_match(encoder, pa.array([None, "", " "], kind))
    assert_word_and_text_encodings_match(
        encoder, pa.array([b"Caf\xe9, \xc3 ok\xc3."]).view(pa.string())
    )


def test_encodings_match_with_custom_normalizer_or_added_tokens(tokenizer):
    cased_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    cased_tokenizer.normalizer = normalizers.NFD()
    tokenizer.add_special_tokens(["Käse,"])
    for variant in cased_tokenizer, tokenizer:
        assert_word_and_text_encodings_match(
            tokenizing.Encoder(variant.to_str()), pa.array(["Käse, käse"])
        )
