"""Executor-side tokenization of text slices into token ids."""

import functools
import json
import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import batched, chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starledger.llm.tasks import sizes_to_bounds
from starledger.llm.words import as_bytes, index_words

# Maximum number of words in each worker's token id cache.
CACHED_WORDS = 400_000

_TEXTS_PER_CALL = 256

# A "plain" word consists of Latin-1 letters, optionally followed by these punctuation characters.
_PUNCTUATION = '.,!?;:")'
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# CLIP tokenizer preprocessing steps. For a plain word, they only lowercase it, split the letters
# from the punctuation, and map both to the model's byte-level alphabet.
_CLIP_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_CLIP_TOKENS = {"<|startoftext|>", "<|endoftext|>"}


class Encoder:
    """Encodes texts as a flat array of token ids plus the offsets that delimit each text."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cached_words = pa.array([], pa.large_binary())
        self._cached_ids = _to_id_lists([])
        self._knows_plain_words = _uses_clip_preprocessing(json.loads(definition))

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each text as a whole."""
        encoded = self._encode(texts.fill_null(""))
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize word by word, reusing cached ids. The tokenizer must discard whitespace."""
        words, sizes = index_words(texts)
        indices = words.indices.to_numpy()
        counts = np.bincount(indices)
        if self._knows_plain_words:
            parts = _split_trailing_punctuation(words.dictionary)
            encoded = self._look_up(
                parts.dictionary, np.bincount(parts.indices, counts.repeat(2))
            )
            part_ids = encoded.take(parts.indices)
            encoded = pa.LargeListArray.from_arrays(
                part_ids.offsets.to_numpy()[::2], part_ids.values
            )
        else:
            encoded = self._look_up(words.dictionary, counts)
        token_ids = encoded.take(indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[sizes_to_bounds(sizes)],
        )

    def _look_up(
        self, distinct_words: pa.Array, counts: np.ndarray
    ) -> pa.LargeListArray:
        """Return the token ids for each word, calling the tokenizer only on cache misses."""
        words = distinct_words.cast(pa.large_binary())
        cache_size = len(self._cached_words)
        # Build the hash table from the slice's words, since there are fewer than in the cache.
        matches = (
            pc.index_in(self._cached_words, value_set=words).fill_null(-1).to_numpy()
        )
        positions = np.full(len(words), -1)
        positions[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = np.flatnonzero(positions < 0)
        use_fast_path = (
            _fullmatch_mask(distinct_words.take(misses), f"[{_LOWERCASE_LETTERS}]+")
            & self._knows_plain_words
        )
        fast_indices = misses[use_fast_path]
        slow_indices = misses[~use_fast_path]
        positions[np.concatenate([fast_indices, slow_indices])] = (
            cache_size + np.arange(len(misses))
        )
        new_ids = self._encode_bare(words.take(fast_indices)), self._encode(
            words.take(slow_indices)
        )
        encoded = pa.concat_arrays([self._cached_ids, *new_ids]).take(positions)

        # Words that occur only once in a slice are rarely worth caching.
        to_cache = misses[counts[misses] > 1][: CACHED_WORDS - cache_size]
        self._cached_words = pa.concat_arrays(
            [self._cached_words, words.take(to_cache)]
        )
        self._cached_ids = pa.concat_arrays([self._cached_ids, encoded.take(to_cache)])
        return encoded

    def _encode(self, texts: pa.Array) -> pa.LargeListArray:
        def encode_batch(batch: tuple[str, ...]) -> list[list[int]]:
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            return [encoding.ids for encoding in encodings]

        decoded = (text.decode(errors="replace") for text in as_bytes(texts))
        return _to_id_lists(map(encode_batch, batched(decoded, _TEXTS_PER_CALL)))

    def _encode_bare(self, words: pa.Array) -> pa.LargeListArray:
        """Pass lowercase alphabetic words directly to the model, skipping costly preprocessing."""
        model_inputs = b" ".join(as_bytes(words)).decode().split()
        model_inputs = (
            word if word.isascii() else word.translate(self._spellings)
            for word in model_inputs
        )
        tokens = map(self._tokenizer.model.tokenize, model_inputs)
        return _to_id_lists(batched(tokens, _TEXTS_PER_CALL), attrgetter("id"))

    @functools.cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from lowercase code points to the model's byte-level alphabet."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LOWERCASE_LETTERS
        }


@functools.lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this worker's encoder for a tokenizer JSON, reusing its word cache across tasks."""
    # Each task gets one core, but by default the library starts a thread per core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _uses_clip_preprocessing(definition: dict) -> bool:
    added_tokens = {token["content"] for token in definition.get("added_tokens", [])}
    return added_tokens <= _CLIP_TOKENS and all(
        definition.get(k) == v for k, v in _CLIP_STEPS.items()
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.DictionaryArray:
    """Return two strings per word: (lowercased letters, punctuation) if plain, else (word, '')."""
    is_plain = _fullmatch_mask(words, f"[{_LETTERS}]+[{_PUNCTUATION}]*")
    plain_words = words.filter(is_plain)
    letters = pc.utf8_lower(pc.ascii_rtrim(plain_words, _PUNCTUATION))
    punctuation = pc.utf8_ltrim(
        plain_words, _LOWERCASE_LETTERS + _LOWERCASE_LETTERS.upper()
    )
    base_words = pc.replace_with_mask(words, is_plain, letters)
    empty_strings = pa.repeat(pa.scalar("", words.type), len(words))
    suffixes = pc.replace_with_mask(empty_strings, is_plain, punctuation)
    interleaved_indices = np.arange(2 * len(words)).reshape(2, len(words)).T.ravel()
    return (
        pa.concat_arrays([base_words, suffixes])
        .dictionary_encode()
        .take(interleaved_indices)
    )


def _fullmatch_mask(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, f"^{pattern}$").to_numpy(
        zero_copy_only=False
    )


def _to_id_lists(
    batches: Iterable[Sequence[list]], get_id: Callable = int
) -> pa.LargeListArray:
    """Convert batches of token lists into a single Arrow list array of token ids."""
    ids, sizes = array("I"), array("q")
    for batch in batches:
        ids.extend(map(get_id, chain.from_iterable(batch)))
        sizes.extend(map(len, batch))
    return pa.LargeListArray.from_arrays(
        sizes_to_bounds(np.asarray(sizes)), np.asarray(ids)
    )
