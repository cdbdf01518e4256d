"""Words as the runs between ASCII white space: counted in SQL, split and hashed in arrays."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts: `indices` into `distinct`, of which each text has `sizes`."""

    distinct: list[bytes]
    indices: np.ndarray
    sizes: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct), np.uint64)


def word_count(text: str) -> Column:
    """The number of words in a text column; 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("bigint")


def index_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of the texts end to end, and how many each text has. A null text has none."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    parts = split.flatten()
    is_word = pc.not_equal(pc.binary_length(parts), 0)
    owners = pc.list_parent_indices(split).filter(is_word).to_numpy()
    return parts.filter(is_word).dictionary_encode(), np.bincount(
        owners, minlength=len(texts)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The words of the texts as they are written. A null text has none."""
    words, sizes = index_words(texts)
    return TokenizedTexts(as_bytes(words.dictionary), words.indices.to_numpy(), sizes)


def as_bytes(strings: pa.Array) -> list[bytes]:
    """The bytes of each string, whether or not they are valid UTF-8."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """The words of the texts with A to Z in lower case."""
    return split_words(pc.ascii_lower(texts))


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of one or more integer columns, which depends on their order."""
    hashes = _GAMMA
    for column in columns:
        hashes = hashes ^ column.astype(np.uint64, copy=False)
        hashes *= _FIRST
        hashes ^= hashes >> 29
    hashes *= _SECOND
    hashes ^= hashes >> 32
    return hashes
