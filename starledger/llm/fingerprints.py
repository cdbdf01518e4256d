"""Edit-tolerant fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last few bytes determines chunk boundaries, so an edit only affects nearby
boundaries. Each chunk hashes to one signature character. The block size (mean chunk length) grows
with the text to keep signatures short. A fingerprint holds signatures at one block size and at
twice that size, so texts of moderately different lengths remain comparable:

    block size:signature:signature at twice the block size
"""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from starledger.sources.workers import ship_package

WINDOW_BYTES = 7
MIN_BLOCK = 2
# Target `PIECES` / 2 to `PIECES` chunks; halve the block size while there are under `MIN_PIECES`.
PIECES, MIN_PIECES = 96, 8
# Signatures score 0 unless they share a substring of at least this length.
MIN_COMMON_SUBSTRING = 5

_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a full text of any length. Null is treated as an empty string.

    The result depends only on the text, so fingerprints are comparable across tables.
    """
    ship_package(SparkSession.active())

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint_bytes(data.as_py() or b"") for data in texts], pa.string()
        )

    return fingerprint_udf(
        (col(text) if isinstance(text, str) else text).cast("binary")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score the similarity of two fingerprints from 0 to 1, or return null if either is null."""
    ship_package(SparkSession.active())

    @arrow_udf("double")
    def similarity_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [compare_fingerprints(*pair) if all(pair) else None for pair in pairs],
            pa.float64(),
        )

    return similarity_udf(left, right)


def fingerprint_bytes(data: bytes) -> str:
    """Compute the fingerprint of a byte string."""
    hashes = _rolling_hashes(data)
    block_size = max(MIN_BLOCK, 2 ** (len(data) // PIECES).bit_length())
    fine = _signature(data, hashes, block_size)
    coarse = _signature(data, hashes, 2 * block_size)
    while len(fine) < MIN_PIECES and block_size > MIN_BLOCK:
        block_size //= 2
        fine, coarse = _signature(data, hashes, block_size), fine
    return f"{block_size}:{fine}:{coarse}"


def compare_fingerprints(left: str, right: str) -> float:
    """Return 1 minus the smallest normalized edit distance between signatures of equal block size.

    Return 0 if the fingerprints have no block size in common.
    """
    if left == right:
        return 1.0
    left_sigs = _parse_fingerprint(left)
    right_sigs = _parse_fingerprint(right)
    scores = (
        _compare_signatures(left_sigs[size], right_sigs[size])
        for size in left_sigs.keys() & right_sigs
    )
    return max(scores, default=0.0)


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion edit distance using a bit-parallel LCS algorithm."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | (1 << position)
    unmatched = full_mask = 2 ** len(left) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matches) | (unmatched - matches)
    return 2 * (unmatched & full_mask).bit_count() + len(right) - len(left)


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Hash the window ending at each byte by multiplying its base-256 value by a constant."""
    windows = np.ndarray(len(data), "<u8", bytes(7) + data, strides=(1,))
    return (windows >> 8 * (8 - WINDOW_BYTES)) * _MULTIPLIER


def _signature(data: bytes, hashes: np.ndarray, block_size: int) -> str:
    """Hash each chunk to one character, skipping duplicates so they cannot dominate the result."""
    boundaries = (np.flatnonzero(hashes[:-1] < 2**64 // block_size) + 1).tolist()
    chunks = dict.fromkeys(
        data[start:end] for start, end in pairwise([0, *boundaries, len(data)])
    )
    return "".join(
        [_ALPHABET[xxhash.xxh3_64_intdigest(chunk) % 64] for chunk in chunks if chunk]
    )


def _parse_fingerprint(serialized: str) -> dict[int, str]:
    block_size, fine, coarse = serialized.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _compare_signatures(left: str, right: str) -> float:
    substrings = (
        left[start : start + MIN_COMMON_SUBSTRING]
        for start in range(len(left) - MIN_COMMON_SUBSTRING + 1)
    )
    if not any(substring in right for substring in substrings):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))
