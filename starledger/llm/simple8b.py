"""Vectorized Simple-8b codec for unsigned integers (Anh and Moffat, 2010).

The top 4 bits of each 64-bit word are a selector for the count and bit width of the values packed
into the other 60. Values are encoded in word-aligned blocks, so each block can be decoded
independently. A value wider than 60 bits is escaped: its top 4 bits are stored in a preceding word
with selector 0, which otherwise has no payload. Every word is therefore self-describing, and
decoding needs no per-word loop.
"""

import numpy as np

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector. Width 0 encodes a run of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.uint8)
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)

_PAYLOAD_BITS = 60
_PAYLOAD = np.uint64(2**_PAYLOAD_BITS - 1)
_BLOCK_END_SENTINEL = 255
_BIT_WIDTH_LOOKUP = np.frexp(np.arange(2**16))[1].astype(np.uint8)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the packed words and the number of words in each block."""
    values = values.astype(np.uint64, copy=False)
    starts, selectors = _choose_words(_bit_widths(values))
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in _selectors_with_payload(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        payload = np.zeros(len(word_indices), np.uint64)
        offsets = starts[word_indices]
        for slot in range(COUNTS[selector]):
            payload |= values[offsets + slot] << slot * int(WIDTHS[selector])
        words[word_indices] |= payload & _PAYLOAD

    overflow = values[starts] >> _PAYLOAD_BITS
    escape_indices = np.flatnonzero(overflow)
    block_ids = starts // BLOCK_VALUES
    block_sizes = np.bincount(np.concatenate([block_ids, block_ids[escape_indices]]))
    return np.insert(words, escape_indices, overflow[escape_indices]), block_sizes


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the packed words of one or more complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    escape_indices = np.flatnonzero((selectors == 0) & (words != 0))
    counts = COUNTS[selectors].astype(np.int64)
    counts[escape_indices] = 0
    starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint64)
    for selector in _selectors_with_payload(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        payload = words[word_indices]
        offsets = starts[word_indices]
        for slot in range(COUNTS[selector]):
            values[offsets + slot] = (payload >> slot * width) & (2**width - 1)
    values[starts[escape_indices]] |= words[escape_indices] << _PAYLOAD_BITS
    return values


def _bit_widths(values: np.ndarray) -> np.ndarray:
    widths = _BIT_WIDTH_LOOKUP[values.astype(np.uint16)]
    for shift in range(16, int(values.max(initial=0)).bit_length(), 16):
        upper_widths = _BIT_WIDTH_LOOKUP[(values >> shift).astype(np.uint16)]
        widths = np.where(upper_widths, upper_widths + shift, widths)
    return widths


def _choose_words(widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily assign values to words and return each word's start index and selector."""
    # End each block with a sentinel too wide for any word, so no word crosses a block boundary.
    num_blocks = -(-len(widths) // BLOCK_VALUES)
    stride = BLOCK_VALUES + 1
    padded = np.pad(
        widths, (0, -len(widths) % BLOCK_VALUES), constant_values=_BLOCK_END_SENTINEL
    )
    grid = np.full((num_blocks, stride), _BLOCK_END_SENTINEL, np.uint8)
    grid[:, :-1] = padded.reshape(num_blocks, BLOCK_VALUES)
    max_widths = grid.ravel()
    is_value = grid.ravel() != _BLOCK_END_SENTINEL

    best_selectors = np.full(len(max_widths), len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        extra_slots = int(COUNTS[selector] - COUNTS[selector + 1])
        max_widths = np.maximum(max_widths, np.roll(max_widths, -extra_slots))
        best_selectors -= max_widths <= WIDTHS[selector]

    # Advance through all blocks in lockstep, one word per iteration.
    steps = COUNTS[best_selectors]
    is_word_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(num_blocks) * stride
    while len(positions):
        is_word_start[positions] = True
        positions += steps[positions]
        positions = positions[is_value[positions]]
    grid_starts = np.flatnonzero(is_word_start)
    return grid_starts - grid_starts // stride, best_selectors[grid_starts]


def _selectors_with_payload(selectors: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS)
