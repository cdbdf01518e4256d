"""Prefix filtering with token combinations: any two similar sets share at least one signature.

Based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for unstructured text"
(SIGMOD 2016). A rare token is a signature by itself. Frequent tokens would produce long candidate
lists, so their signatures are k-token combinations, which are far more selective. To limit the
number of combinations, each class of frequent tokens is hashed into groups, and only tokens in the
same group are combined.

Sets are scanned in token order. Until two sets have a signature in common, they share at most
k - 1 of the tokens scanned in each group, which gives an upper bound on their overlap. The prefix
is extended until that bound falls below the overlap required by the threshold.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from starledger.llm.shingle_sets import HASH_BITS

# Minimum document frequencies for indexing tokens in pairs and in triples. Must be powers of two.
COMBINED_FROM = (32, 1024)


def prefix_signatures(
    tokens: Sequence[int],
    size: int,
    threshold: Fraction,
    combined_from: Sequence[int] = COMBINED_FROM,
) -> dict[int, int]:
    """Return the prefix signatures for a set with `size` elements.

    `tokens` is the sorted subset of elements that can appear in other sets. Each signature maps to
    the maximum possible overlap with a set that shares this signature but no earlier one.
    """
    min_overlap = math.ceil(threshold * size)
    signatures = {}
    class_starts = [frequency.bit_length() << HASH_BITS for frequency in combined_from]
    # Both sets must use the same grouping, so derive it from the bit length of the smaller size.
    for size_bits in range(min_overlap.bit_length(), size.bit_length() + 1):
        num_groups = max(1, math.floor((1 - threshold) * 2 ** (size_bits - 1)))
        if not _extend_prefix(
            signatures, tokens, min_overlap, class_starts, num_groups
        ):
            # Fall back to single tokens. Similar sets can lack a common combination only if both
            # run out of tokens.
            _extend_prefix(signatures, tokens, min_overlap, [], num_groups)
    return signatures


def _extend_prefix(
    signatures: dict[int, int],
    tokens: Sequence[int],
    min_overlap: int,
    class_starts: Sequence[int],
    num_groups: int,
) -> bool:
    """Add signatures until `min_overlap` is unreachable. Return False if tokens run out first."""
    max_overlap = len(tokens)
    seen_by_group = defaultdict(list)
    for token in tokens:
        num_other_tokens = bisect_right(class_starts, token)
        group = (
            seen_by_group[num_other_tokens, token % num_groups]
            if num_other_tokens
            else []
        )
        for other_tokens in combinations(group, num_other_tokens):
            signature = hash((token, *other_tokens))
            signatures[signature] = max(max_overlap, signatures.get(signature, 0))
        max_overlap -= len(group) >= num_other_tokens
        if max_overlap < min_overlap:
            return True
        group.append(token)
    return False
