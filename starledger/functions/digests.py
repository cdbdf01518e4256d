"""Hashes and fingerprints for comparing texts or files without shuffling their contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)


def digest(*columns: Column | str) -> Column:
    """Return the 32-byte SHA-256 of string columns, encoding nulls and boundaries unambiguously."""
    length_prefixed = [
        coalesce(
            concat(octet_length(column).cast("string"), lit(":"), column), lit("-")
        )
        for column in columns
    ]
    return unhex(sha2(concat(*length_prefixed), 256))


def bit(place: Column) -> Column:
    """Return a 64-bit mask with only the bit at position `place` (modulo 64) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), place)


def multiset_fingerprint(value: Column | str) -> Column:
    """Aggregate a group's values into an order-independent, duplicate-sensitive fingerprint.

    Sums three independent 64-bit hashes of each value. Sums support map-side aggregation, so
    groups are never collected or sorted, regardless of size.
    """
    hash_sums = [
        F.sum(xxhash64(lit(seed), value).cast("decimal(28,0)")) for seed in range(3)
    ]
    return sha2(
        concat_ws(",", *(part.cast("string") for part in [count("*"), *hash_sums])), 256
    )
