"""A Bloom filter over review keys, stored as a table so that it need not fit on one machine.

The filter consists of 64-bit words. Each key hashes to one word and sets a few bits in it, so
building is a `bit_or` aggregation and probing is an equi-join. At five keys per word, it uses about
three bytes per key and has a false positive rate of about 1%.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, lit, pmod, shiftright, xxhash64

from starledger.functions.digests import bit
from starledger.functions.measures import or_zero
from starledger.schemas import KEY

_KEYS_PER_WORD = 5
_BITS_PER_KEY = 5


def build_filter(df: DataFrame, expected_keys: int) -> DataFrame:
    """Build a filter over the keys in `df`, returning non-zero words as (word_no, bits, word_count)."""
    word_count = lit(max(1, math.ceil(expected_keys / _KEYS_PER_WORD))).cast("bigint")
    words = df.groupBy(_word_index(word_count).alias("word_no")).agg(
        bit_or(_bit_mask()).alias("bits")
    )
    return words.withColumn("word_count", word_count).sortWithinPartitions("word_no")


def probe_filter(keys: DataFrame, bloom_filter: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`, which is true if the key may be in the filter and false if definitely absent."""
    first_word = bloom_filter.first()
    word_count = lit(first_word.word_count if first_word else 1)
    probed = keys.withColumn("word_no", _word_index(word_count)).join(
        bloom_filter, "word_no", "left"
    )
    all_bits_set = or_zero("bits").bitwiseAND(_bit_mask()) == _bit_mask()
    return probed.select(*keys.columns, all_bits_set.alias(flag_col))


def _word_index(word_count: Column) -> Column:
    return pmod(xxhash64(*KEY), word_count)


def _bit_mask() -> Column:
    # Each six-bit slice of a second hash selects one of the 64 bit positions.
    positions = (shiftright(F.hash(*KEY), 6 * index) for index in range(_BITS_PER_KEY))
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), map(bit, positions))
