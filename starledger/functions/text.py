"""Tokenization helpers for review text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    get,
    lower,
    regexp_replace,
    split,
    transform,
)

# Matches a whole <br /> tag, or any single character other than a letter or space.
_SEPARATOR = r"[^ \p{L}](?:(?<=<)[bB][rR] />)?"


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase alphabetic tokens, in order, treating <br /> tags as spaces."""
    return array_remove(_split_text(text), "")


def distinct_terms(text: Column | str) -> Column:
    """Return the distinct tokens in the text."""
    return array_remove(array_distinct(_split_text(text)), "")


def bigrams(tokens: Column) -> Column:
    """Join each token with the next one. The last token is kept as a unigram."""
    return transform(tokens, lambda token, i: concat_ws(" ", token, get(tokens, i + 1)))


def _split_text(text: Column | str) -> Column:
    return split(lower(regexp_replace(text, _SEPARATOR, " ")), " ")
