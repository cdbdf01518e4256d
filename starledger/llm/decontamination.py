"""Benchmark contamination detection using a prefix-filtered set join in the DataFrame API.

Each window of a benchmark item is a set of positional shingles. A passage that meets the
containment threshold must contain one of the window's rarest shingles (its prefix), so only the
prefixes are joined to the corpus. Rarity is based on corpus frequency. A matching shingle
determines the window's start position; if the window fits in the document there, the candidate is
verified word by word.

The corpus is scanned but never shuffled. The benchmark side is broadcast, in multiple chunks if
its estimated size is large.
"""

import math
import string
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from starledger.llm.documents import document_key, drop_rejected
from starledger.operators.skew import lookup_join
from starledger.sources.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BYTES_PER_BROADCAST = 64 * 2**20

# Words consist of ASCII alphanumerics and any non-ASCII characters. List separators individually:
# Java uses a lookup table for those but tests ranges sequentially, which is several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
# Approximate broadcast overhead per row and per word, excluding the text itself.
_ROW_BYTES, _WORD_BYTES = 64, 16


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    bytes_per_broadcast: int = BYTES_PER_BROADCAST,
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, spans) for each (doc_id, text) row.

    A window is `window_words` consecutive words of a benchmark (item_id, text) row, or the whole
    item if it is shorter. It matches a passage of equal length that has at least a
    `min_containment` fraction of its shingles at the same positions; 1 requires identical words.
    ASCII case and punctuation are ignored. `spans` lists matches by `first_word` and `n_words`,
    `n_hit` counts the words covered by any match, and `item_ids` lists the matched item ids as
    sorted strings.

    Null text has no words, and items without words produce no windows. Items with a null id still
    match but are omitted from `item_ids`. Duplicate documents each get a row, and duplicate items
    count once. Other columns are ignored. If either input is empty, there are no matches.
    """
    windows = _build_benchmark_windows(benchmark, window_words)
    matches = _find_window_matches(
        documents, windows, min_containment, bytes_per_broadcast
    )
    span = struct(col("start").alias("first_word"), F.size("window").alias("n_words"))
    spans = matches.groupBy("key").agg(sort_array(collect_set(span)).alias("spans"))
    matched_items = lookup_join(
        matches.select("key", "window").distinct(), windows, ["window"]
    )
    item_ids = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    n_words = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("bigint")
    word_counts = documents.select(document_key(), n_words.alias("n_words"))
    annotated = lookup_join(
        word_counts, spans.join(item_ids, "key"), ["key"], "left"
    ).withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
    return annotated.select(
        "key.doc_id",
        "n_words",
        _count_covered_words().alias("n_hit"),
        "item_ids",
        "spans",
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop documents in which `detect_contamination` finds a match, preserving all columns."""
    windows = _build_benchmark_windows(benchmark, window_words)
    matches = _find_window_matches(
        documents, windows, min_containment, BYTES_PER_BROADCAST
    )
    return drop_rejected(documents, materialize(matches.select("key").distinct()))


def _extract_words() -> Column:
    # `lower` is cheaper than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length("text") == F.length("text")
    translated = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(is_ascii, lower("text")).otherwise(translated)
    return regexp_extract_all(lowercased, lit(_WORD), 0).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (item_id, window) rows of a benchmark."""
    items = benchmark.select(col("item_id").cast("string"), _extract_words()).filter(
        "size(words) > 0"
    )
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    window = F.slice("words", col("start"), window_words).alias("window")
    windows = items.withColumn("start", explode(starts)).select("item_id", window)
    return materialize(windows.distinct())


def _find_window_matches(
    documents: DataFrame,
    windows: DataFrame,
    min_containment: float,
    bytes_per_broadcast: int,
) -> DataFrame:
    """Return (key, start, window) for every match. The result may contain duplicates."""
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    window_shingles = materialize(_window_shingles(windows))
    lengths = [
        row.length for row in window_shingles.select("length").distinct().collect()
    ]
    corpus = _corpus_shingles(documents, lengths or [SHINGLE_WORDS])

    def count_occurrences(shingles: DataFrame) -> DataFrame:
        return corpus.join(shingles, "shingle", "left_semi").groupBy("shingle").count()

    def find_candidates(prefixes: DataFrame) -> DataFrame:
        start = col("place") - col("window_place")
        size = F.size("window")
        in_bounds = corpus.join(prefixes, "shingle").filter(
            (start >= 0) & (start + size <= F.size("words"))
        )
        passage = F.slice("words", start + 1, size).alias("passage")
        return in_bounds.select(
            "key", start.alias("start"), "window", passage, "length", "needed"
        )

    shingles = materialize(window_shingles.select("shingle").distinct())
    counts = _scan_in_broadcast_chunks(
        shingles, lit(_ROW_BYTES), bytes_per_broadcast, count_occurrences
    )
    prefixes = materialize(
        _select_prefix_shingles(window_shingles, counts, min_containment)
    )
    text_bytes = octet_length(array_join("window", ""))
    row_bytes = _ROW_BYTES + _WORD_BYTES * F.size("window") + text_bytes
    candidates = _scan_in_broadcast_chunks(
        prefixes, row_bytes, bytes_per_broadcast, find_candidates
    )
    return candidates.filter(_count_shared_shingles() >= col("needed")).select(
        "key", "start", "window"
    )


def _shingle_hash(words_col: str, position_col: str, length: int) -> Column:
    """Hash up to `length` words starting at the given position."""
    return xxhash64(
        *(get(words_col, col(position_col) + offset) for offset in range(length))
    )


def _window_shingles(windows: DataFrame) -> DataFrame:
    """Return (window, length, window_place, shingle) for each shingle of each window.

    A window shorter than `SHINGLE_WORDS` produces a single shingle.
    """
    length = least(F.size("window"), lit(SHINGLE_WORDS))
    positions = explode(sequence(lit(0), F.size("window") - length)).alias(
        "window_place"
    )
    exploded = (
        windows.select("window")
        .distinct()
        .select("window", length.alias("length"), positions)
    )
    return exploded.withColumn(
        "shingle", _shingle_hash("window", "window_place", SHINGLE_WORDS)
    )


def _corpus_shingles(documents: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return (key, words, place, shingle) rows. Codegen passes `words` through without copying."""
    # The outer explode stops Spark from tokenizing each text again to filter out empty arrays.
    exploded = documents.select(document_key(), _extract_words()).select(
        "*", posexplode_outer("words").alias("place", "word")
    )
    shingles = array(*(_shingle_hash("words", "place", length) for length in lengths))
    return exploded.select("key", "words", "place", explode(shingles).alias("shingle"))


def _select_prefix_shingles(
    window_shingles: DataFrame, counts: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's k + 1 rarest shingles, where k is the number of mismatches allowed."""
    n_shingles = F.size("window") - col("length") + 1
    min_overlap = greatest(ceil(F.round(n_shingles * min_containment, 9)), lit(1))
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "window_place"
    )
    ranked = lookup_join(window_shingles, counts, ["shingle"], "left").withColumns(
        {"needed": min_overlap, "rank": row_number().over(rarest_first)}
    )
    # Shingles absent from the corpus count toward the prefix length but need no lookup.
    prefixes = ranked.filter(
        (col("rank") <= n_shingles - min_overlap + 1) & col("count").isNotNull()
    )
    return prefixes.select(*window_shingles.columns, "needed")


def _count_shared_shingles() -> Column:
    """Count the aligned shingles of `window` and `passage` that match word for word."""
    length = col("length")
    positions = sequence(lit(1), F.size("window") - length + 1)
    return F.size(
        F.filter(
            positions,
            lambda i: F.slice("window", i, length) == F.slice("passage", i, length),
        )
    )


def _count_covered_words() -> Column:
    """Count the words in the union of the sorted `spans`."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["first_word"] + span["n_words"])
        n_new_words = end - greatest(acc["end"], span["first_word"])
        return struct((acc["words"] + n_new_words).alias("words"), end.alias("end"))

    initial = struct(lit(0).alias("words"), lit(0).alias("end"))
    return aggregate("spans", initial, merge_span)["words"].cast("bigint")


def _scan_in_broadcast_chunks(
    df: DataFrame,
    row_bytes: Column,
    chunk_bytes: int,
    scan: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run `scan` sequentially on broadcast chunks of about `chunk_bytes` and union the results."""
    n_chunks = max(
        1, math.ceil((df.agg(F.sum(row_bytes)).first()[0] or 0) / chunk_bytes)
    )
    chunk_id = pmod(xxhash64(*df.columns), lit(n_chunks))
    results = (
        materialize(scan(broadcast(df.filter(chunk_id == i)))) for i in range(n_chunks)
    )
    return reduce(lambda acc, result: acc.union(result), results)
