"""Weighted source mixing with a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and
split into fixed-size token blocks. Van der Corput points, mapped through the cumulative source
weights, assign a source to each slot of the mix; a source's n-th slot gets its n-th block. Every
contiguous range of the mix therefore matches the target proportions to within a few blocks.

No per-source sort or aggregation runs in a single task, so there is no limit on the size or number
of sources.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    conv,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
)

from starledger.llm.documents import document_key, to_keyed_rows
from starledger.llm.words import word_count
from starledger.operators.ranking import rank_all, with_offsets
from starledger.operators.skew import lookup_join
from starledger.sources.scratch import materialize

BLOCK_TOKENS = 2048
MAX_REPEATS = 3


@dataclass(frozen=True)
class Mix:
    """A training data mix and its input documents.

    `pieces` gives the training order when sorted by `slot`, then `place` within the block. Each row
    spans `n_tokens` from `first_token` of document `doc_id` in `source`, during epoch `repeat`.
    `documents` holds each input row's `size`, and its source's `source_size` and `target`.
    """

    pieces: DataFrame
    documents: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its sampled token count (`taken`), including repeats."""
        token_counts = self.pieces.groupBy("offset", "size").agg(
            F.sum("n_tokens").alias("taken")
        )
        joined = lookup_join(
            self.documents, token_counts, ["offset", "size"], "left"
        ).fillna({"taken": 0})
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )


def mix_sources(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_repeats: int = MAX_REPEATS,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> Mix:
    """Build a mix of `budget` tokens from (doc_id, source, size) rows and (source, weight) rows.

    The budget defaults to the corpus size. Each source's target is capped at `max_repeats` times
    its size, and the excess is redistributed to the other sources by weight. Targets are rounded to
    the nearest token, so a source's last document may be truncated. The result is deterministic for
    the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight and documents of size 0
    or null are never sampled. Rows with duplicate or null ids count as separate documents.
    Other columns are ignored, and empty input produces an empty mix.
    """
    size = coalesce("size", lit(0)).cast("bigint").alias("size")
    rows = materialize(doc_sizes.select("doc_id", _source_key(), size))
    sort_keys = ["key", xxhash64(lit(seed), "doc_id"), "doc_id", "size"]
    doc_offsets = materialize(with_offsets(rows, sort_keys, "size"))

    source_sizes = doc_offsets.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.min("offset").alias("source_offset")
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = source_sizes.join(
        source_weights.filter("weight > 0"), "key", "left"
    ).fillna({"weight": 0})
    sources = _with_blocks(
        _with_targets(materialize(weighted), budget, max_repeats), block_tokens
    )

    documents = lookup_join(doc_offsets, sources, ["key"]).withColumn(
        "source", col("key.source")
    )
    pieces = _split_into_blocks(documents, block_tokens).join(
        _schedule_blocks(sources), "block"
    )
    return Mix(
        pieces.drop("block"),
        documents.select("doc_id", "source", "size", "source_size", "target", "offset"),
    )


def resample(documents: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """Resample whole (doc_id, source, text, ...) rows, one copy per use in `mix_sources`.

    A final partial use counts if it covers at least half of the document. Documents without words
    are never sampled. Rows with the same id, source and text are treated as interchangeable.
    """
    row_key = struct(document_key(), "source")
    doc_sizes = documents.select(
        row_key.alias("doc_id"), "source", word_count("text").alias("size")
    )
    sampled = mix_sources(doc_sizes, weights, seed=seed).usage().filter("taken > 0")
    num_copies = F.sum(F.round(col("taken") / col("size"))).cast("bigint").alias("uses")
    copy_counts = (
        sampled.groupBy(col("doc_id").alias("key")).agg(num_copies).filter("uses > 0")
    )
    rows = (
        to_keyed_rows(documents, row_key)
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
    )
    return rows.select("row", explode(sequence(lit(1), "uses"))).select("row.*")


def assign_round_robin_weights(documents: DataFrame, max_weight: int = 3) -> DataFrame:
    """Assign weights 1 to `max_weight` round-robin to sources in code point order, nulls last."""
    sources = materialize(documents.select("source").distinct())
    ranked = rank_all(sources, [asc_nulls_last("source")])
    return ranked.select("source", ((col("rank") - 1) % max_weight + 1).alias("weight"))


def _source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return struct("source").alias("key")


def _with_targets(
    sources: DataFrame, budget: int | None, max_repeats: int
) -> DataFrame:
    """Add `target` by water-filling: raise tokens per unit weight until no new source is capped."""
    cap = col("source_size") * max_repeats
    weight = col("weight")
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * tokens_per_weight
        num_capped, total, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * tokens_per_weight)
            )
        tokens_per_weight = (
            (total if budget is None else budget) - capped_tokens
        ) / uncapped_weight
        prev_num_capped = num_capped


def _with_blocks(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's token `quota`, number of `blocks` and global `first_block` offset."""
    quotas = sources.withColumn("quota", F.round("target").cast("bigint"))
    num_blocks = expr(f"(quota + {block_tokens - 1}) DIV {block_tokens}")
    block_offsets = with_offsets(
        quotas.withColumn("blocks", num_blocks), ["key"], "blocks"
    )
    return materialize(block_offsets.withColumnRenamed("offset", "first_block"))


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a global `block` index to each `slot` of the mix.

    The first 2^n van der Corput points, scaled by 2^n, are the bit-reversed integers below 2^n.
    With weights measured in blocks, each source therefore gets exactly one point per block. Points
    beyond the last source are skipped.
    """
    active_sources = sources.filter("blocks > 0")
    num_sources, num_blocks = active_sources.agg(
        count("*"), coalesce(F.sum("blocks"), lit(0))
    ).first()
    bits = max(1, (num_blocks - 1).bit_length())
    point = conv(reverse(lpad(F.bin("id"), bits, "0")), 2, 10).cast("bigint")
    points = sources.sparkSession.range(2**bits).withColumn("point", point)
    ranked = rank_all(points.filter(col("point") < num_blocks), ["id"])

    # Bucket the block range, about one bucket per source, to turn the range join into an equi-join.
    width = max(1, num_blocks // max(num_sources, 1))
    bucket = expr(f"point DIV {width}").alias("cell")
    slots = ranked.select((col("rank") - 1).alias("slot"), "point", bucket)
    source_buckets = expr(
        f"sequence(first_block DIV {width}, (first_block + blocks - 1) DIV {width})"
    )
    intervals = active_sources.select(
        "first_block", "blocks", explode(source_buckets).alias("cell")
    )
    assigned_slots = lookup_join(slots, intervals, ["cell"]).filter(
        "point BETWEEN first_block AND first_block + blocks - 1"
    )
    ranked_by_source = rank_all(
        assigned_slots.select("first_block", "slot"), ["first_block", "slot"]
    )
    return ranked_by_source.select("slot", (col("rank") - 1).alias("block"))


def _split_into_blocks(documents: DataFrame, block_tokens: int) -> DataFrame:
    """Repeat documents up to their source's quota and split them at block boundaries."""
    doc_offsets = documents.withColumn(
        "first_start", col("offset") - col("source_offset")
    )
    repeats = expr("sequence(0, (quota - 1 - first_start) DIV source_size)")
    copies = doc_offsets.filter("size > 0 AND first_start < quota").withColumn(
        "repeat", explode(repeats)
    )
    start = col("first_start") + col("repeat") * col("source_size")
    spans = copies.withColumns(
        {"start": start, "stop": least(start + col("size"), "quota")}
    )

    spanned_blocks = expr(
        f"sequence(start DIV {block_tokens}, (stop - 1) DIV {block_tokens})"
    )
    block_start = col("own_block") * block_tokens
    piece_start = greatest("start", block_start)
    piece_stop = least("stop", block_start + block_tokens)
    return spans.withColumn("own_block", explode(spanned_blocks)).select(
        (col("first_block") + col("own_block")).alias("block"),
        (piece_start - block_start).alias("place"),
        "doc_id",
        "source",
        "repeat",
        (piece_start - col("start")).alias("first_token"),
        (piece_stop - piece_start).alias("n_tokens"),
        "size",
        "offset",
    )
