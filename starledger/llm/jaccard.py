"""Similarity join and clustering of documents by the Jaccard similarity of their word shingles.

Results are exact, with shingles compared by 57-bit hashes. Identical sets are deduplicated before
the join. Sets that share a signature (see `signatures`) become candidate pairs and are verified by
computing their full overlap.

Clustering avoids enumerating all pairs in a large group of near-duplicates. The first pass compares
each signature's most representative set with the others. Connected sets need no further comparison,
so later passes pick a growing number of pivots from outside each signature's largest component,
until none remain. Each pass consists of aggregations and joins that Spark can parallelize.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, MapType, StructType

from starledger.functions.measures import or_zero
from starledger.llm.documents import to_keyed_rows
from starledger.llm.shingle_sets import build_ordered_sets
from starledger.llm.signatures import COMBINED_FROM, prefix_signatures
from starledger.llm.tasks import SLICE_BYTES, materialize_stage
from starledger.operators.components import symmetrize_edges, connected_components
from starledger.operators.ranking import top_per_group
from starledger.operators.skew import broadcast_if_small, lookup_join
from starledger.sources.scratch import materialize_result

# Factor by which the number of pivots per signature grows on each pass.
PIVOT_GROWTH = 32


@dataclass(frozen=True)
class SimilarityJoinResult:
    """Similarity graph of a corpus.

    Documents with identical sets form an equivalence class, identified by its smallest id.

    `links` has one (left_id, right_id, overlap, similarity) row per pair of similar classes, with
    the smaller id first. `members` has one (doc_id, n_shingles, class_id, n_links) row per
    document, where `n_links` counts the other documents it links to, including its duplicates.
    """

    links: DataFrame
    members: DataFrame


def similarity_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    combined_from: Sequence[int] = COMBINED_FROM,
    bytes_per_block: int = SLICE_BYTES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for each (doc_id, text) row.

    Two documents are linked if their similarity is at least `threshold`. Each connected component
    is identified by its smallest id. Only ASCII letters are lowercased. Text shorter than a shingle
    produces one shingle; null or blank text produces none and is never linked. Duplicate rows each
    get a result. Rows with a null id are never linked and have a null component. Other columns are
    ignored, and empty input gives an empty result. `combined_from` and `bytes_per_block` only
    affect performance.
    """
    exact_threshold = _validate_threshold(shingle_words, threshold)
    is_linkable = _is_linkable()

    def compute_groups() -> DataFrame:
        sets = materialize_stage(
            build_ordered_sets(
                documents, shingle_words, exact_threshold, bytes_per_block
            )
        )
        unique_sets = materialize_stage(
            _with_signatures(_deduplicate_sets(sets), exact_threshold, combined_from)
        )
        components = unique_sets.select("digest", col("doc_id").alias("component"))
        for merges in _iter_component_merges(unique_sets, exact_threshold):
            components = _relabel_components(components, merges)
        linkable_docs = lookup_join(sets.filter(is_linkable), components, ["digest"])
        unlinkable_docs = sets.filter(~is_linkable).withColumn(
            "component", col("doc_id")
        )
        return linkable_docs.unionByName(unlinkable_docs).select(
            "doc_id",
            col("size").alias("n_shingles"),
            col("component").alias("component_id"),
        )

    return materialize_result(documents.sparkSession, compute_groups)


def similarity_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    combined_from: Sequence[int] = COMBINED_FROM,
) -> SimilarityJoinResult:
    """Return every link underlying `similarity_groups` for (doc_id, text), with its similarity.

    Exact duplicates add no pairs, but n distinct, mutually similar texts produce n * (n - 1) / 2
    links. Use `similarity_groups` to avoid that cost if only the groups are needed. Nulls, short
    texts and other columns are handled as in `similarity_groups`. Repeated rows count as
    duplicates, and an id with several different texts can identify several classes. Empty input
    gives two empty DataFrames.
    """
    exact_threshold = _validate_threshold(shingle_words, threshold)
    is_linkable = _is_linkable()
    sets = materialize_stage(
        build_ordered_sets(documents, shingle_words, exact_threshold, SLICE_BYTES)
    )
    unique_sets = materialize_stage(
        _with_signatures(_deduplicate_sets(sets), exact_threshold, combined_from)
    )
    shared_postings = materialize_stage(
        _with_initial_pivots(
            _build_postings(unique_sets, exact_threshold, component="node")
        )
    )
    pairs = materialize_stage(
        _generate_candidate_pairs(shared_postings.withColumn("is_pivot", lit(True)))
    )
    links = materialize_stage(
        _score_verified_pairs(pairs, unique_sets, exact_threshold)
    )

    class_sizes = (
        sets.filter(is_linkable).groupBy("digest").agg(count("*").alias("copies"))
    )
    class_ids = unique_sets.select("digest", "node", col("doc_id").alias("class_id"))
    classes = materialize_stage(class_ids.join(class_sizes, "digest"))
    linkable_docs = lookup_join(
        sets.filter(is_linkable), _with_link_counts(classes, links), ["digest"]
    )
    unlinkable_docs = sets.filter(~is_linkable).withColumns(
        {"class_id": col("doc_id"), "n_links": lit(0)}
    )
    member_cols = ["doc_id", col("size").alias("n_shingles"), "class_id", "n_links"]
    members = linkable_docs.select(member_cols).union(
        unlinkable_docs.select(member_cols)
    )
    return SimilarityJoinResult(_map_links_to_classes(links, classes), members)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each of the `similarity_groups`.

    All columns are preserved, and rows that share an id are deduplicated. Documents without words
    are never near-duplicates. Rows with a null id are deduplicated by exact text.
    """
    groups = similarity_groups(documents, shingle_words, threshold)
    duplicate_ids = broadcast_if_small(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    fallback_key = when(col("doc_id").isNull(), xxhash64("text"))
    keyed_rows = to_keyed_rows(documents, struct("doc_id", fallback_key))
    canonical_rows = keyed_rows.join(
        duplicate_ids, col("key.doc_id") == col("doc_id"), "left_anti"
    )
    return canonical_rows.dropDuplicates(["key"]).select("row.*")


def _validate_threshold(shingle_words: int, threshold: float) -> Fraction:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _is_linkable() -> Column:
    return col("digest").isNotNull() & col("doc_id").isNotNull()


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    return top_per_group(sets.filter(_is_linkable()), ["digest"], ["doc_id"], 1).drop(
        "rank"
    )


def _with_signatures(
    sets: DataFrame, threshold: Fraction, combined_from: Sequence[int]
) -> DataFrame:
    """Add each set's `signatures` and a `node` id that is only stable once materialized."""
    compute_signatures = partial(
        prefix_signatures, threshold=threshold, combined_from=combined_from
    )
    signatures_type = pa.map_(pa.int64(), pa.int64())

    def append_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = (row.values.to_numpy().tolist() for row in batch["tokens"])
            signatures = list(
                map(compute_signatures, tokens, batch["size"].to_pylist())
            )
            yield batch.append_column(
                "signatures", pa.array(signatures, signatures_type)
            )

    schema = StructType(list(sets.schema)).add(
        "signatures", MapType(LongType(), LongType())
    )
    return sets.mapInArrow(append_signatures, schema).withColumn(
        "node", monotonically_increasing_id()
    )


def _build_postings(sets: DataFrame, threshold: Fraction, component: str) -> DataFrame:
    """Build one posting per set and signature. Sets with equal `component` are never paired."""
    exploded = sets.select("*", explode("signatures").alias("signature", "reach"))
    # `room` is the largest size of the other set at which an overlap of `reach` is sufficient.
    min_overlap_ratio = threshold / (1 + threshold)
    max_match_size = expr(
        f"reach * {min_overlap_ratio.denominator} DIV {min_overlap_ratio.numerator} - size"
    ).alias("room")
    return exploded.select(
        "signature", "node", "size", max_match_size, col(component).alias("component")
    )


def _iter_component_merges(sets: DataFrame, threshold: Fraction) -> Iterator[DataFrame]:
    """Yield a mapping from old to merged component ids for each pass that finds links."""
    postings = _build_postings(sets, threshold, component="doc_id")
    postings = materialize_stage(_with_initial_pivots(postings))
    n_pivots = 1
    while not postings.isEmpty():
        links = materialize_stage(
            _verified(
                materialize_stage(_generate_candidate_pairs(postings)), sets, threshold
            )
        )
        postings = postings.filter(~col("is_pivot")).drop("is_pivot")
        if not links.isEmpty():
            merges = broadcast_if_small(materialize_stage(connected_components(links)))
            postings = _relabel_components(postings, merges)
            yield merges
        n_pivots *= PIVOT_GROWTH
        postings = materialize_stage(_with_cross_component_pivots(postings, n_pivots))


def _with_initial_pivots(postings: DataFrame) -> DataFrame:
    """Keep postings of shared signatures and flag one pivot per signature.

    The pivot is the set with the smallest fraction of rarer tokens.
    """
    pivot_node = max_by("node", struct(col("room") / col("size"), "component"))
    signature_stats = postings.groupBy("signature").agg(
        pivot_node.alias("typical"), count("*").alias("sets")
    )
    shared_postings = lookup_join(
        postings, signature_stats.filter(col("sets") > 1), ["signature"]
    )
    return shared_postings.select(
        *postings.columns, (col("node") == col("typical")).alias("is_pivot")
    )


def _with_cross_component_pivots(postings: DataFrame, n_pivots: int) -> DataFrame:
    """Keep postings of signatures that span components and sample about `n_pivots` pivots each."""
    component_sizes = postings.groupBy("signature", "component").count()
    signature_stats = component_sizes.groupBy("signature").agg(
        max_by("component", struct("count", "component")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    spanning_postings = lookup_join(
        postings, signature_stats.filter(col("outsiders") > 0), ["signature"]
    )
    # Sample by node hash so that all of a set's signatures generate the same candidate pairs.
    sample_value = pmod(xxhash64("node"), lit(2**53)) / 2**53
    is_pivot = (col("component") != col("largest")) & (
        sample_value * col("outsiders") < n_pivots
    )
    return spanning_postings.select(*postings.columns, is_pivot.alias("is_pivot"))


def _generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair pivots with sets in other components that pass the size and positional filters.

    The filters run on each signature's distinct (size, room) values, which are few even for long
    posting lists, so sets that cannot match are pruned before pairing.
    """
    bound_cols = ["signature", "size", "room"]
    member = struct("node", "component")
    pivot = col("pivot")
    pivots = postings.filter("is_pivot").select(*bound_cols, member)
    pivots = pivots.toDF("signature", "pivot_size", "pivot_room", "pivot")
    compatible_pivots = lookup_join(
        pivots, postings.select(bound_cols).distinct(), ["signature"]
    ).filter((col("size") <= col("pivot_room")) & (col("pivot_size") <= col("room")))
    pairs = lookup_join(postings, compatible_pivots, bound_cols).filter(
        col("component") != pivot["component"]
    )
    pair_cols = least(pivot, member).alias("left"), greatest(pivot, member).alias(
        "right"
    )
    return pairs.select(*pair_cols).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (left, right) components of pairs that meet the similarity threshold."""
    return _score_verified_pairs(pairs, sets, threshold).select("left", "right")


def _score_verified_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the `_verified` pairs with their `overlap` and `similarity`."""
    nodes = pairs.select(explode(array("left.node", "right.node")).alias("node"))
    candidate_sets = sets.join(broadcast_if_small(nodes), "node", "left_semi")
    for side in ("left", "right"):
        side_sets = candidate_sets.select(
            "node", struct("size", "tokens").alias(f"{side}_set")
        )
        pairs = lookup_join(
            pairs.withColumn("node", col(f"{side}.node")), side_sets, ["node"]
        )
    overlap = size(array_intersect("left_set.tokens", "right_set.tokens")).cast(
        "bigint"
    )
    total_size = col("left_set.size") + col("right_set.size")
    min_overlap_ratio = threshold / (1 + threshold)
    return pairs.filter(
        overlap * min_overlap_ratio.denominator
        >= total_size * min_overlap_ratio.numerator
    ).select(
        *(col(side)["component"].alias(side) for side in ("left", "right")),
        overlap.alias("overlap"),
        (overlap / (total_size - overlap)).alias("similarity"),
    )


def _with_link_counts(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `n_links`, the number of other documents in the same class or any linked class."""
    class_sizes = classes.select(col("node").alias("right"), "copies")
    neighbors = lookup_join(symmetrize_edges(links), class_sizes, ["right"]).groupBy(
        col("left").alias("node")
    )
    with_counts = classes.join(
        neighbors.agg(F.sum("copies").alias("others")), "node", "left"
    )
    return with_counts.withColumn("n_links", col("copies") - 1 + or_zero("others"))


def _map_links_to_classes(links: DataFrame, classes: DataFrame) -> DataFrame:
    """Replace each link's node ids with class ids, putting the smaller id first."""
    for side in ("left", "right"):
        links = lookup_join(
            links, classes.select("node", "class_id").toDF(side, f"{side}_id"), [side]
        )
    ids = least("left_id", "right_id"), greatest("left_id", "right_id")
    return links.select(
        ids[0].alias("left_id"), ids[1].alias("right_id"), "overlap", "similarity"
    )


def _relabel_components(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """Map each `component` to its new id in `merges`, leaving unmatched ids unchanged."""
    joined = lookup_join(
        rows, merges.toDF("component", "merged"), ["component"], "left"
    )
    return joined.withColumn("component", coalesce("merged", "component")).select(
        rows.columns
    )
