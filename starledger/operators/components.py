"""Connected components of a graph by iterative contraction.

Implements the randomised contraction of Bögeholz, Brand and Todor, "In-database connected component
analysis" (ICDE 2020). Each iteration merges neighbours and shrinks the node count by a constant
factor, so even a long chain takes a logarithmic number of iterations over ever smaller tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from starledger.operators.skew import lookup_join
from starledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to another by the (left, right) `edges`.

    Each component is identified by its smallest node.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_label_with_min_neighbour(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("left", "right"):
            edges = _apply_labels(edges, endpoint, mapping)
        edges = materialize(_normalize_edges(edges))

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for previous_mapping in reversed(mappings):
        labels = _apply_labels(previous_mapping, "label", labels)
    labels = materialize(labels)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["label"]).select("node", "component")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of each (left, right) edge except self-loops, preserving other columns."""
    forward = struct("left", "right")
    backward = struct(col("right").alias("left"), col("left").alias("right"))
    is_self_loop = col("left") == col("right")
    directions = when(is_self_loop, array(forward)).otherwise(array(forward, backward))
    other_cols = [name for name in edges.columns if name not in ("left", "right")]
    return edges.select(inline(directions), *other_cols)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("left") != col("right"))
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return non_loop_edges.select(*endpoints).distinct()


def _label_with_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours, ordered by a seeded hash.

    Seed 0 uses the natural order, which contracts a star centred on its smallest node in one step.
    """

    def sort_key(node_col: str) -> Column:
        order = xxhash64(lit(seed), node_col) if seed else lit(0)
        return struct(order.alias("order"), col(node_col).alias("node"))

    min_node = F.min(least(sort_key("left"), sort_key("right")))["node"]
    return (
        symmetrize_edges(edges)
        .groupBy(col("left").alias("node"))
        .agg(min_node.alias("label"))
    )


def _apply_labels(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup_join(df, labels.toDF(column, "_label"), [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)
