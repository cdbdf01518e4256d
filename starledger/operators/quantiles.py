"""Exact order statistics of integers in groups of any size, without sorting a group."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from starledger.sources.scratch import materialize


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    weight_col: str | None = None,
    bucket_width: int = 2**16,
) -> DataFrame:
    """Return the k-th smallest non-null `value_col` per group for each entry in `ranks`.

    `ranks` maps each output column to a function that computes the 1-based k from the group size.
    `weight_col` holds the number of values that each row represents.

    The first pass counts values in buckets of `bucket_width` and locates the bucket of each
    requested rank. The second counts individual values within those buckets only. Both aggregate
    map-side, so the windows run over histograms rather than input rows.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        *group_cols,
        value_col,
        floor(col(value_col) / bucket_width).alias("bucket"),
        (col(weight_col) if weight_col else lit(1)).alias("size"),
    )
    bucket_key = [*group_cols, "bucket"]
    size_sum = F.sum("size")

    window = Window.partitionBy(*group_cols)
    offset = size_sum.over(window.orderBy("bucket")) - col("size")
    rank_in_bucket = {
        name: fn(size_sum.over(window)) - offset for name, fn in ranks.items()
    }
    buckets = (
        values.groupBy(bucket_key)
        .agg(size_sum.alias("size"))
        .withColumns(rank_in_bucket)
    )
    contains_rank = reduce(or_, (col(name).between(1, col("size")) for name in ranks))
    target_buckets = materialize(buckets.filter(contains_rank).drop("size"))

    # Spark pushes the semi-join below the aggregate whenever it can broadcast the buckets.
    counts = values.groupBy(*bucket_key, value_col).agg(size_sum.alias("size"))
    matched = counts.join(target_buckets, bucket_key, "left_semi").join(
        target_buckets, bucket_key
    )
    cumulative = matched.withColumn(
        "reached", size_sum.over(Window.partitionBy(bucket_key).orderBy(value_col))
    )
    rank_reached = {name: col(name).between(1, col("reached")) for name in ranks}
    return cumulative.groupBy(*group_cols).agg(
        *(F.min(when(rank_reached[name], col(value_col))).alias(name) for name in ranks)
    )
