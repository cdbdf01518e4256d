"""Rank rows per group or globally, without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from starledger.sources.scratch import materialize


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based `rank`.

    For `n` up to 1000, Spark applies the limit in each map task before the shuffle, so even a
    heavily skewed group shuffles at most `n` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def top_overall(df: DataFrame, order_cols: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `rank`. Only those are ranked in a single task."""
    top_rows = df.orderBy(*order_cols).limit(n)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_cols)))


def top_with_detail(
    totals: DataFrame,
    key_col: str,
    metric_col: str,
    n: int,
    df: DataFrame,
    agg_expr: Column,
) -> DataFrame:
    """Return the top `n` keys by `metric_col`, each with `agg_expr` computed over its `df` rows.

    An exact distinct count over all keys would shuffle nearly every row. Broadcasting the top
    keys (at most `n`) means that only their rows are shuffled.
    """
    order_cols = [desc(metric_col), key_col]
    top_keys = broadcast(totals.orderBy(*order_cols).limit(n))
    return (
        df.join(top_keys, key_col)
        .groupBy(totals.columns)
        .agg(agg_expr)
        .orderBy(*order_cols)
        .limit(n)
    )


def rank_all(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based `rank` by `order_cols`, which must not produce ties.

    Rows are range-sorted and numbered within their partitions. Only the partition sizes (one row
    each) are summed in a single task, then broadcast as offsets.
    """
    id_cols = {
        "_partition": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order_cols).withColumns(id_cols))
    sizes = indexed.groupBy("_partition").agg(
        count("*").alias("size"), F.max("_place").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_partition"))
    offsets = sizes.select(
        "_partition", (cumulative_count - col("last")).alias("_offset")
    )
    return indexed.join(broadcast(offsets), "_partition").select(
        *df.columns, (col("_place") + col("_offset")).alias("rank")
    )


def rank_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of `column` with its row `count` and 1-based `rank`.

    Ranks preserve the sort order of the values, so they can replace long IDs in a shuffle.
    """
    return rank_all(df.groupBy(column).count(), [column])


def with_offsets(
    df: DataFrame, order_cols: Sequence[Column | str], size_col: str
) -> DataFrame:
    """Add `offset`, the sum of `size_col` over all preceding rows when sorted by `order_cols`.

    Each range partition is summed independently. Only the partition totals (one row each) are
    accumulated in a single task, then broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn("_range", spark_partition_id())
    )
    window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = partitioned.groupBy("_range").agg(F.sum(size_col).alias(size_col))
    range_start = F.sum(size_col).over(window.orderBy("_range")) - col(size_col)
    range_offsets = totals.select("_range", range_start.alias("_start"))
    local_offset = F.sum(size_col).over(
        window.partitionBy("_range").orderBy(*order_cols)
    ) - col(size_col)
    return partitioned.join(broadcast(range_offsets), "_range").select(
        *df.columns, (col("_start") + local_offset).alias("offset")
    )
