"""Approximate aggregates that use fixed-size sketches to avoid shuffling every distinct value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from starledger.functions import measures as m
from starledger.functions.times import utc_month
from starledger.operators.versions import filter_dated
from starledger.schemas import KEY

# HyperLogLog with 2^15 registers: a standard error of about 0.6% in at most 32 KiB.
_HLL_LG_CONFIG_K = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Capacity of the frequent-items sketch. The count error is below 0.025% of the total row count.
_MAX_ITEMS_TRACKED = 10_000


def approx_overview(log: DataFrame) -> DataFrame:
    """Return one row with the log's row count and estimated distinct reviews, products and users."""
    return log.agg(
        count("*").alias("stored_rows"),
        hll_sketch_estimate(_hll_sketch(*KEY)).alias("total_reviews"),
        hll_sketch_estimate(_hll_sketch("asin")).alias("unique_products"),
        hll_sketch_estimate(_hll_sketch("user_id")).alias("unique_users"),
    )


def build_monthly_sketches(reviews: DataFrame) -> DataFrame:
    """Aggregate current reviews into monthly counts and mergeable product and user sketches."""
    by_month = filter_dated(reviews).groupBy(utc_month("timestamp").alias("month"))
    return by_month.agg(
        m.review_count(),
        _hll_sketch("asin").alias("products"),
        _hll_sketch("user_id").alias("users"),
    )


def rollup_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the output of `build_monthly_sketches` into estimates per month, year and 'all'."""
    labels = [date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")]
    periods = sketches.withColumn("period", explode(array(*labels)))
    return periods.groupBy("period").agg(
        *m.sums("review_count"),
        hll_sketch_estimate(hll_union_agg("products")).alias("unique_products"),
        hll_sketch_estimate(hll_union_agg("users")).alias("unique_users"),
    )


def approx_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate length and vote percentiles per rating, for current reviews with `text_length`."""
    unpivoted = reviews.unpivot(
        "rating", ["text_length", "helpful_vote"], "measure", "value"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        unpivoted.filter(col("value").isNotNull())
        .groupBy("rating", "measure")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "values")
    return quantiles.select(
        "*", explode(percentile_map).alias("percent", "value")
    ).select("rating", "measure", "percent", "value_count", "value")


def find_frequent_ids(log: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find products, families and users estimated to appear in at least `min_share` of log rows."""
    # Request twice as many ids as can reach `min_share`, since the sketch may overestimate.
    k = min(round(2 / min_share), _MAX_ITEMS_TRACKED)
    top_k = call_function("approx_top_k", col("id"), lit(k), lit(_MAX_ITEMS_TRACKED))
    top_ids = (
        log.unpivot([], KEY, "id_column", "id")
        .groupBy("id_column")
        .agg(top_k.alias("leaders"), count("*").alias("total_rows"))
    )
    candidates = top_ids.select(
        "id_column", inline("leaders").alias("id", "estimated_rows"), "total_rows"
    )
    return candidates.filter(col("estimated_rows") >= min_share * col("total_rows"))


def _hll_sketch(*columns: str) -> Column:
    # Hash the ids first because the sketch ignores empty strings, which must be counted too.
    return hll_sketch_agg(xxhash64(*columns), _HLL_LG_CONFIG_K)
