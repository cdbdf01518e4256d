"""The dashboard cube's memory usage stays low regardless of user and product cardinality."""

from pyspark.sql.functions import col, lit, shiftright

from starledger.analytics.overview import build_dashboard_cube
from tests.comparing import collect_sorted_rows, traffic


def test_distinct_values_are_not_buffered_per_grouping_set(spark, tmp_path):
    num_rows = 200_000
    reviews_df = spark.range(num_rows, numPartitions=8).select(
        col("id").cast("string").alias("asin"),
        shiftright("id", 1).cast("string").alias("user_id"),
        lit(None).cast("timestamp").alias("timestamp"),
        lit(-32768).cast("smallint").alias("rating"),
        lit(False).alias("verified_purchase"),
        lit(2).alias("helpful_vote"),
    )
    with traffic(spark, tmp_path) as metrics:
        cube_rows = collect_sorted_rows(build_dashboard_cube(reviews_df))
    assert cube_rows == [
        (
            year,
            rating,
            verified,
            num_rows,
            -32768.0,
            num_rows,
            num_rows // 2,
            2 * num_rows,
        )
        for year in ("all", "unknown")
        for rating in ("-32768", "all")
        for verified in ("all", "false")
    ]
    assert 0 < metrics.most_held < 100 * 2**20
