"""Chart data for the report, computed from its small aggregate tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from starledger.operators.ranking import top_overall

# Number of bins for each histogram of the most active users.
HISTOGRAM_BINS = {"total_reviews": 30, "avg_rating": 20, "verified_ratio": 20}
TOP_PRODUCT_BARS = 20


def chart_series(
    ratings: DataFrame, products: DataFrame, months: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the (panel, label, x, y) points for every bar, line and scatter panel.

    The inputs are the rating distribution, product popularity, temporal trends and user
    behaviour tables. The two monthly line charts use the label as the x axis.
    """
    top_products = top_overall(
        products, [desc("review_count"), "asin"], TOP_PRODUCT_BARS
    )
    return (
        _to_panel_rows("rating_bar", ratings, "rating", "rating", "count")
        .union(
            _to_panel_rows("top_products", top_products, "asin", "rank", "review_count")
        )
        .union(
            _to_panel_rows(
                "rating_vs_count", products, "asin", "review_count", "avg_rating"
            )
        )
        .union(_to_panel_rows("monthly_reviews", months, "date", None, "review_count"))
        .union(_to_panel_rows("monthly_rating", months, "date", None, "avg_rating"))
        .union(
            _to_panel_rows(
                "activity_helpfulness",
                users,
                "user_id",
                "total_reviews",
                "helpfulness_ratio",
            )
        )
    )


def user_histograms(users: DataFrame) -> DataFrame:
    """Compute histograms of review count, mean rating and verified ratio from user behaviour."""
    review_count = col("total_reviews")
    fractions = {
        "total_reviews": (review_count, lit(1)),
        "avg_rating": (F.round(col("avg_rating") * review_count), review_count),
        "verified_ratio": (col("verified_purchases"), review_count),
    }
    observations = [
        struct(
            lit(measure).alias("measure"),
            lit(HISTOGRAM_BINS[measure]).alias("bins"),
            numerator.cast("bigint").alias("numerator"),
            denominator.cast("bigint").alias("denominator"),
        )
        for measure, (numerator, denominator) in fractions.items()
    ]
    return compute_equal_width_histograms(
        users.select(inline(array(*observations))), "users"
    )


def compute_equal_width_histograms(fractions: DataFrame, count_col: str) -> DataFrame:
    """Count (measure, bins, numerator, denominator) rows in equal-width bins per measure.

    Bins span the measure's range and include their lower edge; the last includes both edges. Empty
    bins are returned too. If all values are equal, the range is padded by 0.5 on each side. Bins
    are assigned with integer arithmetic, as floating-point error would misplace edge values such
    as 7/20. Intended for a report's top-N rows, since each measure is processed in a single task.
    """
    exact_fraction = struct(
        (col("numerator") / col("denominator")).alias("value"),
        col("numerator").cast("decimal(19,0)").alias("top"),
        col("denominator").cast("decimal(19,0)").alias("bottom"),
    )
    measure_window = Window.partitionBy("measure")
    with_bounds = fractions.withColumn("own", exact_fraction).withColumns(
        {
            "low": F.min("own").over(measure_window),
            "high": F.max("own").over(measure_window),
        }
    )
    value = col("own")
    low = col("low")
    high = col("high")
    bins = col("bins")

    def offset_numerator(fraction: Column) -> Column:
        return fraction["top"] * low["bottom"] - low["top"] * fraction["bottom"]

    is_constant = offset_numerator(high) == 0
    raw_bin = call_function(
        "div",
        bins * offset_numerator(value) * high["bottom"],
        offset_numerator(high) * value["bottom"],
    )
    padding = when(is_constant, 0.5).otherwise(0.0)
    binned = with_bounds.select(
        "measure",
        when(is_constant, floor(bins / 2))
        .otherwise(least(raw_bin, bins - 1))
        .alias("own_bin"),
        (low["value"] - padding).alias("start"),
        ((high["value"] - low["value"] + 2 * padding) / bins).alias("width"),
        explode(sequence(lit(0), bins - 1)).alias("bin"),
    )
    bin_index = col("bin")
    start = col("start")
    width = col("width")
    return binned.groupBy(
        "measure",
        bin_index,
        (start + bin_index * width).alias("bin_lo"),
        (start + (bin_index + 1) * width).alias("bin_hi"),
    ).agg(count_if(col("own_bin") == bin_index).alias(count_col))


def _to_panel_rows(
    panel: str, df: DataFrame, label: str, x: str | None, y: str
) -> DataFrame:
    return df.select(
        lit(panel).alias("panel"),
        col(label).cast("string").alias("label"),
        (col(x) if x else lit(None)).cast("double").alias("x"),
        col(y).cast("double").alias("y"),
    )
