"""Point-in-time product ratings as of each review's timestamp."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, try_divide, unix_seconds

from starledger.functions import measures as m
from starledger.functions.times import SECONDS_PER_DAY, period_number
from starledger.operators.skew import ROWS_PER_TASK, apply_by_group_size, lookup_join
from starledger.operators.versions import filter_dated
from starledger.schemas import KEY
from starledger.sources.scratch import materialize

YEAR_DAYS = 365

_REVIEW_COLUMNS = [*KEY, "timestamp", "rating"]
_TOTAL_COLUMNS = ["review_count", "rating_sum"]


def build_rating_timeline(
    reviews: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each dated review with the count and mean rating of its product's prior reviews.

    Expects deduplicated reviews. Only strictly earlier reviews count as prior, and
    `prior_year_avg_rating` is limited to a 365-day lookback.
    """
    dated_reviews = materialize(filter_dated(reviews).select(_REVIEW_COLUMNS))
    totals = apply_by_group_size(
        dated_reviews,
        ["asin"],
        _prior_totals_by_product,
        _prior_totals_for_skewed_products,
        rows_per_task,
    )

    def avg_rating(period: str) -> Column:
        return try_divide(f"{period}_rating_sum", f"{period}_review_count")

    return totals.select(
        *_REVIEW_COLUMNS,
        col("prior_review_count").alias("prior_count"),
        avg_rating("prior").alias("prior_avg_rating"),
        avg_rating("year").alias("prior_year_avg_rating"),
    )


def _prior_totals_by_product(rows: DataFrame) -> DataFrame:
    window = Window.partitionBy("asin").orderBy("second")
    total_exprs = {}
    for name, value in zip(_TOTAL_COLUMNS, [lit(1), col("rating")]):
        total_exprs[f"prior_{name}"] = _sum_before(value, window)
        total_exprs[f"year_{name}"] = _trailing_sum(
            value, window, YEAR_DAYS * SECONDS_PER_DAY
        )
    with_seconds = rows.withColumn("second", unix_seconds("timestamp"))
    return with_seconds.withColumns(total_exprs).drop("second")


def _prior_totals_for_skewed_products(rows: DataFrame) -> DataFrame:
    """Compute prior totals for skewed products with too many reviews to sort in one task.

    Full days are covered by running sums over each product's daily totals. That leaves two
    partial days: the review date and the date 365 days earlier. Partitioning the per-second
    totals by day number modulo 365 makes those two days adjacent in the same window partition.
    """
    day = period_number("timestamp", SECONDS_PER_DAY).alias("day")
    second_totals = rows.groupBy("asin", "timestamp").agg(
        m.review_count(), m.rating_sum()
    )
    daily_totals = rows.groupBy("asin", day).agg(m.review_count(), m.rating_sum())

    daily_window = Window.partitionBy("asin").orderBy("day")
    full_day_totals = daily_totals.select(
        "asin",
        "day",
        *(
            _sum_before(name, daily_window).alias(f"whole_prior_{name}")
            for name in _TOTAL_COLUMNS
        ),
        *(
            _trailing_sum(name, daily_window, YEAR_DAYS - 1).alias(f"whole_year_{name}")
            for name in _TOTAL_COLUMNS
        ),
    )

    with_time_keys = second_totals.select(
        "*", day, unix_seconds("timestamp").alias("second")
    )
    cycle_window = Window.partitionBy("asin", "cycle_day").orderBy("second")
    intraday_window = Window.partitionBy("asin", "cycle_day", "day").orderBy("second")
    year_exprs = {
        f"year_{name}": _trailing_sum(name, cycle_window, YEAR_DAYS * SECONDS_PER_DAY)
        for name in _TOTAL_COLUMNS
    }
    prior_exprs = {
        f"prior_{name}": _sum_before(name, intraday_window) for name in _TOTAL_COLUMNS
    }
    partial_day_totals = (
        with_time_keys.withColumn("cycle_day", pmod("day", lit(YEAR_DAYS)))
        .withColumns(year_exprs)
        .withColumns(prior_exprs)
    )

    combined_totals = partial_day_totals.join(full_day_totals, ["asin", "day"]).select(
        "asin",
        "timestamp",
        *(
            (col(name) + col(f"whole_{name}")).alias(name)
            for name in year_exprs | prior_exprs
        ),
    )
    return lookup_join(rows, combined_totals, ["asin", "timestamp"])


def _sum_before(value: Column | str, window: WindowSpec, skip: int = 0) -> Column:
    return m.or_zero(
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, -skip - 1))
    )


def _trailing_sum(value: Column | str, window: WindowSpec, lookback: int) -> Column:
    # Subtract two running sums: Spark recomputes a sliding frame for every row, but evaluates
    # an expanding frame incrementally.
    return _sum_before(value, window) - _sum_before(value, window, skip=lookback)
