"""Review volume and rating trends. All functions expect deduplicated reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    pmod,
    sequence,
    weekday,
    when,
    year,
)

from starledger.functions import measures as m
from starledger.functions.times import (
    SECONDS_PER_HOUR,
    looks_like_epoch_seconds,
    month_number,
    period_number,
    utc_day,
    utc_month,
)
from starledger.operators.versions import filter_dated
from starledger.sources.scratch import materialize

WEEK_DAYS = 7
ACTIVE_WINDOW_DAYS = 28


def temporal_trends(
    reviews: DataFrame, *extra: Column, max_months: int = 1000
) -> DataFrame:
    """Compute monthly review, product and user counts, average rating and `extra` aggregates."""
    by_month = filter_dated(reviews).groupBy(utc_month("timestamp").alias("date"))
    monthly_stats = by_month.agg(
        m.review_count(), *extra, m.avg_rating(), m.unique_products(), m.unique_users()
    )
    earliest = monthly_stats.orderBy("date").limit(max_months)
    return earliest.select(
        year("date").alias("year"), F.month("date").alias("month"), "*"
    )


def compute_monthly_growth(reviews: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth, plus new users and products per month."""
    month = utc_month("timestamp")
    # Unpivot the month as a third ID type to get monthly review counts in the same pass.
    ids = filter_dated(reviews).select(
        month.alias("month"), "user_id", "asin", month.cast("string").alias("calendar")
    )
    first_seen = (
        ids.unpivot("month", ["user_id", "asin", "calendar"], "kind", "id")
        .groupBy("kind", "id")
        .agg(F.min("month").alias("month"), m.review_count())
    )
    id_type = col("kind")
    count = col("review_count")
    monthly_stats = first_seen.groupBy("month").agg(
        F.sum(when(id_type == "calendar", count)).alias("review_count"),
        count_if(id_type == "user_id").alias("new_users"),
        count_if(id_type == "asin").alias("new_products"),
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy(month_number("month"))

    def growth_ratio(lag_months: int) -> Column:
        return count / F.sum(count).over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )

    return monthly_stats.select(
        "month",
        count,
        F.sum(count).over(month_window).alias("cumulative_count"),
        growth_ratio(1).alias("month_ratio"),
        growth_ratio(12).alias("year_ratio"),
        "new_users",
        "new_products",
    )


def compute_daily_trends(reviews: DataFrame) -> DataFrame:
    """Compute rolling 7-day metrics and 28-day active users for every day in the review range.

    A user is active from a review date until 28 days later or until their next review date,
    whichever comes first. A user's intervals never overlap, so a simple sum gives the exact
    distinct count without exploding each review into 28 rows.
    """
    by_user_day = filter_dated(reviews).groupBy(
        "user_id", utc_day("timestamp").alias("day")
    )
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    intervals = materialize(
        by_user_day.agg(m.review_count(), m.rating_sum())
        .withColumn(
            "spell", least(datediff(next_active_day, "day"), lit(ACTIVE_WINDOW_DAYS))
        )
        .groupBy("day", "spell")
        .agg(*m.sums("review_count", "rating_sum"), F.count("*").alias("users"))
    )
    day_offset = col("age")

    def rolling_sum(column: str, window_days: Column | int) -> Column:
        return F.sum(when(day_offset < window_days, col(column)))

    exploded = intervals.withColumn(
        "age", explode(sequence(lit(0), lit(ACTIVE_WINDOW_DAYS - 1)))
    )
    rolling_stats = exploded.groupBy(date_add("day", day_offset).alias("day")).agg(
        rolling_sum("review_count", 1).alias("review_count"),
        rolling_sum("review_count", WEEK_DAYS).alias("count_7d"),
        (
            rolling_sum("rating_sum", WEEK_DAYS)
            / rolling_sum("review_count", WEEK_DAYS)
        ).alias("avg_rating_7d"),
        rolling_sum("users", col("spell")).alias("active_users_28d"),
    )
    date_range = intervals.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    date_spine = date_range.select(explode("days").alias("day"))
    return date_spine.join(rolling_stats, "day", "left").fillna(
        0, ["review_count", "count_7d", "active_users_28d"]
    )


def compute_seasonality(reviews: DataFrame) -> DataFrame:
    """Compute volume and average rating by UTC calendar `cycle` to separate season from trend.

    `position` is the 'month' (1-12), 'weekday' (1-7, starting Monday) or 'hour' (0-23).
    `volume_index` is relative to a uniform distribution, so 1 means average volume. Timestamps
    that look like misparsed epoch seconds are excluded.
    """
    day = utc_day("timestamp")
    date_parts = {
        "month": F.month(day),
        "weekday": weekday(day) + 1,
        "hour": pmod(period_number("timestamp", SECONDS_PER_HOUR), lit(24)).cast("int"),
    }
    with_date_parts = reviews.filter(
        ~looks_like_epoch_seconds("timestamp")
    ).withColumns(date_parts)
    seasonal_stats = (
        with_date_parts.unpivot("rating", list(date_parts), "cycle", "position")
        .groupBy("cycle", "position")
        .agg(m.review_count(), m.avg_rating())
    )
    cycle = col("cycle")
    count = col("review_count")
    cycle_length = (
        when(cycle == "month", 12).when(cycle == "weekday", WEEK_DAYS).otherwise(24)
    )
    cycle_total = F.sum(count).over(Window.partitionBy(cycle))
    return seasonal_stats.withColumn("volume_index", count * cycle_length / cycle_total)
