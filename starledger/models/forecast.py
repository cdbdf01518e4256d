"""Forecast monthly review volume per product family from level, seasonality and growth."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    lit,
    months_between,
    pmod,
    posexplode,
    try_divide,
    when,
)

from starledger.functions.measures import or_zero
from starledger.functions.times import utc_month
from starledger.operators.versions import filter_dated
from starledger.sources.scratch import materialize

# Weight of each month relative to the next in a family's exponentially smoothed level.
DECAY_FACTOR = 0.9
SEASON_YEARS = 3
# Pseudocount added to each calendar month, so that sparse data yields flat seasonality.
SEASON_PRIOR = 50


def forecast_volume(reviews: DataFrame, start: datetime) -> DataFrame:
    """Forecast twelve months of review counts per family, beginning with the month of `start`.

    Only earlier months are used for fitting, and families with no earlier reviews are omitted.
    A family's level is the exponentially weighted moving average of its monthly counts. Growth is
    the factor that scales the levels from a year earlier to last year's actual total, and
    seasonality is each calendar month's share of reviews in recent years. `review_count` holds the
    actual count for comparison.
    """
    start_month = lit(start.astimezone(UTC).date().replace(day=1))
    month_offset = (
        months_between(utc_month("timestamp"), start_month).cast("int").alias("step")
    )
    counts = materialize(
        filter_dated(reviews).groupBy("parent_asin", month_offset).count()
    )
    step, count = col("step"), col("count")

    def smoothed_level(end: int) -> Column:
        return F.sum(
            when(
                step < end,
                count * (1 - DECAY_FACTOR) * F.pow(DECAY_FACTOR, end - 1 - step),
            )
        )

    by_family = counts.filter(step < 0).groupBy("parent_asin")
    last_year_count = F.sum(when(step >= -12, count)).alias("last_year")
    levels = smoothed_level(0).alias("now"), smoothed_level(-12).alias("then")
    families = materialize(by_family.agg(*levels, last_year_count))
    actual_total = F.sum(when(col("then").isNotNull(), col("last_year")))
    growth = (
        families.agg(try_divide(actual_total, 12 * F.sum("then"))).first()[0] or 1.0
    )
    recent_counts = counts.filter(step.between(-12 * SEASON_YEARS, -1))
    by_month = dict(
        recent_counts.groupBy(pmod(step, lit(12))).agg(F.sum(count)).collect()
    )
    seasonal_totals = [by_month.get(month, 0) + SEASON_PRIOR for month in range(12)]

    factors = lit(
        [growth * 12 * total / sum(seasonal_totals) for total in seasonal_totals]
    )
    forecasts = families.select("*", posexplode(factors).alias("step", "factor"))
    return forecasts.join(counts, ["parent_asin", "step"], "left").select(
        "parent_asin",
        add_months(start_month, step).alias("month"),
        or_zero(count).alias("review_count"),
        (col("now") * col("factor")).alias("predicted_count"),
    )
