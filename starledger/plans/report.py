"""The standard report: overview, product, trend and reviewer analyses, plus chart data."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, lit, when

from starledger.analytics import charts, overview, products, reviewers, trends
from starledger.functions.times import utc_month
from starledger.sources.database import Change, Database
from starledger.sources.scratch import materialize, scratch_scope
from starledger.sources.store import ReviewStore

logger = logging.getLogger(__name__)

# Default report output folder, relative to the data folder.
OUTPUT_FOLDER = "analysis_output"
# Table of (date, loaded_reviews): monthly counts of current reviews from a dump or the feed.
LOADED_PER_MONTH = "loaded_per_month"

ANALYSES = {
    "data_overview": overview.data_overview,
    "rating_distribution": overview.rating_distribution,
    "verified_vs_unverified": overview.verified_vs_unverified,
    "product_popularity": products.product_popularity,
    "temporal_trends": trends.temporal_trends,
    "user_behavior": reviewers.user_behavior,
}
# Maps each chart table to its builder function and the analyses it depends on.
CHARTS = {
    "chart_series": (
        charts.chart_series,
        [
            "rating_distribution",
            "product_popularity",
            "temporal_trends",
            "user_behavior",
        ],
    ),
    "user_histograms": (charts.user_histograms, ["user_behavior"]),
}

_ANALYSED_COLUMNS = [
    "asin",
    "user_id",
    "rating",
    "helpful_vote",
    "verified_purchase",
    "timestamp",
]
# These need no ID columns, so they share one small aggregate instead of each scanning the reviews.
_PREAGGREGATED_ANALYSES = {"rating_distribution", "verified_vs_unverified"}


def write_store_report(
    store: ReviewStore, output_dir: str | None = None, count_loaded: bool = False
) -> dict[str, DataFrame]:
    """Write all report tables to the database at `output_dir` and return them keyed by name.

    `count_loaded` adds the table `LOADED_PER_MONTH`, without another pass over the reviews.
    Raises `MissingTableError` if the store has no reviews table.
    """
    reviews = store.current("reviews")
    with Database(store.spark, output_dir).change() as change:
        tables = _write_analyses(change, reviews, list(ANALYSES), count_loaded)
        tables |= change.replace_all({name: _chart(name, tables) for name in CHARTS})
    for name in tables:
        logger.info("%s: %s", name, *change.database.locations(name))
    return tables


def write_chart(
    reviews: DataFrame, name: str, output_dir: str | None = None
) -> DataFrame:
    """Write one `CHARTS` table from current reviews, along with only the analyses it depends on."""
    _, dependencies = CHARTS[name]
    with Database(reviews.sparkSession, output_dir).change() as change:
        return change.replace(
            name, _chart(name, _write_analyses(change, reviews, dependencies))
        )


def summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the report's summary metrics as (section, item, review_count, avg_rating)."""

    def build_section(
        name: str, df: DataFrame, item: Column, count_col: str, avg_col: str
    ) -> DataFrame:
        return df.select(
            lit(name).alias("section"),
            item.cast("string").alias("item"),
            coalesce(count_col, lit(0)).alias("review_count"),
            col(avg_col).cast("double").alias("avg_rating"),
        )

    ratings = tables["rating_distribution"]
    rating_sum = F.sum(col("rating") * col("count"))
    total = ratings.agg(
        F.sum("count").alias("reviews"), (rating_sum / F.sum("count")).alias("mean")
    )
    result = build_section("total", total, lit("all"), "reviews", "mean")
    result = result.union(
        build_section("rating", ratings, col("rating"), "count", "rating")
    )
    for name, table, item, count_col in [
        ("verified", "verified_vs_unverified", col("verified_purchase"), "count"),
        ("product", "product_popularity", col("asin"), "review_count"),
        ("user", "user_behavior", col("user_id"), "total_reviews"),
        ("month", "temporal_trends", date_format("date", "yyyy-MM"), "review_count"),
    ]:
        result = result.union(
            build_section(name, tables[table], item, count_col, "avg_rating")
        )
    return result


def _write_analyses(
    change: Change, reviews: DataFrame, names: list[str], count_loaded: bool = False
) -> dict[str, DataFrame]:
    month_if_loaded = when(col("source").isNotNull(), utc_month("timestamp"))
    extra_cols = {"date": month_if_loaded} if count_loaded else {}
    preaggregated = _PREAGGREGATED_ANALYSES.intersection(names)
    with scratch_scope(reviews.sparkSession):
        base_df = materialize(
            reviews.withColumns(extra_cols).select(*_ANALYSED_COLUMNS, *extra_cols)
        )
        counts = base_df.groupBy("rating", "verified_purchase", *extra_cols).count()
        if len(preaggregated) > 1:
            counts = materialize(counts)
        tables = {
            name: (
                ANALYSES[name](counts, "count")
                if name in preaggregated
                else ANALYSES[name](base_df)
            )
            for name in names
        }
        if count_loaded:
            by_month = counts.filter(col("date").isNotNull()).groupBy("date")
            tables[LOADED_PER_MONTH] = by_month.agg(
                F.sum("count").alias("loaded_reviews")
            )
        return change.replace_all(tables)


def _chart(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    build_chart, dependencies = CHARTS[name]
    return build_chart(*(tables[table] for table in dependencies))
