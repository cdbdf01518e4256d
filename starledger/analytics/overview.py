"""Summary statistics for the dataset. Every function takes current reviews."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    shiftleft,
    shiftright,
    transform,
    when,
)

from starledger.functions import measures as m
from starledger.functions.times import utc_year

# A cube cell is packed into one integer with a bit field per dimension. A field holds 0 for null,
# `_ALL` for a subtotal, or the value plus `_BIAS`, which leaves room for any year or rating.
_FIELD_BITS = 21
_ALL = 2**_FIELD_BITS - 1
_BIAS = 2 ** (_FIELD_BITS - 1)
_SHIFTS = {"year": 0, "rating": _FIELD_BITS, "verified": 2 * _FIELD_BITS}


def data_overview(reviews: DataFrame) -> DataFrame:
    """Return one row with the review, product and reviewer counts and the date range."""
    return reviews.agg(
        count("*").alias("total_reviews"),
        m.unique_products(),
        m.unique_users(),
        F.min("timestamp").alias("min_date"),
        F.max("timestamp").alias("max_date"),
    )


def rating_distribution(reviews: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the count and percentage of reviews for each observed rating.

    If given, the `weight` column holds the number of reviews each row represents.
    """
    counts = reviews.groupBy("rating").agg(_count(weight))
    total = counts.agg(F.sum("count")).scalar()
    return counts.withColumn("percentage", col("count") * 100.0 / total).orderBy(
        "rating"
    )


def verified_vs_unverified(reviews: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the review count and mean rating by verified purchase status.

    If given, the `weight` column holds the number of reviews each row represents.
    """
    avg_rating = _weighted_rating(weight) if weight else m.avg_rating()
    return reviews.groupBy("verified_purchase").agg(_count(weight), avg_rating)


def review_concentration(reviews: DataFrame) -> DataFrame:
    """Compute the distribution of review counts per user and per product, with cumulative shares.

    `entity_share` is the share of users or products with at least `reviews_each` reviews, and
    `review_share` is their share of all reviews. The windows run over distinct count values,
    of which n reviews can produce at most sqrt(2n).
    """
    activity = (
        _explode_entities(reviews)
        .groupBy("entity", "id")
        .agg(count("*").alias("reviews_each"))
    )
    histogram = activity.groupBy("entity", "reviews_each").agg(
        count("*").alias("entities")
    )
    entity_window = Window.partitionBy("entity")
    cumulative_window = entity_window.orderBy(desc("reviews_each"))

    def cumulative_share(amount: Column) -> Column:
        return F.sum(amount).over(cumulative_window) / F.sum(amount).over(entity_window)

    return histogram.withColumns(
        {
            "entity_share": cumulative_share(col("entities")),
            "review_share": cumulative_share(col("entities") * col("reviews_each")),
        }
    )


def build_dashboard_cube(reviews: DataFrame) -> DataFrame:
    """Aggregate review metrics by year, rating and verified status, labelling subtotals 'all'.

    A standard cube with two distinct counts would expand every review to 24 rows before the
    shuffle. Instead, each product and user is reduced to one row with its set of base cells. That
    set is rolled up to the eight grouping sets within the row, so no task has to track distinct
    entities per grouping set.
    """
    cell = _encode_cell(
        year=utc_year("timestamp"),
        rating=col("rating"),
        verified=col("verified_purchase"),
    )
    # Treat each base cell as an entity too ('finest'), which carries the additive measures.
    entities = (
        reviews.select("asin", "user_id", "rating", "helpful_vote", cell.alias("cell"))
        .withColumnsRenamed({"asin": "product", "user_id": "user"})
        .withColumn("finest", col("cell").cast("string"))
        .unpivot(
            ["cell", "rating", "helpful_vote"],
            ["product", "user", "finest"],
            "entity",
            "id",
        )
    )
    per_entity = entities.groupBy("entity", "id").agg(
        collect_set("cell").alias("cells"),
        m.review_count(),
        m.rating_sum(),
        m.total_helpful_votes(),
    )

    def sum_base_cells(measure: str) -> Column:
        return F.sum(when(col("entity") == "finest", col(measure)))

    exploded = per_entity.withColumn("cell", explode(_add_subtotal_cells("cells")))
    metrics = exploded.groupBy("cell").agg(
        sum_base_cells("review_count").alias("review_count"),
        (sum_base_cells("rating_sum") / sum_base_cells("review_count")).alias(
            "avg_rating"
        ),
        count_if(col("entity") == "product").alias("unique_products"),
        count_if(col("entity") == "user").alias("unique_users"),
        sum_base_cells("total_helpful_votes").alias("total_helpful_votes"),
    )
    return metrics.select(
        coalesce(_decode_dimension("year", "int"), lit("unknown")).alias("year"),
        _decode_dimension("rating", "int").alias("rating"),
        _decode_dimension("verified", "boolean").alias("verified"),
        *metrics.columns[1:],
    )


def _encode_cell(**values: Column) -> Column:
    """Pack the dimension values into the integer key of a base cell."""
    return sum(
        shiftleft(m.or_zero(values[name].cast("bigint") + _BIAS), shift)
        for name, shift in _SHIFTS.items()
    )


def _add_subtotal_cells(cells_col: str) -> Column:
    """Extend an array of base cells with all their subtotal cells, without duplicates."""
    grouping_masks = [
        sum(masks)
        for masks in product(*((0, _ALL << shift) for shift in _SHIFTS.values()))
    ]
    expanded = transform(
        cells_col, lambda cell: array(*map(cell.bitwiseOR, grouping_masks))
    )
    return array_distinct(flatten(expanded))


def _decode_dimension(dimension: str, dtype: str) -> Column:
    """Unpack a dimension's value from the `cell` column as a string."""
    field = shiftright("cell", _SHIFTS[dimension]).bitwiseAND(_ALL)
    return when(field == _ALL, "all").when(
        field > 0, (field - _BIAS).cast(dtype).cast("string")
    )


def _explode_entities(reviews: DataFrame) -> DataFrame:
    """Unpivot each review into two (entity, id) rows, one for 'user' and one for 'product'."""
    renamed = reviews.withColumnsRenamed({"user_id": "user", "asin": "product"})
    return renamed.unpivot([], ["user", "product"], "entity", "id")


def _count(weight: str | None) -> Column:
    return (F.sum(weight) if weight else count("*")).alias("count")


def _weighted_rating(weight: str) -> Column:
    rating_weight = when(col("rating").isNotNull(), col(weight))
    return (F.sum(col("rating") * rating_weight) / F.sum(rating_weight)).alias(
        "avg_rating"
    )
