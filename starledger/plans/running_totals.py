"""Summary tables that are kept up to date from new log rows instead of being rebuilt.

A new row that wins its key is added to the totals, and the row that it displaces is taken back.
Rows may therefore come in any order and any number of times. An update shuffles only the new
rows and what they touch; the remembered state is scanned, a few narrow columns of it. The first
update, which brings the whole backlog, has no state to look anything up in and skips that.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, try_divide, when
from pyspark.sql.types import StructType

from starledger.functions import measures as m
from starledger.functions.times import utc_month
from starledger.operators.keys import prefilter_by_batch_keys
from starledger.operators.versions import (
    current_reviews,
    filter_dated,
    latest_per_key,
    version_order,
)
from starledger.schemas import KEY
from starledger.sources.database import Change, Database
from starledger.sources.scratch import materialize

MONTHLY_TRENDS = "monthly_trends"
MONTHLY_TRENDS_SCHEMA = (
    "month date, review_count bigint, rating_sum bigint, avg_rating double,"
    " unique_products bigint, unique_users bigint"
)
PRODUCT_TOTALS = "product_totals"
PRODUCT_TOTALS_SCHEMA = (
    "asin string, review_count bigint, rating_sum bigint, avg_rating double, version bigint,"
    " total_helpful_votes bigint, total_negative_votes bigint, last_review timestamp"
)
# A state table is compacted after this many appends.
MAX_STATE_FOLDERS = 32


def update_monthly_trends(change: Change, log_rows: DataFrame) -> DataFrame:
    """Apply log rows to `monthly_trends` and return it. Months with no reviews left show zeros.

    Distinct counts stay exact because monthly review counts are also tracked per product and per
    user: a distinct count changes only when one of those counts goes to or from zero.
    """
    member_key = ["month", "kind", "id"]
    measures = ["review_count", "rating_sum"]

    def sum_by_member(rows: DataFrame) -> DataFrame:
        totals = rows.groupBy(member_key).agg(*m.sums(*measures))
        return totals.filter((col("review_count") != 0) | (col("rating_sum") != 0))

    signed_rows = filter_dated(
        _signed_changes(change, "monthly_trends_reviews", log_rows, "rating")
    )
    monthly = signed_rows.select(
        utc_month("timestamp").alias("month"), *KEY, *_signed_amounts()
    )
    member_deltas = sum_by_member(
        monthly.unpivot(["month", *measures], ["asin", "user_id"], "kind", "id")
    )
    is_initial_load = not change.has_files("monthly_trends_members")
    prev_state, member_deltas = append_state(
        change, "monthly_trends_members", member_deltas, sum_by_member
    )

    # limit(0) makes this side empty in the query plan, so Spark optimizes away the join below.
    affected = (
        prev_state.limit(0)
        if is_initial_load
        else prefilter_by_batch_keys(prev_state, member_deltas, member_key)
    )
    prev_totals = affected.groupBy(member_key).agg(
        F.sum("review_count").alias("before")
    )
    prev_count = m.or_zero("before")
    is_product = col("kind") == "asin"
    distinct_delta = (prev_count + col("review_count") > 0).cast("bigint") - (
        prev_count > 0
    ).cast("bigint")
    deltas = member_deltas.join(prev_totals, member_key, "left").select(
        "month",
        *(when(is_product, col(name)).otherwise(0).alias(name) for name in measures),
        when(is_product, distinct_delta).otherwise(0).alias("unique_products"),
        when(~is_product, distinct_delta).otherwise(0).alias("unique_users"),
    )
    by_month = union_with_stored(change, MONTHLY_TRENDS, deltas).groupBy("month")
    monthly_totals = by_month.agg(*m.sums(*measures, "unique_products", "unique_users"))
    return change.replace(MONTHLY_TRENDS, _with_avg_rating(monthly_totals))


def update_product_totals(change: Change, log_rows: DataFrame) -> DataFrame:
    """Append a new version to `product_totals` for each product affected by the log rows."""
    signed_rows = _signed_changes(
        change, "product_totals_reviews", log_rows, "rating", "helpful_vote"
    )
    deltas = signed_rows.select(
        "asin",
        *_signed_amounts(),
        (col("sign") * m.positive_votes()).alias("total_helpful_votes"),
        (col("sign") * m.negative_votes()).alias("total_negative_votes"),
        col("timestamp").alias("last_review"),
    )
    change.create(PRODUCT_TOTALS, StructType.fromDDL(PRODUCT_TOTALS_SCHEMA))
    if change.has_files(PRODUCT_TOTALS):
        deltas = materialize(deltas)
        prev_totals = _latest_totals(
            prefilter_by_batch_keys(change.read(PRODUCT_TOTALS), deltas, ["asin"])
        )
        deltas = deltas.union(prev_totals.select(deltas.columns))
    # A superseded row is never newer than its replacement, so the maximum needs no retraction.
    totals = deltas.groupBy("asin").agg(
        *m.sums(
            "review_count", "rating_sum", "total_helpful_votes", "total_negative_votes"
        ),
        F.max("last_review").alias("last_review"),
        lit(change.number).cast("bigint").alias("version"),
    )
    _, appended = append_state(
        change, PRODUCT_TOTALS, _with_avg_rating(totals), _latest_totals
    )
    return appended


def read_product_totals(database: Database) -> DataFrame:
    """Return the latest totals for each product."""
    return _latest_totals(database.read(PRODUCT_TOTALS)).drop("version")


def append_state(
    change: Change,
    table: str,
    rows: DataFrame,
    compact: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Append rows to a state table and return the previous state and the appended rows."""
    change.create(table, rows.schema)
    prev_state = change.read(table)
    if len(change.base.folders.get(table, [])) >= MAX_STATE_FOLDERS:
        prev_state = change.replace(table, compact(prev_state))
    return prev_state, change.append(table, rows)


def union_with_stored(change: Change, table: str, deltas: DataFrame) -> DataFrame:
    """Union the deltas with the matching columns of a summary table, if it exists."""
    if table not in change.base.schemas:
        return deltas
    return deltas.union(change.read(table).select(deltas.columns))


def _latest_totals(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["asin"], ["version"])


def _signed_changes(
    change: Change, state_table: str, log_rows: DataFrame, *value_cols: str
) -> DataFrame:
    """Return new latest versions with `sign` 1 and the rows they supersede with `sign` -1."""
    columns = [*version_order(log_rows), *value_cols]
    incoming = current_reviews(log_rows).select(*KEY, *columns)
    is_initial_load = not change.has_files(state_table)
    prev_state, incoming = append_state(change, state_table, incoming, current_reviews)
    if is_initial_load:
        return incoming.select(*KEY, lit(1).alias("sign"), *columns)
    existing = current_reviews(prefilter_by_batch_keys(prev_state, incoming))

    new, old = col("new"), col("old")
    joined = incoming.select(*KEY, struct(*columns).alias("new")).join(
        existing.select(*KEY, struct(*columns).alias("old")), KEY, "left"
    )
    stacked = stack(lit(2), lit(1), new, lit(-1), old).alias("sign", "row")
    signed_rows = joined.filter(old.isNull() | (new > old)).select(*KEY, stacked)
    return signed_rows.filter(col("row").isNotNull()).select(*KEY, "sign", "row.*")


def _signed_amounts() -> list[Column]:
    sign = col("sign")
    return [sign.alias("review_count"), (sign * col("rating")).alias("rating_sum")]


def _with_avg_rating(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_rating", try_divide("rating_sum", "review_count"))
