"""Export reviews for downstream tools, as a denormalized table or a SQL query result."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starledger.functions.times import utc_year
from starledger.schemas import IMAGE_FIELDS, KEY, REVIEW_FIELDS
from starledger.sources.database import Database
from starledger.sources.filesystem import literal_path
from starledger.sources.scratch import checkpoint

logger = logging.getLogger(__name__)


def export_with_images(
    reviews: DataFrame, images: DataFrame, output: Database
) -> DataFrame:
    """Publish current reviews joined to their current image, partitioned by `review_year`.

    Rows are written directly from the join tasks, so a skewed year does not become a bottleneck.
    """
    flagged_images = images.select(*KEY, *IMAGE_FIELDS, lit(True).alias("has_image"))
    denormalized = reviews.join(flagged_images, KEY, "left").select(
        *KEY,
        *REVIEW_FIELDS,
        utc_year("timestamp").alias("review_year"),
        col("has_image").isNotNull().alias("has_image"),
        *IMAGE_FIELDS,
    )
    return output.publish(
        "reviews_with_images", denormalized, partitionBy="review_year"
    )


def build_review_query(query: str, reviews: DataFrame, images: DataFrame) -> DataFrame:
    """Build a lazy DataFrame for a SQL query over `reviews` and `review_images`.

    Both table names are CTEs scoped to the query. Non-query statements fail to parse.
    """
    body = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    sql = f"WITH reviews AS (TABLE {{reviews}}), review_images AS (TABLE {{images}}) ({body}\n)"
    return reviews.sparkSession.sql(sql, reviews=reviews, images=images)


def run_sql(query: str, reviews: DataFrame, images: DataFrame) -> DataFrame:
    """Run a query via `build_review_query`, checkpoint the result and log its row count."""
    return _log_row_count(checkpoint(build_review_query(query, reviews, images)))


def write_query_result(result: DataFrame, path: str) -> DataFrame:
    """Write a query result directly to the new folder `path` and read it back in order."""
    result.write.parquet(path)
    written = _log_row_count(result.sparkSession.read.parquet(literal_path(path)))
    return written.orderBy("_metadata.file_name", "_metadata.row_index")


def _log_row_count(result: DataFrame) -> DataFrame:
    logger.info("the query returned %d rows", result.count())
    return result
