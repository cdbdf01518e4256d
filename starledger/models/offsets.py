"""Model ratings as a global mean plus a product bias and a user bias.

This is the baseline predictor of Koren, "Factor in the neighbors" (TKDD 2010), fitted by
alternating damped averages. All functions expect current reviews.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit

from starledger.functions import measures as m
from starledger.operators.skew import lookup_join
from starledger.schemas import KEY
from starledger.sources.scratch import materialize

# Regularization: shrinks each bias towards zero as if it had this many extra zero-residual reviews.
DAMPING = 5
# Fallback prediction when there is no training data: the midpoint of the rating scale.
NEUTRAL_RATING = 3.0
# Iterations between checkpoints share one query plan, so they reuse the shuffles of the ratings.
_PASSES_PER_CHECKPOINT = 4


class BiasModel(NamedTuple):
    """A fitted model. `products` and `users` each have an id column and the bias in `offset`."""

    mean: float
    products: DataFrame
    users: DataFrame


def fit_bias_model(reviews: DataFrame, product_col: str, passes: int) -> BiasModel:
    """Fit on reviews rated one to five stars. Each pass updates product biases, then user biases.

    The product biases are keyed by `product_col` and include `review_count` and `avg_rating`.
    """
    ratings = materialize(
        reviews.filter(m.has_star_rating()).select(product_col, "user_id", "rating")
    )
    global_mean = ratings.agg(avg("rating")).first()[0] or NEUTRAL_RATING

    def update_biases(
        group_key: str, join_key: str, fixed_biases: DataFrame | None
    ) -> DataFrame:
        if fixed_biases is None:
            with_bias = ratings.withColumn("offset", lit(0.0))
        else:
            with_bias = lookup_join(
                ratings, fixed_biases.select(join_key, "offset"), [join_key]
            )
        residual_sum = F.sum(col("rating") - global_mean - col("offset"))
        return with_bias.groupBy(group_key).agg(
            (residual_sum / (count("*") + DAMPING)).alias("offset"),
            m.review_count(),
            m.avg_rating(),
        )

    products = update_biases(product_col, "user_id", None)
    for iteration in range(1, passes):
        if iteration % _PASSES_PER_CHECKPOINT == 0:
            products = materialize(products.select(product_col, "offset"))
        products = update_biases(
            product_col, "user_id", update_biases("user_id", product_col, products)
        )
    products = materialize(products)
    return BiasModel(
        global_mean, products, update_biases("user_id", product_col, products)
    )


def debiased_ratings(reviews: DataFrame, passes: int = 10) -> DataFrame:
    """Compute each product's rating, adjusted for reviewer bias."""
    model = fit_bias_model(reviews, "asin", passes)
    adjusted_rating = (model.mean + col("offset")).alias("adjusted_rating")
    return model.products.select("asin", "review_count", "avg_rating", adjusted_rating)


def predict_ratings(
    train_df: DataFrame, test_df: DataFrame, passes: int = 2
) -> DataFrame:
    """Predict the rating of each one-to-five-star review in `test_df` from its ids alone.

    Biases are fitted per product family, which also covers unseen variants. Unknown users and
    families get a bias of zero.
    """
    model = fit_bias_model(train_df, "parent_asin", passes)
    scored = test_df.filter(m.has_star_rating()).select(
        *KEY, "rating", lit(model.mean).alias("stars")
    )
    for join_key, biases in [("parent_asin", model.products), ("user_id", model.users)]:
        joined = lookup_join(
            scored, biases.select(join_key, "offset"), [join_key], "left"
        )
        scored = joined.withColumn("stars", col("stars") + m.or_zero("offset")).drop(
            "offset"
        )
    clipped_rating = greatest(lit(1.0), least(lit(5.0), "stars"))
    return scored.select(*KEY, "rating", clipped_rating.alias("predicted_rating"))
