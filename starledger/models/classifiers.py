"""Logistic regression classifiers that train on earlier current reviews and score later ones."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    lit,
    log1p,
    unwrap_udt,
    upper,
)

from starledger.functions import measures as m
from starledger.functions.text import bigrams, tokenize
from starledger.operators.skew import estimate_task_count
from starledger.schemas import KEY
from starledger.session import default_settings
from starledger.sources.scratch import materialize, scratch_path

# Each training task caches about this many 12-byte feature values and reads them every iteration.
VALUES_PER_TASK = 3_000_000

_NUM_HASH_FEATURES = 2**17
# Parquet files can only be split at row group boundaries.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(2**20)}


def predict_sentiment(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Predict the probability that each test review is positive from its title and text alone.

    Four- and five-star reviews are labelled positive, one- and two-star reviews negative. Features
    are unigrams and bigrams, so "not bad" can be distinguished from "bad". Feature hashing avoids
    a vocabulary and keeps the model size fixed.
    """
    non_neutral = train_df.filter(m.is_low_rated() | m.is_high_rated())
    examples = _add_text_features(non_neutral).withColumns(
        {"label": m.is_high_rated(), "count": lit(1)}
    )
    estimator = LogisticRegression(
        maxIter=25, regParam=1e-4, tol=1e-3, standardization=False
    )
    scored = _fit_and_score(
        estimator, examples, _add_text_features(test_df), "p_positive"
    )
    return scored.select(*KEY, "rating", "p_positive")


def predict_helpful(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Predict the probability that each test review receives helpful votes.

    Uses only features known at posting time. Both inputs require `text_length` and `has_image`.
    Reviews with the same features and label are aggregated into one weighted example, so the
    training set stays small regardless of the number of reviews.
    """
    is_helpful = F.col("helpful_vote") > 0
    labelled = train_df.filter(is_helpful.isNotNull())
    feature_cols = ["text_length", "has_image", "verified_purchase", "rating"]
    examples = _add_metadata_features(
        labelled.groupBy(*feature_cols, is_helpful.alias("label")).count()
    )
    estimator = LogisticRegression(maxIter=25, regParam=1e-3, tol=1e-5)
    scored = _fit_and_score(
        estimator, examples, _add_metadata_features(test_df), "p_helpful"
    )
    return scored.select(*KEY, is_helpful.alias("helpful"), "p_helpful")


def _fit_and_score(
    estimator: LogisticRegression, examples: DataFrame, rows: DataFrame, chance: str
) -> DataFrame:
    """Fit on (features, label, count) examples and score `rows` into the column named by `chance`.

    Falls back to the Laplace-smoothed positive rate if either class has no examples.
    """
    spark = rows.sparkSession
    size = F.size(unwrap_udt("features")["values"]).alias("size")
    label = F.col("label").cast("int")
    with default_settings(spark, _SMALL_ROW_GROUPS):
        examples = materialize(examples.select("features", label, "count", size))
    sum_cols = "count", F.col("count") * F.col("label"), "size"
    total, num_positive, num_values = examples.agg(
        *(m.or_zero(F.sum(col)) for col in sum_cols)
    ).first()
    if num_positive in (0, total):
        return rows.withColumn(chance, lit((num_positive + 1) / (total + 2)))
    # Save and reload: a newly fitted model references the session, which cannot always be
    # serialized to the executors.
    model_path = scratch_path(spark, "model")
    # Spark would partition by compressed file size, but cached vectors are several times larger.
    num_tasks = estimate_task_count(examples, num_values, VALUES_PER_TASK)
    with default_settings(spark, {"spark.sql.files.minPartitionNum": str(num_tasks)}):
        estimator.setWeightCol("count").fit(examples).save(model_path)
    model = (
        LogisticRegressionModel.load(model_path)
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    return model.transform(rows).withColumn(chance, vector_to_array("probability")[1])


def _add_text_features(reviews: DataFrame) -> DataFrame:
    # Uppercase first to case-fold letters such as sharp s (U+00DF), which uppercases to "SS".
    words = reviews.withColumn(
        "words", tokenize(upper(concat_ws(" ", "title", "text")))
    )
    tokens = words.withColumn("tokens", concat("words", bigrams(F.col("words"))))
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="present",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return Normalizer(inputCol="present", outputCol="features").transform(
        hasher.transform(tokens)
    )


def _add_metadata_features(reviews: DataFrame) -> DataFrame:
    log_length = log1p("text_length")
    features = [
        log_length,
        log_length * log_length,
        F.col("has_image"),
        F.col("verified_purchase"),
        *(F.col("rating") == stars for stars in range(1, 6)),
    ]
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return reviews.withColumn("features", vector)
