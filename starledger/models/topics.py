"""Topic modelling of review text.

Reviews are too short to cluster individually: generic phrases would outweigh their subject.
Instead, reviews are grouped by product family, each family is represented by the terms it uses far
more often than other families, and the families are clustered. Each review is then assigned to the
topic that best matches its terms. Terms are feature-hashed for clustering and otherwise stay in
DataFrames, so there is no limit on vocabulary size.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    get,
    lit,
    ln,
    log1p,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
)

from starledger.functions import measures as m
from starledger.functions.text import distinct_terms
from starledger.operators.ranking import top_per_group
from starledger.operators.skew import lookup_join
from starledger.sources.scratch import materialize

# Size of the feature vectors used to cluster families, and number of words in a topic label.
NUM_HASH_FEATURES = 2**14
TOP_WORDS_PER_TOPIC = 8
# Minimum ratio of a term's frequency in a family to its baseline for the term to be distinctive.
MIN_LIFT = 3
# Minimum fraction of a term's occurrences that must be in families where it is distinctive.
MIN_FOCUS = 0.3
# Clusters whose centroids have at least this cosine similarity are merged into one topic.
MERGE_COSINE_THRESHOLD = 0.5
# Topic id for reviews that contain no term from any topic.
NO_TOPIC = -1


def review_topics(reviews: DataFrame, max_topics: int = 24, seed: int = 0) -> DataFrame:
    """Summarise current reviews by topic: top words, review count, review share and mean rating."""
    columns = ["parent_asin", "rating", distinct_terms("text").alias("terms")]
    documents = materialize(
        reviews.select(*columns, monotonically_increasing_id().alias("review"))
    )
    distinctive = materialize(_find_distinctive_words(documents))
    family_terms = materialize(
        lookup_join(
            distinctive, _select_topic_vocabulary(distinctive), ["term"], "left_semi"
        )
    )
    if family_terms.isEmpty():
        assigned = documents.withColumns(
            {"topic": lit(NO_TOPIC), "leading_words": lit("")}
        )
    else:
        k_means = KMeans(k=max_topics, seed=seed, distanceMeasure="cosine", maxIter=10)
        assigned = _assign_topics(
            documents, materialize(_fit_topic_words(family_terms, k_means))
        )
    return assigned.groupBy("topic", "leading_words").agg(
        m.review_count(),
        (count("*") / documents.count()).alias("review_share"),
        m.avg_rating(),
    )


def _fit_topic_words(family_terms: DataFrame, k_means: KMeans) -> DataFrame:
    """Cluster the families and return (topic, term, weight), with weights L2-normalised per topic."""
    # Aggregating by hash bucket first bounds each family's term list by the number of features.
    buckets = family_terms.groupBy(
        "parent_asin", pmod(F.hash("term"), lit(NUM_HASH_FEATURES))
    ).agg(
        array_repeat(F.min("term"), ceil(log1p(F.sum("surprise"))).cast("int")).alias(
            "terms"
        )
    )
    families = buckets.groupBy("parent_asin").agg(
        flatten(collect_list("terms")).alias("terms")
    )
    encoder = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="terms", outputCol="features"
    )
    encoded = encoder.transform(materialize(families))
    model = k_means.fit(encoded)
    cluster_to_topic = _merge_similar_clusters(
        model.clusterCenters(), model.summary.clusterSizes
    )
    topic = get(lit(cluster_to_topic), col("prediction")).alias("topic")

    family_topics = model.transform(encoded).select("parent_asin", topic)
    by_topic = lookup_join(family_terms, family_topics, ["parent_asin"]).groupBy(
        "topic", "term"
    )
    topic_terms = materialize(by_topic.agg(F.sum(log1p("surprise")).alias("weight")))
    norms = topic_terms.groupBy("topic").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("norm")
    )
    weight = F.round(col("weight") / col("norm"), 12).alias("weight")
    return topic_terms.join(broadcast(norms), "topic").select("topic", "term", weight)


def _assign_topics(documents: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """Assign each review the `topic` with the highest total term weight, and its `leading_words`."""
    review_terms = documents.select("review", explode("terms").alias("term"))
    weights = lookup_join(review_terms, topic_terms, ["term"]).groupBy(
        "review", "topic"
    )
    totals = weights.agg(F.round(F.sum("weight"), 9).alias("weight"))
    best_topics = top_per_group(totals, ["review"], [desc("weight"), "topic"], 1)
    top_terms = top_per_group(
        topic_terms, ["topic"], [desc("weight"), "term"], TOP_WORDS_PER_TOPIC
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    labels = top_terms.groupBy("topic").agg(
        array_join(sorted_terms, ", ").alias("leading_words")
    )
    assigned = documents.join(
        best_topics.join(broadcast(labels), "topic"), "review", "left"
    )
    return assigned.fillna({"topic": NO_TOPIC, "leading_words": ""})


def _find_distinctive_words(documents: DataFrame) -> DataFrame:
    """Return each family's high-lift terms with their `count` and `surprise` (count times log lift).

    The baseline frequency is the mean across families, so that a best-seller cannot dominate it.
    """
    occurrences = documents.select("parent_asin", explode("terms").alias("term"))
    term_counts = occurrences.groupBy("parent_asin", "term").count()
    count_col = col("count")
    family_totals = documents.groupBy("parent_asin").agg(
        F.sum(size("terms")).alias("size")
    )
    with_totals = lookup_join(term_counts, family_totals, ["parent_asin"])
    rates = materialize(with_totals.withColumn("rate", count_col / col("size")))
    baseline = rates.groupBy("term").agg(
        F.sum("rate").alias("rates"), F.sum(count_col).alias("all_uses")
    )
    # Each family's rates sum to one, so the grand total equals the number of families.
    lift = col("rate") / (col("rates") / rates.agg(F.sum("rate")).scalar())
    with_lift = lookup_join(rates.filter(count_col > 1), baseline, ["term"]).withColumn(
        "lift", lift
    )
    return with_lift.filter(col("lift") >= MIN_LIFT).withColumn(
        "surprise", count_col * ln("lift")
    )


def _select_topic_vocabulary(distinctive_terms: DataFrame) -> DataFrame:
    """Select terms that are distinctive in multiple families and concentrated in those families.

    A generic phrase can have high lift in a small family, but most of its occurrences are elsewhere.
    """
    term_stats = distinctive_terms.groupBy("term").agg(
        count("*").alias("families"),
        (F.sum("count") / F.max("all_uses")).alias("focus"),
    )
    return term_stats.filter((col("families") > 1) & (col("focus") >= MIN_FOCUS))


def _merge_similar_clusters(centroids: list[np.ndarray], sizes: list[int]) -> list[int]:
    """Merge similar clusters, as k-means may split a topic, and return each cluster's topic id."""
    cluster_to_topic = [NO_TOPIC] * len(centroids)
    topic_vectors = []
    for cluster in sorted(range(len(centroids)), key=lambda cluster: -sizes[cluster]):
        centroid, weight = centroids[cluster], max(sizes[cluster], 1)
        similarities = [
            centroid @ vector / np.linalg.norm(vector) for vector in topic_vectors
        ]
        if max(similarities, default=0) < MERGE_COSINE_THRESHOLD:
            cluster_to_topic[cluster] = len(topic_vectors)
            topic_vectors.append(weight * centroid)
        else:
            cluster_to_topic[cluster] = int(np.argmax(similarities))
            topic_vectors[cluster_to_topic[cluster]] += weight * centroid
    return cluster_to_topic
