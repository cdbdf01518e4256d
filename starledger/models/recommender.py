"""Product family recommendations based on users' review histories.

The model is a first-order Markov chain: the probability that one family is reviewed immediately
before or after another. Every observed transition is retained. A user's score for a family is its
popularity plus the highest transition probability from any family in their history.

Each family therefore has a list of scored candidates, and the catalogue ranked by popularity is an
additional list shared by all users. A user's lists are scanned in score order, to increasing depth,
until no unread entry can enter their top k (the threshold algorithm of Fagin, Lotem and Naor, PODS
2001). This returns the exact top k without scoring the whole catalogue.

The search processes several candidates per review, so ids are encoded as integers, and each
candidate is shuffled only once between its list and the user.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
)

from starledger.operators.components import symmetrize_edges
from starledger.operators.ranking import rank_distinct_values, rank_all, top_per_group
from starledger.operators.skew import ROWS_PER_TASK, lookup_join, estimate_task_count
from starledger.sources.scratch import materialize, materialize_result

# Subtracted from each transition count to downweight one-off transitions.
DISCOUNT = 0.75
# Added to each family's total transition count to downweight transitions from rare families.
SHRINKAGE = 20
# Factor by which the scan depth of the remaining lists grows on each iteration.
DEPTH_GROWTH = 8
# Approximate number of candidates that one task fetches or compares in an iteration.
CANDIDATES_PER_TASK = 1_000_000

# Id of the popularity list shared by all users. It never collides with a family id.
_CATALOGUE_LIST_ID = 0
# Sentinel score for a family the user has already reviewed. It overrides any candidate score.
_SEEN_SCORE = math.inf


def recommend(
    reviews: DataFrame, count: int = 10, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each user's top `count` unreviewed families, given current reviews with timestamps.

    Ties are broken by id. `rows_per_task` affects partitioning but not the result.
    """
    valid_reviews = reviews.filter((col("user_id") != "") & (col("parent_asin") != ""))
    earliest = valid_reviews.groupBy("user_id", "parent_asin").agg(
        F.min("timestamp").alias("timestamp")
    )

    def compute() -> DataFrame:
        pairs = materialize(earliest)
        users = rank_distinct_values(pairs, "user_id").toDF(
            "user_id", "history", "user"
        )
        families = rank_distinct_values(pairs, "parent_asin").toDF(
            "parent_asin", "audience", "family"
        )
        indexed = pairs.join(users, "user_id").join(families, "parent_asin")
        top_k = _search_top_families(
            materialize(indexed.drop("user_id", "parent_asin")), count, rows_per_task
        )
        recommendations = top_k.join(families, "family").join(users, "user")
        return recommendations.select("user_id", "rank", "parent_asin", "score")

    return materialize_result(reviews.sparkSession, compute)


def _search_top_families(
    interactions: DataFrame, count: int, rows_per_task: int
) -> DataFrame:
    """Find each user's top `count` families with the threshold algorithm.

    `interactions` has `user`, `family` and `timestamp`, plus the interaction counts per user
    (`history`) and per family (`audience`).
    """
    entries = materialize(_build_candidate_lists(interactions))
    cursors = materialize(_build_cursors(interactions, rows_per_task))
    seen = interactions.withColumn("score", lit(_SEEN_SCORE))
    carryover = [seen]
    finished = []
    offset = 0
    depth = count
    interaction_count = interactions.count()
    cursor_count = cursors.count()
    while True:
        num_tasks = estimate_task_count(
            cursors, cursor_count * depth + interaction_count, CANDIDATES_PER_TASK
        )
        candidates = _fetch_candidates(
            cursors, entries, range(offset, offset + depth), rows_per_task, num_tasks
        )
        num_buckets = ceil(col("history") * (depth / rows_per_task))
        top_k = _select_top_candidates(
            [candidates, *carryover], count, num_buckets, num_tasks
        )
        offset = offset + depth
        depth = depth * DEPTH_GROWTH
        next_entries = entries.filter(col("place") == offset)
        thresholds = top_k.filter(col("rank") == count)
        cursors = materialize(_prune_cursors(cursors, next_entries, thresholds))
        if not (cursor_count := cursors.count()):
            return reduce(DataFrame.unionByName, finished, top_k)
        pending_users = cursors.select("user").distinct()
        finished.append(top_k.join(pending_users, "user", "left_anti"))
        carryover = [
            lookup_join(df, pending_users, ["user"], "left_semi")
            for df in (top_k, seen)
        ]


def _build_candidate_lists(interactions: DataFrame) -> DataFrame:
    """Return all candidate lists as (list, family, score, place), with the top score at `place` 0."""
    popularity = (F.count("*") / max(interactions.count(), 1)).alias("popularity")
    catalogue = interactions.groupBy("family").agg(popularity)
    transitions = lookup_join(
        _compute_transition_probabilities(interactions), catalogue, ["family"]
    )
    catalogue_list = catalogue.withColumns(
        {"list": lit(_CATALOGUE_LIST_ID), "chance": lit(0.0)}
    )
    scored = transitions.unionByName(catalogue_list).select(
        "list", "family", (col("chance") + col("popularity")).alias("score")
    )
    ranked = rank_all(scored, ["list", desc("score"), "family"])
    min_ranks = ranked.groupBy("list").agg(F.min("rank").alias("top"))
    position = (col("rank") - col("top")).alias("place")
    return lookup_join(ranked, min_ranks, ["list"]).select(*scored.columns, position)


def _compute_transition_probabilities(interactions: DataFrame) -> DataFrame:
    """Estimate the probability (`chance`) that `family` is reviewed adjacent to the family `list`."""
    # A global rank lets an equi-join pair consecutive interactions in a history of any length.
    order = ["user", "timestamp", "family"]
    ranked = rank_all(interactions.filter(col("history") > 1).select(order), order)
    earlier = ranked.select("user", col("rank") + 1, "family").toDF(
        "user", "at", "left"
    )
    later = ranked.select("user", "rank", "family").toDF("user", "at", "right")
    transitions = symmetrize_edges(
        earlier.join(later, ["user", "at"]).select("left", "right")
    )
    counts = transitions.toDF("list", "family").groupBy("list", "family").count()
    totals = counts.groupBy("list").agg(F.sum("count").alias("total"))
    probability = (col("count") - DISCOUNT) / (col("total") + SHRINKAGE)
    return lookup_join(counts, totals, ["list"]).select(
        "list", "family", probability.alias("chance")
    )


def _build_cursors(interactions: DataFrame, rows_per_task: int) -> DataFrame:
    """Build a cursor for each of a user's lists, salted by `crowd` into task-sized buckets."""
    users = interactions.select("user", "history").distinct()
    catalogue_rows = users.withColumns(
        {"family": lit(_CATALOGUE_LIST_ID), "audience": lit(users.count())}
    )
    user_lists = interactions.drop("timestamp").unionByName(catalogue_rows)
    salt = col("user") % ceil(col("audience") / rows_per_task)
    return user_lists.select(
        "user", "history", col("family").alias("list"), salt.alias("crowd")
    )


def _fetch_candidates(
    cursors: DataFrame,
    entries: DataFrame,
    positions: range,
    rows_per_task: int,
    num_tasks: int,
) -> DataFrame:
    """Join each cursor to its list's entries at `positions`, replicated once per salt bucket."""
    chunk_id = floor((col("place") - positions.start) / rows_per_task)
    in_range = entries.filter(col("place").between(positions.start, positions.stop - 1))
    salts = cursors.select("list", "crowd").distinct()
    replicated = lookup_join(in_range.withColumn("part", chunk_id), salts, ["list"])
    chunk_ids = sequence(
        lit(0).cast("bigint"), lit((len(positions) - 1) // rows_per_task)
    )
    chunk_cursors = cursors.withColumn("part", explode(chunk_ids))
    key = ["list", "crowd", "part"]
    return chunk_cursors.repartition(num_tasks, *key).join(
        replicated.repartition(num_tasks, *key), key
    )


def _select_top_candidates(
    candidates: list[DataFrame], count: int, num_buckets: Column, num_tasks: int
) -> DataFrame:
    """Return each user's top unseen families, ranked by their maximum score across lists.

    Each user's candidates are salted into `num_buckets` so that a long history does not skew a task.
    """
    scores = (df.select("user", "history", "family", "score") for df in candidates)
    salt = col("family") % greatest(num_buckets, lit(1))
    key = ["user", "history", "lane"]
    salted = (
        reduce(DataFrame.union, scores)
        .withColumn("lane", salt)
        .repartition(num_tasks, *key)
    )
    max_scores = salted.groupBy(*key, "family").agg(F.max("score").alias("score"))
    order = [desc("score"), "family"]
    unseen = max_scores.filter(col("score") < _SEEN_SCORE)
    top_per_bucket = materialize(top_per_group(unseen, key, order, count).drop("lane"))
    merged = top_per_group(
        top_per_bucket.filter(num_buckets > 1), ["user"], order, count
    )
    return top_per_bucket.filter(num_buckets <= 1).unionByName(materialize(merged))


def _prune_cursors(
    cursors: DataFrame, next_entries: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Keep cursors whose next entry outranks the user's k-th result, or whose user has fewer than k."""
    sort_key = struct((-col("score")).alias("rising"), "family")
    with_next = cursors.join(
        next_entries.select("list", sort_key.alias("next")), "list"
    )
    with_threshold = with_next.join(
        thresholds.select("user", sort_key.alias("bar")), "user", "left"
    )
    return with_threshold.filter("bar IS NULL OR next < bar").select(cursors.columns)
