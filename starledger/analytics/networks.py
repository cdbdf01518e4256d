"""Graph analyses of products and reviewers. Missing ids ('') never create edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc, struct

from starledger.functions.measures import or_zero
from starledger.functions.times import utc_day
from starledger.operators.components import symmetrize_edges, connected_components
from starledger.operators.overlaps import MAX_STOP_ITEMS, Overlaps, find_overlaps
from starledger.operators.ranking import rank_distinct_values, top_per_group
from starledger.operators.skew import lookup_join
from starledger.operators.versions import filter_dated
from starledger.sources.scratch import materialize


def co_reviewed_products(
    log: DataFrame, min_shared: int = 3, top: int = 10, prolific_above: int = 2_000
) -> DataFrame:
    """Find the families that share the most reviewers with each family. No users are excluded.

    Only distinct (user, family) pairs are used, so the log needs no prior deduplication.

    A few prolific users who reviewed the same families would create an edge for every pair of
    those families. These edges are therefore found in a second pass over only those users, where
    most families have identical reviewer sets. Merging the top results of both passes gives the
    exact overall ranking.
    """
    valid_rows = log.filter((col("user_id") != "") & (col("parent_asin") != ""))
    id_pairs = materialize(valid_rows.select("parent_asin", "user_id").distinct())
    # Encode ids as integers, because the overlap search replicates several of them to many cells.
    families = rank_distinct_values(id_pairs, "parent_asin").toDF(
        "parent_asin", "users", "owner"
    )
    users = rank_distinct_values(id_pairs, "user_id").toDF("user_id", "count", "item")
    encoded = lookup_join(
        lookup_join(id_pairs, users, ["user_id"]), families, ["parent_asin"]
    )
    family_users = materialize(encoded.select("owner", "item"))
    prolific_users = users.filter(col("count") > prolific_above)
    sorted_users = prolific_users.orderBy(desc("count"), desc("item"))
    prolific_ids = [row.item for row in sorted_users.take(MAX_STOP_ITEMS)]
    if len(prolific_ids) < min_shared:
        ranked = _top_neighbors(find_overlaps(family_users, min_shared), top)
    else:
        regular_overlaps = find_overlaps(family_users, min_shared, muted=prolific_ids)
        prolific_overlaps = find_overlaps(
            family_users.filter(col("item").isin(prolific_ids)), min_shared
        )
        candidates = _top_neighbors(regular_overlaps, top).union(
            _top_neighbors(prolific_overlaps, top)
        )
        merged = candidates.groupBy("owner", "other").agg(
            F.max("shared").alias("shared")
        )
        ranked = top_per_group(merged, ["owner"], [desc("shared"), "other"], top)

    other_families = families.toDF("other_parent_asin", "other_users", "other")
    ranked = lookup_join(
        lookup_join(ranked, families, ["owner"]), other_families, ["other"]
    )
    union_size = col("users") + col("other_users") - col("shared")
    return ranked.select(
        "parent_asin",
        "rank",
        "other_parent_asin",
        col("shared").alias("shared_users"),
        (col("shared") / union_size).alias("jaccard"),
    )


def find_product_families(log: DataFrame) -> DataFrame:
    """Assign each product to a family: the connected component formed by shared parents.

    The family id is its smallest ASIN. Each product is linked to its parent's smallest ASIN,
    which yields the same components without generating all pairwise edges.
    """
    listings = materialize(
        log.filter(col("asin") != "").select("asin", "parent_asin").distinct()
    )
    with_parent = listings.filter(col("parent_asin") != "")
    parents = with_parent.groupBy("parent_asin").agg(F.min("asin").alias("first_child"))
    edges = lookup_join(with_parent, parents, ["parent_asin"]).select(
        "asin", "first_child"
    )
    components = connected_components(edges.toDF("left", "right")).toDF(
        "asin", "component"
    )

    # Attribute each parent to its first child, so that a plain sum counts it once per family.
    parent_counts = parents.groupBy(col("first_child").alias("asin")).count()
    products = listings.select("asin").distinct().join(parent_counts, "asin", "left")
    members = materialize(
        products.join(components, "asin", "left").select(
            "asin", coalesce("component", "asin").alias("family_id"), "count"
        )
    )
    families = members.groupBy("family_id").agg(
        count("*").alias("family_asins"),
        or_zero(F.sum("count")).alias("family_parents"),
    )
    return lookup_join(members, families, ["family_id"]).select(
        "asin", "family_id", "family_asins", "family_parents"
    )


def find_reviewer_rings(reviews: DataFrame, min_products: int = 3) -> DataFrame:
    """Group users whose unverified current reviews repeatedly match on product, rating and day.

    Two users are linked if they match on at least `min_products` products, and a ring is a
    connected component. Users with identical activity are collapsed into one node, so the cost
    of a group of bots is linear in its size rather than quadratic.
    """
    unverified = filter_dated(reviews).filter(
        ~col("verified_purchase") & (col("user_id") != "") & (col("asin") != "")
    )
    event = struct("asin", "rating", utc_day("timestamp").alias("day"))
    events = materialize(
        unverified.select("user_id", event).distinct().toDF("owner", "item")
    )
    candidate_events = materialize(_filter_candidate_users(events, min_products))
    owners, pairs = find_overlaps(candidate_events, min_products, once_per="asin")
    edges = materialize(pairs.select("left", "right"))

    group_sizes = owners.select(col("owner").alias("right"), "twins")
    is_self_loop = (col("left") == col("right")).cast("int")
    representatives = (
        lookup_join(symmetrize_edges(edges), group_sizes, ["right"])
        .groupBy(col("left").alias("leader"))
        .agg(F.sum(col("twins") - is_self_loop).alias("linked_users"))
        .join(connected_components(edges).toDF("leader", "component"), "leader", "left")
        .withColumn("ring_id", coalesce("component", "leader"))
    )
    members = materialize(
        lookup_join(owners, representatives, ["leader"]).select(
            col("owner").alias("user_id"), "ring_id", "linked_users"
        )
    )
    rings = members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    return lookup_join(members, rings, ["ring_id"]).select(
        "user_id", "ring_id", "ring_size", "linked_users"
    )


def _top_neighbors(overlaps: Overlaps, top: int) -> DataFrame:
    """Return each owner's top neighbors by `shared` item count, as (owner, other, shared, rank)."""
    owners = overlaps.owners
    sort_order = [desc("shared"), "other"]
    # Owners with identical item sets tie, so only the first few per group can qualify. Keep one
    # extra row at each step, because self-matches are filtered out later.
    top_members = top_per_group(owners, ["leader"], ["owner"], top + 1)
    neighbors = top_members.select(
        col("leader").alias("right"), col("owner").alias("other")
    )
    # A representative (`leader`) sorts first in its group, so the top representatives suffice.
    # They are selected in the tasks that count the pairs, so no other pairs are shuffled.
    top_edges = top_per_group(
        symmetrize_edges(overlaps.pairs), ["left"], [desc("shared"), "right"], top + 1
    )
    candidates = lookup_join(top_edges.drop("rank"), neighbors, ["right"])
    top_candidates = top_per_group(candidates, ["left"], sort_order, top + 1)
    expanded = lookup_join(
        owners, top_candidates.withColumnRenamed("left", "leader"), ["leader"]
    )
    pairs = expanded.filter(col("owner") != col("other")).select(
        "owner", "other", "shared"
    )
    return top_per_group(pairs, ["owner"], sort_order, top)


def _filter_candidate_users(events: DataFrame, min_products: int) -> DataFrame:
    """Keep the events of users who match any other user on at least `min_products` products.

    This prunes the many users who match only on a single popular product, however often.
    """
    shared_items = events.groupBy("item").count().filter(col("count") > 1)
    matched_events = lookup_join(events, shared_items, ["item"], "left_semi")
    users = matched_events.groupBy("owner").agg(
        count_distinct("item.asin").alias("products")
    )
    candidate_users = users.filter(col("products") >= min_products)
    return lookup_join(events, candidate_users, ["owner"], "left_semi")
