"""Course relationship reports: co-purchases, frequent bundles, transitions and PageRank."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    size,
)

from lectern.functions.crm import PAID, has_status, all_not_null
from lectern.functions.numbers import safe_ratio
from lectern.operators import fixed_point
from lectern.operators.cooccurrence import count_item_pairs, find_frequent_itemsets
from lectern.operators.dimensions import catalog_ids, in_catalog
from lectern.operators.skew import with_neighbor_values
from lectern.session import materialize

DAMPING = 0.85

# Minimum support: a bundle must appear in at least this many baskets, and in at least 1 in `BUNDLE_RARITY`.
BUNDLE_MIN_USERS = 10
BUNDLE_RARITY = 500


def _build_baskets(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Materialize each user's set of catalog courses. Basket size is bounded by the catalog size."""
    per_user = in_catalog(enrollments.filter(all_not_null("user_id")), courses).groupBy(
        "user_id"
    )
    return materialize(
        per_user.agg(collect_set("course_id").alias("basket")).select("basket")
    )


def course_copurchases(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Return per-course buyer counts, the shared buyer count and lift for each co-purchased course pair."""
    baskets = _build_baskets(enrollments.filter(has_status(PAID)), courses)
    total_buyers = baskets.select(count("*").cast("double")).scalar()
    # A course's self-pair occurs in all of its baskets, so its maximum pair count is its buyer count.
    pairs = count_item_pairs(baskets, "basket").select(
        col("item_a").alias("course_a"),
        col("item_b").alias("course_b"),
        F.max("baskets").over(Window.partitionBy("item_a")).alias("buyers_a"),
        F.max("baskets").over(Window.partitionBy("item_b")).alias("buyers_b"),
        col("baskets").alias("buyers_both"),
    )
    lift = (
        col("buyers_both")
        * total_buyers
        / (col("buyers_a").cast("double") * col("buyers_b"))
    )
    return pairs.filter("course_a < course_b").withColumn("lift", lift)


def frequent_bundles(
    enrollments: DataFrame,
    courses: DataFrame,
    min_users: int = BUNDLE_MIN_USERS,
    support_divisor: int = BUNDLE_RARITY,
) -> DataFrame:
    """Return every set of two or more courses that meets the minimum support, with its exact user count."""
    baskets = _build_baskets(enrollments, courses)
    itemsets = find_frequent_itemsets(
        baskets, "basket", max(min_users, math.ceil(baskets.count() / support_divisor))
    )
    return itemsets.filter(size("items") > 1).select(
        array_join(col("items").cast("array<string>"), ",").alias("courses"),
        size("items").alias("course_count"),
        col("baskets").alias("user_count"),
    )


def extract_transitions(enrollments: DataFrame) -> DataFrame:
    """Return one row per course change between a user's consecutive enrollments, sequenced by time and id."""
    required_cols = ["user_id", "course_id", "enrolled_at", "id"]
    events = enrollments.filter(all_not_null(*required_cols)).select(required_cols)
    lag_cols = {"from_course": col("course_id")}
    changes = with_neighbor_values(
        events, ["user_id"], ["enrolled_at", "id"], lag_cols
    ).filter("from_course != course_id")
    return changes.select("user_id", "from_course", col("course_id").alias("to_course"))


def summarize_transitions(enrollments: DataFrame) -> DataFrame:
    """Return the transition count, distinct users and share of outgoing transitions per ordered course pair."""
    counts = (
        extract_transitions(enrollments)
        .groupBy("from_course", "to_course")
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("movers"))
    )
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_course"))
    return counts.withColumn("move_share", safe_ratio("moves", total_outgoing))


def course_pagerank(
    enrollments: DataFrame, courses: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Return each catalog course's PageRank in the transition graph and its incoming transition count."""
    transitions = extract_transitions(in_catalog(enrollments, courses))
    edges = materialize(
        transitions.groupBy("from_course", "to_course").agg(count("*").alias("moves"))
    )
    transition_prob = col("moves") / F.sum("moves").over(
        Window.partitionBy("from_course")
    )
    weighted_edges = edges.select(
        "to_course", "from_course", damping * transition_prob
    ).toDF("node", "other", "weight")
    # Teleportation and dangling nodes contribute equally to every course, so they only scale the result.
    nodes = catalog_ids(courses).select(
        col("course_id").alias("node"), lit(1.0).alias("base")
    )
    raw_scores = fixed_point.solve(nodes, weighted_edges).withColumnRenamed(
        "node", "course_id"
    )
    score = col("value") / raw_scores.select(F.sum("value")).scalar()
    incoming_counts = edges.groupBy(col("to_course").alias("course_id")).agg(
        F.sum("moves").alias("moves_in")
    )
    ranked = raw_scores.join(incoming_counts, "course_id", "left").fillna(
        0, ["moves_in"]
    )
    return ranked.select("course_id", "moves_in", score.alias("score"))
