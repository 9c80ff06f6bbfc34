"""Markov chain models of user journeys: next-course recommendations and eventual payment probability."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    isnull,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from lectern.functions.crm import PAID, STATUSES, has_status, all_not_null
from lectern.functions.dates import day_of
from lectern.operators import fixed_point
from lectern.operators.dimensions import catalog_ids, collect_catalog_array, in_catalog
from lectern.operators.joins import broadcast_if_small
from lectern.operators.skew import with_neighbor_values
from lectern.session import materialize

NUM_RECOMMENDATIONS = 5
# Each course's transition counts are smoothed with a global popularity prior worth this many users.
POPULARITY_PRIOR_USERS = 20


def estimate_payment_probabilities(enrollments: DataFrame) -> DataFrame:
    """Estimate the probability that a trial or unpaid enrollment in each course eventually leads to a payment.

    Each enrollment before a user's first payment counts as a visit to a (course, status) state. From
    there the user pays, transitions to another state, or drops off.
    """
    event_columns = ["user_id", "course_id", "enrolled_at", "id"]
    events = enrollments.filter(
        all_not_null(*event_columns) & has_status(*STATUSES)
    ).select(*event_columns, "payment_status")
    state = struct("course_id", "payment_status")
    lag_columns = {"previous": state, "has_paid": when(has_status(PAID), True)}
    journey_events = with_neighbor_values(
        events, ["user_id"], ["enrolled_at", "id"], lag_columns
    ).filter(isnull("has_paid"))
    transitions = materialize(
        journey_events.groupBy("previous", state.alias("next")).agg(
            count("*").alias("moves")
        )
    )

    is_payment = col("next.payment_status") == PAID
    visits = (
        transitions.filter(~is_payment)
        .groupBy(col("next").alias("node"))
        .agg(F.sum("moves").alias("visits"))
    )
    out_edges = materialize(
        visits.join(transitions.withColumnRenamed("previous", "node"), "node", "left")
    )
    probability = col("moves") / col("visits")
    nodes = out_edges.groupBy("node", "visits").agg(
        F.sum(when(is_payment, probability).otherwise(0.0)).alias("base")
    )
    edges = out_edges.filter(~is_payment).select(
        "node", col("next").alias("other"), probability.alias("weight")
    )
    solution = nodes.join(fixed_point.solve(nodes, edges), "node")
    return solution.select("node.*", "visits", col("value").alias("pay_chance"))


def _collect_ranked_courses(score: Column) -> Column:
    """Aggregate course ids into an array sorted by descending score, breaking ties by ascending id."""
    return sort_array(collect_list(struct(-score, "course_id")))["course_id"]


def _compute_course_popularity(
    course_histories: DataFrame, courses: DataFrame
) -> DataFrame:
    """Compute each catalog course's `popularity`: its share of all distinct (user, course) pairs."""
    user_counts = (
        course_histories.select(explode("taken").alias("course_id"))
        .groupBy("course_id")
        .count()
    )
    total_count = course_histories.select(F.sum(size("taken"))).scalar()
    shares = user_counts.select(
        "course_id", (col("count") / total_count).alias("popularity")
    )
    return catalog_ids(courses).join(shares, "course_id", "left").fillna(0.0)


def _build_course_histories(enrollments: DataFrame) -> DataFrame:
    """Collect each user's courses as `taken`, ordered by first enrollment, and the latest as `from_course`."""
    user_courses = enrollments.groupBy("user_id", "course_id").agg(
        F.min("enrolled_at").alias("since"), F.max("enrolled_at").alias("until")
    )
    return user_courses.groupBy("user_id").agg(
        sort_array(collect_list(struct("since", "course_id")))["course_id"].alias(
            "taken"
        ),
        F.max(struct("until", "course_id"))["course_id"].alias("from_course"),
    )


def _rank_course_transitions(
    course_histories: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank the new courses taken directly after each `from_course` by descending smoothed transition count."""
    next_courses = posexplode(F.slice("taken", 2, size("taken"))).alias(
        "position", "course_id"
    )
    return (
        course_histories.select("taken", next_courses)
        .groupBy(get("taken", col("position")).alias("from_course"), "course_id")
        .agg(count("*").alias("movers"))
        .join(broadcast_if_small(popularity), "course_id")
        .groupBy("from_course")
        .agg(
            _collect_ranked_courses(
                col("movers") + POPULARITY_PRIOR_USERS * col("popularity")
            ).alias("followers")
        )
    )


def recommend_next_courses(
    enrollments: DataFrame,
    courses: DataFrame,
    cutoff: date,
    top_k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend to each user the `top_k` untaken courses that most often follow their latest one.

    Only enrollments before `cutoff` are used. The catalog is ranked once per course, and each user gets
    the top of that ranking excluding courses already taken, which avoids scoring every (user, course)
    pair. Enrollments are deduplicated by user and course, so a group account cannot bias a ranking.
    """
    past_enrollments = in_catalog(
        enrollments.filter(all_not_null("user_id") & (day_of("enrolled_at") < cutoff)),
        courses,
    )
    course_histories = materialize(_build_course_histories(past_enrollments))
    popularity = materialize(_compute_course_popularity(course_histories, courses))
    ranked_transitions = materialize(
        _rank_course_transitions(course_histories, popularity)
    )

    # At most size(taken) candidates are excluded, so truncating to this length does not change the result.
    max_candidates = size("taken") + top_k
    candidates = coalesce(
        F.slice("followers", 1, max_candidates), array().cast("array<bigint>")
    )
    fallbacks = F.slice(
        collect_catalog_array(popularity, _collect_ranked_courses(col("popularity"))),
        1,
        max_candidates,
    )
    recommendations = F.slice(
        array_except(concat(candidates, fallbacks), "taken"), 1, top_k
    )
    return (
        course_histories.join(
            broadcast_if_small(ranked_transitions), "from_course", "left"
        )
        .select("user_id", posexplode(recommendations).alias("place", "course_id"))
        .withColumn("place", col("place") + 1)
    )
