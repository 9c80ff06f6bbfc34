"""Point-in-time course history and offer eligibility for each user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
)

from lectern.functions import draws
from lectern.functions.crm import all_not_null
from lectern.operators.dimensions import catalog_ids, collect_catalog_array
from lectern.operators.joins import broadcast_if_small, apply_bloom_filter
from lectern.operators.skew import salted_join, total_before
from lectern.session import materialize


def with_prior_courses(events: DataFrame, history: DataFrame) -> DataFrame:
    """Add `prior_courses`: the sorted ids of courses that `user_id` enrolled in strictly before `moment`.

    `events` is keyed by `seq`. History is pre-aggregated to the first enrollment per user and course,
    which avoids join fan-out for group accounts with many rows on both sides.
    """
    relevant_history = apply_bloom_filter(
        history.filter(all_not_null("user_id", "course_id", "enrolled_at")),
        events,
        ["user_id"],
    )
    first_enrollments = (
        relevant_history.groupBy("user_id", "course_id")
        .agg(F.min("enrolled_at").alias("first_at"))
        .groupBy("user_id")
        .agg(sort_array(collect_list(struct("course_id", "first_at"))).alias("taken"))
    )
    prior_ids = F.filter("taken", lambda course: course["first_at"] < col("moment"))[
        "course_id"
    ]
    prior_courses = coalesce(prior_ids, array().cast("array<bigint>"))
    joined = salted_join(events, first_enrollments, "user_id", "seq", "left")
    return joined.select(*events.columns, prior_courses.alias("prior_courses"))


def flag_repeat_enrollments(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return the user's prior courses for each incoming enrollment, and flag repeat enrollments."""
    events = batch.select(
        "seq", "user_id", "course_id", col("enrolled_at").alias("moment")
    )
    taken_before = coalesce(
        array_contains("prior_courses", col("course_id")), lit(False)
    )
    enriched = with_prior_courses(events, history)
    return enriched.select("seq", "prior_courses", taken_before.alias("taken_before"))


def _select_signup_times(batch: DataFrame) -> DataFrame:
    return batch.select(
        "seq", col("id").alias("user_id"), col("registered_at").alias("moment")
    )


def get_eligible_courses(
    batch: DataFrame, history: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return the catalog courses not yet taken for each incoming registration, dropping rows with none."""
    catalog = collect_catalog_array(courses, sort_array(collect_list("id")))
    eligible = with_prior_courses(_select_signup_times(batch), history).select(
        "seq",
        col("user_id").alias("id"),
        array_except(catalog, "prior_courses").alias("eligible"),
    )
    return eligible.withColumn("eligible_count", size("eligible")).filter(
        "eligible_count > 0"
    )


def pick_random_offer(
    batch: DataFrame,
    history: DataFrame,
    courses: DataFrame,
    seed: int = draws.DEFAULT_SEED,
) -> DataFrame:
    """Sample one course uniformly from those `get_eligible_courses` would return, without building the list.

    Draws an index into the eligible courses, then maps it to a catalog index by incrementing it for
    each prior course at or before it.
    """
    catalog = catalog_ids(courses).withColumn("catalog", lit(0))
    indexed_catalog = total_before(catalog, ["catalog"], ["course_id"], lit(1))
    course_indices = broadcast_if_small(
        materialize(
            indexed_catalog.select("course_id", col("total_before").alias("place"))
        )
    )
    indexed_history = history.join(course_indices, "course_id").withColumn(
        "course_id", col("place")
    )
    eligible_signups = (
        with_prior_courses(_select_signup_times(batch), indexed_history)
        .withColumn("eligible_count", course_indices.count() - size("prior_courses"))
        .filter("eligible_count > 0")
    )
    eligible_index = draws.uniform_to_int(
        draws.uniform("seq", "offer", seed), 0, col("eligible_count") - 1
    )
    catalog_index = aggregate(
        "prior_courses", eligible_index, lambda acc, x: acc + (x <= acc).cast("int")
    )
    return (
        eligible_signups.withColumn("place", catalog_index)
        .join(course_indices, "place")
        .select("seq", "eligible_count", "course_id")
    )
