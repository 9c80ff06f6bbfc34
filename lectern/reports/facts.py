"""Denormalized enrollment fact table for dashboard drill-downs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lectern.functions.crm import age_band
from lectern.functions.dates import day_of, week_start, weeks_between
from lectern.operators.dimensions import with_price, with_source
from lectern.operators.users import join_users


def enrich_enrollments(
    users: DataFrame, enrollments: DataFrame, courses: DataFrame, sources: DataFrame
) -> DataFrame:
    """Deduplicate enrollments and add price, user segment and cohort columns.

    Columns derived from an unknown user, course or timestamp are null.
    """
    enrollment_cols = ["id", "user_id", "course_id", "payment_status"]
    with_date = enrollments.select(
        *enrollment_cols, day_of("enrolled_at").alias("date")
    )
    joined = join_users(
        with_date, users, ["registered_at", "age", "city_id", "source_id"], "left"
    )
    cohort_week = week_start("registered_at")
    activity_week = week_start("date")
    return with_source(with_price(joined, courses), sources).select(
        *enrollment_cols,
        "date",
        "price",
        "city_id",
        "source",
        when(col("registered"), age_band()).alias("age_group"),
        cohort_week.alias("cohort_week"),
        activity_week.alias("activity_week"),
        weeks_between(cohort_week, activity_week).alias("week_number"),
    )
