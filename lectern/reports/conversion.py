"""Conversion funnel reports by segment, event order, course and time to conversion."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    first,
    grouping,
    lead,
    lit,
    product,
    row_number,
    when,
)

from lectern.functions.crm import FREE_TRIAL, PAID, age_band, has_status, all_not_null
from lectern.functions.dates import day_of, days_between, seconds_between, week_start
from lectern.functions.numbers import safe_ratio, sum_columns
from lectern.marts import funnel
from lectern.operators.dimensions import catalog_ids, with_source
from lectern.operators.quantiles import quantile, rank_values
from lectern.operators.users import first_enrollment_since_signup, summarize_users

_EVENT_COLUMNS = ("id", "user_id", "enrolled_at", "payment_status")


def segment_cube(
    users: DataFrame, enrollments: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return funnel counts for every grouping set of channel, city and age band.

    The `by_` flags distinguish subtotals from null values. The cube runs on pre-aggregated counts
    rather than user-level rows.
    """
    events = funnel.stage_events(
        users, enrollments, of_users=("source_id", "city_id", "age")
    )
    stages = funnel.stages_per_user(events).filter("registered")
    counts = stages.groupBy("source_id", "city_id", age_band().alias("age_group")).agg(
        *funnel.stage_counts()
    )
    flags = {"by_source": "source", "by_city": "city_id", "by_age": "age_group"}
    return (
        with_source(counts, sources)
        .cube(*flags.values())
        .agg(
            *((grouping(name) == 0).alias(flag) for flag, name in flags.items()),
            *sum_columns(*funnel.COUNTS)
        )
        .select(*flags, *flags.values(), *funnel.COUNTS)
    )


def ordered_funnel(
    users: DataFrame, enrollments: DataFrame, sources: DataFrame
) -> DataFrame:
    """Count users who signed up, then took a trial, then paid, per sign-up week and channel."""
    per_user = summarize_users(
        users,
        enrollments.filter(has_status(FREE_TRIAL, PAID)).select(*_EVENT_COLUMNS),
        ["source_id"],
        distinct=False,
        first_trial_at=first_enrollment_since_signup(FREE_TRIAL),
        last_paid_at=F.max(when(has_status(PAID), col("enrolled_at"))),
    )
    counts = per_user.groupBy(
        week_start("registered_at").alias("cohort_week"), "source_id"
    ).agg(
        count("*").alias("registered_users"),
        count("first_trial_at").alias("trial_users"),
        count_if(col("last_paid_at") > col("first_trial_at")).alias("converted_users"),
    )
    return (
        with_source(counts, sources)
        .groupBy("cohort_week", "source")
        .agg(*sum_columns("registered_users", "trial_users", "converted_users"))
        .withColumn("trial_rate", safe_ratio("trial_users", "registered_users"))
        .withColumn("conversion_rate", safe_ratio("converted_users", "trial_users"))
    )


def trial_outcomes(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Count each catalog course's trial users and how many later bought it, or another course instead."""
    events = enrollments.filter(
        all_not_null("user_id", "course_id", "enrolled_at")
        & has_status(FREE_TRIAL, PAID)
    )
    per_user_course = events.groupBy("user_id", "course_id").agg(
        F.min(when(has_status(FREE_TRIAL), col("enrolled_at"))).alias("tried_at"),
        F.max(when(has_status(PAID), col("enrolled_at"))).alias("paid_at"),
    )
    # The latest payment for any other course is the user's latest overall, or the next row's if this row is the latest.
    recency_window = Window.partitionBy("user_id").orderBy(desc_nulls_last("paid_at"))
    is_latest = row_number().over(recency_window) == 1
    next_latest = lead("paid_at").over(recency_window)
    latest = first("paid_at").over(recency_window)
    trials = per_user_course.withColumn(
        "other_paid_at", when(is_latest, next_latest).otherwise(latest)
    )

    is_converted = coalesce(col("paid_at") > col("tried_at"), lit(False))
    counts = trials.groupBy("course_id").agg(
        count("tried_at").alias("trial_users"),
        count_if(is_converted).alias("converted_users"),
        count_if(~is_converted & (col("other_paid_at") > col("tried_at"))).alias(
            "switched_users"
        ),
    )
    dense_counts = catalog_ids(courses).join(counts, "course_id", "left").fillna(0)
    return dense_counts.withColumn(
        "conversion_rate", safe_ratio("converted_users", "trial_users")
    )


def first_payments(
    users: DataFrame, enrollments: DataFrame, attributes: list[str]
) -> DataFrame:
    """Return users with a sign-up time and their earliest payment since then as `first_paid_at`, if any."""
    payments = enrollments.filter(has_status(PAID)).select(*_EVENT_COLUMNS)
    return summarize_users(
        users,
        payments,
        attributes,
        distinct=False,
        first_paid_at=first_enrollment_since_signup(PAID),
    )


def first_payment_delays(
    users: DataFrame, enrollments: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return the exact median, 90th percentile and maximum seconds to first payment per channel."""
    payers = first_payments(users, enrollments, ["source_id"]).filter(
        all_not_null("first_paid_at")
    )
    delays = payers.select(
        "source_id", seconds_between("registered_at", "first_paid_at").alias("delay")
    )
    return (
        rank_values(with_source(delays, sources), ["source"], "delay")
        .groupBy("source")
        .agg(
            F.max("group_rows").alias("payers"),
            quantile("delay", 1, 2).alias("median_seconds"),
            quantile("delay", 9, 10).alias("p90_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )


def unpaid_survival(
    users: DataFrame, enrollments: DataFrame, sources: DataFrame, end_date: date
) -> DataFrame:
    """Return each channel's Kaplan-Meier estimate of the share of unpaid users after each day with conversions.

    Users who have not paid by `end_date` are right-censored: they count as at risk only while observed.
    """
    observed_users = first_payments(
        users.filter(day_of("registered_at") <= end_date),
        enrollments.filter(day_of("enrolled_at") <= end_date),
        ["source_id"],
    )
    duration = days_between(
        "registered_at", coalesce(day_of("first_paid_at"), lit(end_date))
    )
    counts = observed_users.groupBy("source_id", duration.alias("days")).agg(
        count("*").alias("users"), count("first_paid_at").alias("converted")
    )
    source_window = Window.partitionBy("source")
    conditional_survival = 1 - col("converted") / col("at_risk")
    return (
        with_source(counts, sources)
        .groupBy("source", "days")
        .agg(*sum_columns("users", "converted"))
        .withColumn("at_risk", F.sum("users").over(source_window.orderBy(desc("days"))))
        .filter("converted > 0")
        .withColumn(
            "unpaid_share",
            product(conditional_survival).over(source_window.orderBy("days")),
        )
        .select("source", "days", "at_risk", "converted", "unpaid_share")
    )
