"""Weekly cohort retention: the share of each sign-up cohort that pays in each week since sign-up.

Week numbers count calendar weeks, so a user who signs up on Sunday and pays on Monday is in week 1.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    when,
)

from lectern.functions.crm import all_not_null
from lectern.functions.dates import day_of, week_start, weeks_between
from lectern.functions.numbers import safe_ratio
from lectern.marts.payments import filter_payments
from lectern.operators.dimensions import calendar_weeks
from lectern.operators.joins import broadcast_if_small
from lectern.operators.users import distinct_users, join_users
from lectern.sources.layout import RETENTION_HORIZON

# The first day for which retention is reported.
RETENTION_START = date(2025, 3, 31)

CELL = ["cohort_week", "week_number"]


def first_cohort_week(start: date) -> date:
    """Return the Monday of the week containing `start`."""
    return start - timedelta(days=start.weekday())


def get_signup_weeks(
    users: DataFrame, start: date | None, *attributes: str
) -> DataFrame:
    """Return `user_id`, `cohort_week` and `attributes` for sign-ups in or after the week of `start`.

    If `start` is None, include every row with a non-null `registered_at`.
    """
    condition = (
        day_of("registered_at") >= first_cohort_week(start)
        if start
        else all_not_null("registered_at")
    )
    cohort_week = week_start("registered_at").alias("cohort_week")
    return users.filter(condition).select(
        col("id").alias("user_id"), cohort_week, *attributes
    )


def get_payment_weeks(
    enrollments: DataFrame, start: date | None, payer: str = "user_id"
) -> DataFrame:
    """Return `user_id` and `activity_week` for each payment, from the week of `start` onward if given."""
    payments = filter_payments(enrollments).filter(all_not_null(payer))
    if start:
        payments = payments.filter(col("date") >= first_cohort_week(start))
    return payments.select(
        col(payer).alias("user_id"), week_start("date").alias("activity_week")
    )


def collect_payment_weeks_per_user(
    signups: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per signed-up user, with their distinct payment weeks as `activity_weeks`.

    A single shuffle joins and deduplicates both inputs. Each set is bounded by the number of weeks,
    regardless of the row count.
    """
    attribute_aggs = [
        F.max(name).alias(name) for name in signups.columns if name != "user_id"
    ]
    return (
        signups.unionByName(payments, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*attribute_aggs, collect_set("activity_week").alias("activity_weeks"))
        .filter(all_not_null("cohort_week"))
    )


def count_cohorts(users: DataFrame) -> DataFrame:
    """Count distinct users per registration week as `cohort_size`."""
    cohort_week = week_start("registered_at").alias("cohort_week")
    members = distinct_users(users.filter(all_not_null("registered_at")), cohort_week)
    return members.groupBy("cohort_week").agg(count("*").alias("cohort_size"))


def assign_payment_cohorts(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return registered users' distinct payments with `cohort_week`, `activity_week` and `week_number`."""
    payments = (
        filter_payments(enrollments)
        .filter(all_not_null("user_id"))
        .select("id", "user_id", "date")
    )
    joined = join_users(
        payments,
        users.filter(all_not_null("registered_at")),
        ["registered_at"],
        "inner",
    ).select(
        "id",
        "user_id",
        week_start("registered_at").alias("cohort_week"),
        week_start("date").alias("activity_week"),
    )
    return joined.withColumn(
        "week_number", weeks_between("cohort_week", "activity_week")
    )


def count_active_by_week(
    members: DataFrame, horizon: int, size: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count active members per cohort and week number, from week 0 through `horizon`."""
    retained_counts = [
        count_if(
            array_contains("activity_weeks", date_add("cohort_week", 7 * week_number))
        )
        for week_number in range(horizon + 1)
    ]
    cohorts = members.groupBy("cohort_week", *by).agg(
        size.alias("cohort_size"), array(*retained_counts).alias("retained")
    )
    weekly_counts = cohorts.select(
        "*", posexplode("retained").alias("week_number", "retained_users")
    )
    return weekly_counts.select(
        "cohort_week", *by, "week_number", "cohort_size", "retained_users"
    )


def count_retained(
    users: DataFrame,
    enrollments: DataFrame,
    start: date = RETENTION_START,
    horizon: int = RETENTION_HORIZON,
    by: Sequence[str] = (),
    payer: str = "user_id",
) -> DataFrame:
    """Return `cohort_size` and `retained_users` for each non-empty cohort and each week through `horizon`.

    `by` lists additional user columns to group by. `payer` is the enrollment column used as the join key
    to user ids.
    """
    members = collect_payment_weeks_per_user(
        get_signup_weeks(users, start, *by),
        get_payment_weeks(enrollments, start, payer),
    )
    return count_active_by_week(members, horizon, count("*"), by)


def with_retention_rate(counts: DataFrame) -> DataFrame:
    """Add `retention_rate`, which is 0 for an empty cohort."""
    return counts.withColumn(
        "retention_rate", safe_ratio("retained_users", greatest("cohort_size", lit(1)))
    )


def build_reporting_grid(
    calendar: DataFrame, start: date = RETENTION_START, horizon: int = RETENTION_HORIZON
) -> DataFrame:
    """Build the (`cohort_week`, `week_number`) pairs to report.

    Both the cohort week and the activity week must contain a calendar date on or after `start`.
    """
    return (
        calendar_weeks(calendar, "cohort_week", start)
        .withColumn("week_number", explode(sequence(lit(0), lit(horizon))))
        .withColumn("activity_week", date_add("cohort_week", 7 * col("week_number")))
        .join(
            broadcast_if_small(calendar_weeks(calendar, "activity_week", start)),
            "activity_week",
            "semi",
        )
        .select(CELL)
    )


def build_retention_rates(
    users: DataFrame,
    enrollments: DataFrame,
    calendar: DataFrame,
    start: date = RETENTION_START,
    horizon: int = RETENTION_HORIZON,
    payer: str = "user_id",
) -> DataFrame:
    """Compute counts and the retention rate for the full reporting grid, filling missing counts with 0."""
    counts = count_retained(users, enrollments, start, horizon, payer=payer)
    grid_counts = build_reporting_grid(calendar, start, horizon).join(
        counts, CELL, "left"
    )
    return with_retention_rate(grid_counts.fillna(0, ["cohort_size", "retained_users"]))


def build_retention(
    users: DataFrame,
    enrollments: DataFrame,
    calendar: DataFrame,
    start: date = RETENTION_START,
    horizon: int = RETENTION_HORIZON,
    payer: str = "user_id",
) -> DataFrame:
    """Pivot retention rates to one row per cohort week and one column per week number.

    A rate is null if and only if its activity week is not in the calendar.
    """
    week_columns = [
        F.max(when(col("week_number") == week_number, col("retention_rate"))).alias(
            f"week_{week_number}"
        )
        for week_number in range(horizon + 1)
    ]
    return (
        build_retention_rates(users, enrollments, calendar, start, horizon, payer)
        .groupBy("cohort_week")
        .agg(*week_columns)
    )
