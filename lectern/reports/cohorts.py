"""Weekly user reports: retention by channel, cohort revenue and payer growth accounting."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    when,
)

from lectern.functions.crm import all_not_null
from lectern.functions.dates import week_start, weeks_between
from lectern.functions.numbers import MONEY, to_money, safe_ratio, sum_columns
from lectern.marts import retention
from lectern.marts.payments import filter_payments
from lectern.marts.retention import RETENTION_START
from lectern.operators.dimensions import calendar_weeks, with_price, with_source
from lectern.sources.layout import RETENTION_HORIZON


def channel_retention(
    users: DataFrame, enrollments: DataFrame, sources: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the retention mart's rates and underlying counts by channel label, in long format."""
    by_source_id = retention.count_retained(users, enrollments, by=["source_id"])
    reported = by_source_id.join(
        retention.build_reporting_grid(calendar), retention.CELL, "left_semi"
    )
    by_source_label = with_source(reported, sources).groupBy(
        "cohort_week", "source", "week_number"
    )
    return retention.with_retention_rate(
        by_source_label.agg(*sum_columns("cohort_size", "retained_users"))
    )


def retention_triangle(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return each cohort's size and payer count for every week with payers, with no horizon limit.

    Matching payments to cohorts requires a shuffle by user, which also deduplicates. Sketches would
    therefore save nothing, so the counts are exact.
    """
    signups = retention.get_signup_weeks(users, None)
    payments = retention.get_payment_weeks(enrollments, None)
    # Append one null sentinel week per user, so the count of the null group is the cohort size.
    weeks = array_append("activity_weeks", lit(None).cast("date"))
    counts = (
        retention.collect_payment_weeks_per_user(signups, payments)
        .select("cohort_week", explode(weeks).alias("activity_week"))
        .groupBy(
            "cohort_week",
            weeks_between("cohort_week", "activity_week").alias("week_number"),
        )
        .agg(count("*").alias("retained_users"))
    )
    with_size = counts.withColumn(
        "cohort_size", F.max("retained_users").over(Window.partitionBy("cohort_week"))
    )
    return with_size.filter("week_number >= 0").select(
        *retention.CELL, "cohort_size", "retained_users"
    )


def revenue_curve(
    users: DataFrame,
    enrollments: DataFrame,
    courses: DataFrame,
    start_date: date = RETENTION_START,
    horizon_weeks: int = RETENTION_HORIZON,
) -> DataFrame:
    """Return each cohort's revenue, cumulative revenue and cumulative revenue per user by week since sign-up."""
    is_in_range = col("date") >= retention.first_cohort_week(start_date)
    weekly_spend = (
        with_price(
            filter_payments(enrollments).filter(all_not_null("user_id") & is_in_range),
            courses,
        )
        .groupBy("user_id", week_start("date").alias("activity_week"))
        .agg(F.sum("price").alias("spent"))
    )
    signups = retention.get_signup_weeks(users, start_date).dropDuplicates(["user_id"])
    week_number = weeks_between("cohort_week", "activity_week")
    spend_cols = [f"spent_{week}" for week in range(horizon_weeks + 1)]
    per_user = (
        signups.join(weekly_spend, "user_id", "left")
        .groupBy("user_id", "cohort_week")
        .agg(
            *(
                F.max(when(week_number == week, col("spent"))).alias(name)
                for week, name in enumerate(spend_cols)
            )
        )
    )
    cohorts = per_user.groupBy("cohort_week").agg(
        count("*").alias("cohort_size"),
        array(*(to_money(F.sum(name)) for name in spend_cols)).alias("weekly"),
    )
    cumulative_window = Window.partitionBy("cohort_week").orderBy("week_number")
    return (
        cohorts.select("*", posexplode("weekly").alias("week_number", "revenue"))
        .select(*retention.CELL, "cohort_size", "revenue")
        .withColumn(
            "cumulative_revenue", to_money(F.sum("revenue").over(cumulative_window))
        )
        .withColumn(
            "revenue_per_user", safe_ratio("cumulative_revenue", "cohort_size", MONEY)
        )
    )


def growth_accounting(enrollments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count new, retained and returned payers per calendar week, and the previous week's payers who lapsed."""
    payers = retention.get_payment_weeks(enrollments, None).groupBy("user_id")
    active_weeks = payers.agg(
        sort_array(collect_set("activity_week")).alias("weeks")
    ).select("weeks", posexplode("weeks").alias("position", "week"))
    position = col("position")
    weeks_since_previous = weeks_between(get("weeks", position - 1), "week")
    weeks_to_next = weeks_between("week", get("weeks", position + 1))
    weekly = active_weeks.groupBy("week").agg(
        count("*").alias("active_payers"),
        count_if(position == 0).alias("new_payers"),
        count_if(weeks_since_previous == 1).alias("retained_payers"),
        count_if(weeks_since_previous > 1).alias("returned_payers"),
        count_if(~weeks_to_next.eqNullSafe(1)).alias("leaving_payers"),
    )
    # Payers who churn after a given week are reported as lapsed in the following week.
    same_week_cols = [
        "active_payers",
        "new_payers",
        "retained_payers",
        "returned_payers",
    ]
    is_same_week = col("week_start") == col("week")
    counts = (
        weekly.withColumn("week_start", explode(array("week", date_add("week", 7))))
        .groupBy("week_start")
        .agg(
            *(
                F.sum(when(is_same_week, col(name))).alias(name)
                for name in same_week_cols
            ),
            F.sum(when(~is_same_week, col("leaving_payers"))).alias("lapsed_payers"),
        )
    )
    return (
        calendar_weeks(calendar, "week_start")
        .join(counts, "week_start", "left")
        .fillna(0)
    )
