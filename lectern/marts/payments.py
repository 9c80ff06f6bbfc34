"""Paid enrollments and list-price revenue per calendar day and course."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from lectern.functions.crm import PAID, has_status, all_not_null
from lectern.functions.dates import day_of
from lectern.functions.numbers import to_money
from lectern.operators.dimensions import fill_calendar, with_price

CELL = ("date", "course_id")


def filter_payments(enrollments: DataFrame) -> DataFrame:
    """Keep paid enrollments with a non-null `enrolled_at` and derive `date` from it."""
    paid = enrollments.filter(has_status(PAID) & all_not_null("enrolled_at"))
    return paid.withColumn("date", day_of("enrolled_at"))


def count_payments(enrollments: DataFrame) -> DataFrame:
    """Count `successful_payments` per day and course, without calendar filtering or deduplication."""
    return (
        filter_payments(enrollments)
        .groupBy(*CELL)
        .agg(count("*").alias("successful_payments"))
    )


def with_revenue(counts: DataFrame, courses: DataFrame) -> DataFrame:
    """Add `revenue` as the payment count times list price, or 0 for unknown courses and missing prices."""
    revenue = to_money(col("successful_payments") * col("price"))
    return with_price(counts, courses).select(*counts.columns, revenue.alias("revenue"))


def build_payments_from_counts(
    counts: DataFrame, courses: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build the payments mart from aggregated counts for the dates in `calendar`."""
    return with_revenue(
        fill_calendar(counts, calendar, ["successful_payments"]), courses
    )


def build_payments(
    enrollments: DataFrame, courses: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build one row per calendar day and course with payments, plus a zero-filled row per day with none.

    Both dimensions are joined after the aggregation, so only day and course totals are shuffled.
    """
    return build_payments_from_counts(count_payments(enrollments), courses, calendar)
