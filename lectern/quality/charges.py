"""Data quality checks for payments that the revenue mart omits or double-counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    struct,
    translate,
    trim,
    when,
)

from lectern.functions.crm import PAID, has_status, all_not_null
from lectern.functions.dates import day_of, month_start, seconds_between
from lectern.functions.numbers import to_money
from lectern.marts.payments import filter_payments
from lectern.operators.dimensions import with_calendar_flag, with_price
from lectern.operators.skew import with_neighbor_values

DUPLICATE_CHARGE_WINDOW = timedelta(minutes=15)


def reconcile_revenue(
    enrollments: DataFrame, courses: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Summarize candidate payments by month and reason for inclusion in or exclusion from mart revenue.

    The `repeated_` columns hold the portion caused by duplicate rows of the same enrollment.
    """
    # Ignore ASCII case only; `lower` would also case-fold look-alike letters from other alphabets.
    is_paid_normalized = translate(trim("payment_status"), PAID.upper(), PAID) == PAID
    group_cols = ["date", "course_id", "is_exact"]
    daily_counts = (
        enrollments.filter(is_paid_normalized)
        .withColumns({"date": day_of("enrolled_at"), "is_exact": has_status(PAID)})
        .groupBy(group_cols)
        .agg(
            count("*").alias("rows"),
            (count("*") - count_distinct("id")).alias("repeats"),
        )
    )
    reason = (
        when(~col("is_exact"), "status_variant")
        .when(isnull("date"), "no_time")
        .when(~col("in_calendar"), "outside_calendar")
        .when(~col("in_catalog"), "unknown_course")
        .when(isnull("price"), "no_price")
        .otherwise("counted")
    )
    return (
        with_calendar_flag(with_price(daily_counts, courses), calendar)
        .groupBy(month_start("date").alias("month"), reason.alias("reason"))
        .agg(
            F.sum("rows").alias("row_count"),
            to_money(F.sum(col("rows") * col("price"))).alias("amount"),
            F.sum("repeats").alias("repeated_rows"),
            to_money(F.sum(col("repeats") * col("price"))).alias("repeated_amount"),
        )
    )


def find_duplicate_charges(
    enrollments: DataFrame,
    courses: DataFrame,
    max_gap: timedelta = DUPLICATE_CHARGE_WINDOW,
) -> DataFrame:
    """Return payments made within `max_gap` of the previous payment for the same user and course."""
    key_cols = ["user_id", "course_id"]
    payments = (
        filter_payments(enrollments)
        .filter(all_not_null(*key_cols))
        .select("id", *key_cols, "enrolled_at")
    )
    order_cols = ["enrolled_at", "id"]
    with_previous = with_neighbor_values(
        payments, key_cols, order_cols, before={"previous": struct(*order_cols)}
    )
    duplicates = with_previous.filter(
        col("enrolled_at") - col("previous.enrolled_at") <= max_gap
    )
    return with_price(duplicates, courses).select(
        "id",
        *key_cols,
        col("previous.id").alias("previous_id"),
        seconds_between("previous.enrolled_at", "enrolled_at").alias("gap_seconds"),
        "price",
    )
