"""Aggregates updated incrementally by each micro-batch. Only affected month partitions are rewritten."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, window

from lectern.functions.crm import STATUSES, has_status, all_not_null
from lectern.functions.numbers import sum_columns
from lectern.marts import payments, registration
from lectern.operators.dimensions import calendar_days, filter_to_calendar
from lectern.operators.joins import matching
from lectern.operators.merge import increment_counts, replace_keys
from lectern.sources.layout import CDM_PAYMENTS, CDM_REGISTRATION
from lectern.sources.schemas import BIGINT, TIME, columns
from lectern.sources.warehouse import Table, Transaction
from lectern.streaming.dedupe import deduplicate_across_batches

# Separate from the daily marts, because streaming writes would interfere with their high-water marks.
LIVE_REGISTRATION = Table(
    "live.registration", CDM_REGISTRATION.schema, dated_by="date", order=("date",)
)
LIVE_PAYMENTS = Table(
    "live.payments", CDM_PAYMENTS.schema, dated_by="date", order=("date",)
)

STATUS_WINDOW_DURATION = "1 hour"
STATUS_SLIDE_DURATION = "15 minutes"
STATUS_WINDOWS = Table(
    "live.status_windows",
    columns(window_start=TIME, enrollments=BIGINT, **dict.fromkeys(STATUSES, BIGINT)),
    dated_by="window_start",
    order=("window_start",),
)


def add_signups(transaction: Transaction, users: DataFrame) -> None:
    """Increment sign-up counts by registration date, including late-arriving rows."""
    increment_counts(
        transaction,
        LIVE_REGISTRATION,
        registration.build_registration(users),
        registration.CELL,
    )


def add_payments(
    transaction: Transaction,
    enrollments: DataFrame,
    courses: DataFrame,
    calendar: DataFrame,
) -> None:
    """Increment payment counts by event date. Calendar dates are zero-filled until their first payment."""
    existing = transaction.read(LIVE_PAYMENTS)
    missing_dates = calendar_days(calendar).join(
        existing.select("date").distinct(), "date", "left_anti"
    )
    batch_counts = filter_to_calendar(payments.count_payments(enrollments), calendar)
    updates = transaction.hold(
        batch_counts.unionByName(missing_dates, allowMissingColumns=True)
    )
    affected_dates = updates.select("date")
    counts = (
        matching(existing, affected_dates)
        .unionByName(updates, allowMissingColumns=True)
        .filter("successful_payments > 0")
        .groupBy(*payments.CELL)
        .agg(*sum_columns("successful_payments"))
    )
    affected_calendar = matching(
        calendar, affected_dates.withColumnRenamed("date", "calendar_date")
    )
    replace_keys(
        transaction,
        LIVE_PAYMENTS,
        affected_dates,
        payments.build_payments_from_counts(counts, courses, affected_calendar),
    )


def add_status_counts(transaction: Transaction, enrollments: DataFrame) -> None:
    """Deduplicate enrollments and increment their counts by status in one-hour sliding windows."""
    status_flags = [has_status(status).cast("int").alias(status) for status in STATUSES]
    events = (
        enrollments.filter(all_not_null("enrolled_at"))
        .select("id", "enrolled_at", *status_flags)
        .fillna(0, STATUSES)
    )
    # Pre-aggregate into 15-minute buckets, so that totals rather than rows are expanded into four windows.
    bucket_counts = (
        deduplicate_across_batches(transaction, "status_windows", events)
        .groupBy(window("enrolled_at", STATUS_SLIDE_DURATION)["start"].alias("quarter"))
        .agg(count("*").alias("enrollments"), *sum_columns(*STATUSES))
    )
    window_start = window("quarter", STATUS_WINDOW_DURATION, STATUS_SLIDE_DURATION)[
        "start"
    ].alias("window_start")
    increment_counts(
        transaction,
        STATUS_WINDOWS,
        bucket_counts.select(window_start, "enrollments", *STATUSES),
        ["window_start"],
    )
