"""Streaming job definitions: input schemas, micro-batch update function and output table.

Spark cannot prune the columns of a micro-batch, so each job declares only the columns it uses.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lectern.plans.running_counts import (
    RUNNING_FUNNEL,
    RUNNING_RETENTION,
    update_funnel,
    update_retention,
)
from lectern.session import create_literal_df
from lectern.sources.schemas import ENROLLMENT, FEED_LINE, USER
from lectern.sources.warehouse import Transaction
from lectern.streaming import feed, marts, quick_enrollments, sessions, trials
from lectern.streaming.runner import StreamJob


def _user_input_schema(*column_names: str) -> dict[str, StructType]:
    return {"users": StructType([USER[name] for name in column_names])}


def _enrollment_input_schema(*column_names: str) -> dict[str, StructType]:
    return {"enrollments": StructType([ENROLLMENT[name] for name in column_names])}


def feed_job() -> StreamJob:
    return StreamJob(
        "feed",
        {"enrollment_feed": FEED_LINE},
        feed.add_feed_lines,
        feed.FEED_ENROLLMENTS,
    )


def registration_job() -> StreamJob:
    inputs = _user_input_schema("registered_at", "age", "city_id", "source_id")
    return StreamJob("registration", inputs, marts.add_signups, marts.LIVE_REGISTRATION)


def payments_job(courses: DataFrame, calendar: DataFrame) -> StreamJob:
    inputs = _enrollment_input_schema("course_id", "enrolled_at", "payment_status")
    process_batch = partial(marts.add_payments, courses=courses, calendar=calendar)
    return StreamJob("payments", inputs, process_batch, marts.LIVE_PAYMENTS)


def statuses_job() -> StreamJob:
    inputs = _enrollment_input_schema("id", "enrolled_at", "payment_status")
    return StreamJob("statuses", inputs, marts.add_status_counts, marts.STATUS_WINDOWS)


def funnel_job(sources: DataFrame) -> StreamJob:
    inputs = _user_input_schema("id", "source_id") | _enrollment_input_schema(
        "user_id", "payment_status"
    )
    return StreamJob(
        "funnel", inputs, partial(update_funnel, sources=sources), RUNNING_FUNNEL
    )


def retention_job() -> StreamJob:
    inputs = _user_input_schema("id", "registered_at") | _enrollment_input_schema(
        "user_id", "enrolled_at", "payment_status"
    )
    return StreamJob("retention", inputs, update_retention, RUNNING_RETENTION)


def retention_of_known_users_job() -> StreamJob:
    """Build a retention job that streams only enrollments and relies on batch loads for users."""

    def process_batch(transaction: Transaction, enrollments: DataFrame) -> None:
        update_retention(
            transaction, create_literal_df(transaction.spark, USER), enrollments
        )

    inputs = _enrollment_input_schema("user_id", "enrolled_at", "payment_status")
    return StreamJob(
        "retention_of_known_users", inputs, process_batch, RUNNING_RETENTION
    )


def quick_enrollments_job() -> StreamJob:
    inputs = _user_input_schema(
        "id", "registered_at", "source_id"
    ) | _enrollment_input_schema(*ENROLLMENT.names)
    process_batch = quick_enrollments.pair_arrivals
    output_table = quick_enrollments.QUICK_ENROLLMENTS
    return StreamJob("quick_enrollments", inputs, process_batch, output_table)


def sessions_job() -> StreamJob:
    inputs = _enrollment_input_schema("id", "user_id", "enrolled_at", "payment_status")
    return StreamJob("sessions", inputs, sessions.extend_sessions, sessions.SESSIONS)


def lapsed_trials_job(through: date) -> StreamJob:
    inputs = _enrollment_input_schema(
        "user_id", "course_id", "enrolled_at", "payment_status"
    )
    process_batch = partial(trials.update_lapsed_trials, through=through)
    return StreamJob("lapsed_trials", inputs, process_batch, trials.LAPSED_TRIALS)
