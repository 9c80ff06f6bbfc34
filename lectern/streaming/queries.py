"""Run the streaming jobs over a CRM export directory.

Each query replays whole tables into a new warehouse in several batches, stopping and resuming the
job between them, and returns the job's output table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lectern.defaults import LAST_OBSERVED_DAY, LOAD_DAYS
from lectern.functions.draws import uniform, uniform_to_int
from lectern.plans.running_counts import update_retention
from lectern.session import create_literal_df
from lectern.sources.crm import CrmExport, loaded_between
from lectern.sources.schemas import ENROLLMENT
from lectern.sources.warehouse import Warehouse
from lectern.streaming import jobs
from lectern.streaming.runner import StreamJob, replay


def _replay_loads(
    warehouse: Warehouse, job: StreamJob, *tables: DataFrame
) -> DataFrame:
    """Replay raw rows in batches ordered by load date. The last batch includes all remaining rows."""
    cutoff_dates = LOAD_DAYS[:-1]
    batch_filters = [
        loaded_between(after, through)
        for after, through in zip((None, *cutoff_dates), (*cutoff_dates, None))
    ]
    return replay(warehouse, job, tables, batch_filters)


def stream_enrollment_feed(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Parse the enrollment feed as it arrives, deduplicating by id and quarantining invalid lines."""
    batch_index = uniform_to_int(uniform("line_no", "delivery"), 0, num_batches - 1)
    out_of_order_filters = [batch_index == i for i in range(num_batches)]
    lines = CrmExport(spark, data_dir).enrollment_feed
    return replay(Warehouse(spark), jobs.feed_job(), [lines], out_of_order_filters)


def stream_registration_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the registration mart from a stream of sign-ups, including late-arriving ones."""
    return _replay_loads(
        Warehouse(spark), jobs.registration_job(), CrmExport(spark, data_dir).users
    )


def stream_payments_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily payments and revenue per course from a stream of enrollments."""
    crm = CrmExport(spark, data_dir)
    return _replay_loads(
        Warehouse(spark), jobs.payments_job(crm.courses, crm.calendar), crm.enrollments
    )


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed enrollments by payment status in one-hour windows that slide every 15 minutes."""
    return _replay_loads(
        Warehouse(spark), jobs.statuses_job(), CrmExport(spark, data_dir).enrollments
    )


def stream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the per-channel funnel counts from streams of sign-ups and enrollments."""
    crm = CrmExport(spark, data_dir)
    return _replay_loads(
        Warehouse(spark), jobs.funnel_job(crm.sources), crm.users, crm.enrollments
    )


def stream_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preload the users, then update weekly cohort retention from a stream of enrollments."""
    crm = CrmExport(spark, data_dir)
    warehouse = Warehouse(spark)
    with warehouse.transaction() as transaction:
        update_retention(transaction, crm.users, create_literal_df(spark, ENROLLMENT))
    return _replay_loads(
        warehouse, jobs.retention_of_known_users_job(), crm.enrollments
    )


def stream_quick_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed sign-ups to the enrollments that occur 10 minutes to five hours later."""
    crm = CrmExport(spark, data_dir)
    return _replay_loads(
        Warehouse(spark), jobs.quick_enrollments_job(), crm.users, crm.enrollments
    )


def stream_enrollment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed enrollments. A gap of more than 30 minutes starts a new session."""
    return _replay_loads(
        Warehouse(spark), jobs.sessions_job(), CrmExport(spark, data_dir).enrollments
    )


def stream_lapsed_trials(
    spark: SparkSession, data_dir: str, through: date = LAST_OBSERVED_DAY
) -> DataFrame:
    """Track trials with no payment within two weeks, for sales follow-up."""
    enrollments = CrmExport(spark, data_dir).enrollments
    return _replay_loads(Warehouse(spark), jobs.lapsed_trials_job(through), enrollments)
