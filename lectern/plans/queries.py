"""Run the load plans against a folder of CRM exports.

Each query works in a new warehouse inside the cluster's shared folder. Where a plan depends on what an
earlier run stored, that run is replayed first from the rows whose `load_date` it would have seen.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lectern.defaults import LAST_OBSERVED_DAY, LOAD_DAYS, PREVIOUS_RUN_DAY, RUN_DAY
from lectern.functions.dates import day_of, window_start
from lectern.marts.payments import build_payments
from lectern.marts.retention import build_retention
from lectern.operators.dimensions import with_price
from lectern.plans import (
    backfill,
    history,
    maintenance,
    preflight,
    running_counts,
)
from lectern.session import materialize, new_scratch_dir
from lectern.sources import layout
from lectern.sources.crm import CrmExport, loaded, union_raw_tables
from lectern.sources.json_lines import read_json_lines, write_json_lines
from lectern.sources.warehouse import Table, Transaction, Warehouse

# DDL for the serving tables in the embedded database, which accepts null strings only in CLOB columns.
SERVING_DDL = (
    'CREATE TABLE bi.registration ("date" DATE NOT NULL, city_id BIGINT, source_id BIGINT,'
    " age_group VARCHAR(7) NOT NULL, users_count BIGINT NOT NULL)",
    'CREATE TABLE bi.payments ("date" DATE NOT NULL, course_id BIGINT,'
    " successful_payments BIGINT NOT NULL, revenue DECIMAL(22, 2) NOT NULL)",
    "CREATE TABLE bi.funnel (source CLOB, step_number INT NOT NULL, funnel_step VARCHAR(20) NOT NULL,"
    " users_count BIGINT NOT NULL, cv_from_prev DOUBLE, cv_from_reg DOUBLE)",
    "CREATE TABLE bi.retention (cohort_week DATE NOT NULL"
    + "".join(f", {week} DOUBLE NOT NULL" for week in layout.RETENTION_WEEKS)
    + ")",
)


class RunStopped(Exception):
    """Raised to stop the daily job on purpose."""


def classify_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming enrollments as new, duplicate, unchanged, changed or missing an id."""
    crm = CrmExport(spark, data_dir)
    return preflight.classify_rows(crm.batch_enrollments, crm.enrollments)


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next unused ids to incoming enrollments with a null id, in arrival order."""
    crm = CrmExport(spark, data_dir)
    return preflight.fill_missing_ids(crm.batch_enrollments, crm.enrollments).select(
        "seq", "id", "assigned"
    )


def unloaded_days(
    spark: SparkSession, data_dir: str, today: date = RUN_DAY
) -> DataFrame:
    """Count raw rows per calendar day to find the days that need a backfill."""
    crm = CrmExport(spark, data_dir)
    return preflight.count_rows_per_day(crm.users, crm.enrollments, crm.calendar, today)


def registration_incremental(
    spark: SparkSession, data_dir: str, previous_run: date = PREVIOUS_RUN_DAY
) -> DataFrame:
    """Read the registration mart from a new warehouse. No load is run, and `previous_run` is unused."""
    users = CrmExport(spark, data_dir).users
    warehouse = Warehouse(spark)
    return warehouse.read(layout.CDM_REGISTRATION)


def _snapshot_after_each_load(
    crm: CrmExport,
    load_days: Sequence[date],
    update: Callable[[Transaction, DataFrame, DataFrame], None],
    result_table: Table,
) -> DataFrame:
    """Call `update` with each load's new rows, and union the snapshots of `result_table` after each load."""
    warehouse, snapshots = Warehouse(crm.spark), []
    for previous_day, as_of in zip((None, *load_days), load_days):
        filter_new_rows = partial(loaded, after=previous_day, through=as_of)
        with warehouse.transaction() as transaction:
            update(
                transaction,
                filter_new_rows(crm.users),
                filter_new_rows(crm.enrollments),
            )
        snapshots.append(
            warehouse.read(result_table).select(lit(as_of).alias("as_of"), "*")
        )
    return reduce(DataFrame.union, snapshots)


def funnel_incremental(
    spark: SparkSession, data_dir: str, load_days: Sequence[date] = LOAD_DAYS
) -> DataFrame:
    """Update the per-channel funnel incrementally and return a snapshot after each load."""
    crm = CrmExport(spark, data_dir)
    update = partial(running_counts.update_funnel, sources=crm.sources)
    return _snapshot_after_each_load(
        crm, load_days, update, running_counts.RUNNING_FUNNEL
    )


def retention_incremental(
    spark: SparkSession, data_dir: str, load_days: Sequence[date] = LOAD_DAYS
) -> DataFrame:
    """Update retention counts incrementally and return a snapshot after each load."""
    update = running_counts.update_retention
    result_table = running_counts.RUNNING_RETENTION
    return _snapshot_after_each_load(
        CrmExport(spark, data_dir), load_days, update, result_table
    ).drop("retention_rate")


def _build_window_payments(
    crm: CrmExport, start: date, loaded_through: date | None
) -> DataFrame:
    """Build the payments mart from `start` onward, using rows loaded on or before `loaded_through`."""
    enrollments = loaded(crm.enrollments, through=loaded_through).filter(
        day_of("enrolled_at") >= start
    )
    return build_payments(
        enrollments, crm.courses, crm.calendar.filter(col("calendar_date") >= start)
    )


def json_stage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the priced enrollments as JSON Lines for a downstream step, then read them back."""
    crm = CrmExport(spark, data_dir)
    staging_dir = new_scratch_dir(spark, "json-stage")
    extract = with_price(crm.enrollments, crm.courses).select(
        *layout.RAW_ENROLLMENTS.schema.names, "price"
    )
    write_json_lines(extract, staging_dir)
    return read_json_lines(spark, staging_dir, extract.schema)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 user history from stored users and incoming batches."""
    crm = CrmExport(spark, data_dir)
    warehouse = Warehouse(spark)
    history.record_stored_users(warehouse, crm.users)
    history.record_batches(warehouse, crm.batch_users)
    return warehouse.read(history.USER_HISTORY)


def delete_date_range(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DAY
) -> DataFrame:
    """Write the enrollments, delete the rolling window, and return the remaining rows."""
    warehouse = Warehouse(spark)
    warehouse.replace(layout.RAW_ENROLLMENTS, CrmExport(spark, data_dir).enrollments)
    maintenance.delete_window(warehouse, layout.RAW_ENROLLMENTS, as_of)
    return warehouse.read(layout.RAW_ENROLLMENTS)


def compact_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enrollments partitioned by month, removing duplicates left by retried inserts."""
    return maintenance.deduplicate_enrollments(
        Warehouse(spark), CrmExport(spark, data_dir).enrollments
    )
