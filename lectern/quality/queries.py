"""Run the data quality checks against a folder of CRM exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lectern.quality import charges, profile, validation
from lectern.sources.crm import CrmExport
from lectern.sources.warehouse import Warehouse


def _union_table_reports(
    users_report: DataFrame, enrollments_report: DataFrame
) -> DataFrame:
    labeled_users_report = users_report.select(
        lit("raw_users").alias("table_name"), "*"
    )
    return labeled_users_report.union(
        enrollments_report.select(lit("raw_enrollments"), "*")
    )


def validate_enrollments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write enrollments to the clean and quarantine tables, and return one row per id and problem."""
    crm = CrmExport(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return validation.split_enrollments(
        warehouse, crm.enrollments, crm.users, crm.courses, crm.calendar
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both raw tables for nulls, distinct values and skew."""
    crm = CrmExport(spark, data_dir)
    return _union_table_reports(
        profile.profile_columns(crm.users), profile.profile_columns(crm.enrollments)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving row counts and maximum lag per daily load, to size the reload window."""
    crm = CrmExport(spark, data_dir)
    users_report = profile.summarize_arrival_lag(crm.users, "registered_at")
    return _union_table_reports(
        users_report, profile.summarize_arrival_lag(crm.enrollments, "enrolled_at")
    )


def reload_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that arrive too late to be published, for rolling windows of 0 to 6 months."""
    crm = CrmExport(spark, data_dir)
    users_report = profile.count_rows_missed_by_window(crm.users, "registered_at")
    return _union_table_reports(
        users_report,
        profile.count_rows_missed_by_window(crm.enrollments, "enrolled_at"),
    )


def unknown_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the channel and course ids in the raw tables that are missing from the dimensions."""
    crm = CrmExport(spark, data_dir)
    orphan_source_ids = profile.find_orphan_keys(crm.users, "source_id", crm.sources)
    return orphan_source_ids.union(
        profile.find_orphan_keys(crm.enrollments, "course_id", crm.courses)
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared accounts that have at least 0.5% of all enrollments and skew per-user metrics."""
    return profile.find_heavy_hitters(CrmExport(spark, data_dir).enrollments)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per month which payments the revenue mart includes, omits or double-counts."""
    crm = CrmExport(spark, data_dir)
    return charges.reconcile_revenue(crm.enrollments, crm.courses, crm.calendar)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payments that duplicate a user's payment for the same course within 15 minutes under a new id."""
    crm = CrmExport(spark, data_dir)
    return charges.find_duplicate_charges(crm.enrollments, crm.courses)
