"""Build the marts and their underlying counts from a directory of CRM exports."""

from pyspark.sql import DataFrame, SparkSession

from lectern.marts import retention
from lectern.marts.payments import build_payments
from lectern.sources.crm import CrmExport
from lectern.sources.layout import (
    CDM_FUNNEL,
    CDM_PAYMENTS,
    CDM_REGISTRATION,
    CDM_RETENTION,
)
from lectern.sources.warehouse import Warehouse


def payments_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and store the payments and revenue per calendar day and course."""
    crm = CrmExport(spark, data_dir)
    mart = build_payments(crm.enrollments, crm.courses, crm.calendar)
    return Warehouse(spark, warehouse_dir).replace(CDM_PAYMENTS, mart)


def retention_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and store the share of each weekly cohort that pays in weeks 0 to 5."""
    crm = CrmExport(spark, data_dir)
    mart = retention.build_retention(crm.users, crm.enrollments, crm.calendar)
    return Warehouse(spark, warehouse_dir).replace(CDM_RETENTION, mart)


def retention_mart_as_written(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the retention mart with the legacy join key, matching the enrollment id to the user id.

    This joins unrelated rows. Use it only to reproduce figures from legacy warehouses.
    """
    crm = CrmExport(spark, data_dir)
    mart = retention.build_retention(
        crm.users, crm.enrollments, crm.calendar, payer="id"
    )
    return Warehouse(spark, warehouse_dir).replace(CDM_RETENTION, mart)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users in each weekly sign-up cohort."""
    return retention.count_cohorts(CrmExport(spark, data_dir).users)


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments used to compute retention, each with its cohort, week and week number."""
    crm = CrmExport(spark, data_dir)
    return retention.assign_payment_cohorts(crm.users, crm.enrollments)


def retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's users and its paying users in weeks 0 to 5, without calendar filtering."""
    crm = CrmExport(spark, data_dir)
    return retention.count_retained(crm.users, crm.enrollments)


def retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention matrix in long format, with the underlying counts for each rate."""
    crm = CrmExport(spark, data_dir)
    return retention.build_retention_rates(crm.users, crm.enrollments, crm.calendar)
