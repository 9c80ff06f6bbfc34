"""Run the reports against a folder of CRM exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lectern.defaults import LAST_OBSERVED_DAY
from lectern.reports import cohorts, conversion, courses, estimates, facts, revenue
from lectern.sources.crm import CrmExport
from lectern.sources.warehouse import Warehouse


def enrollment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each enrollment with price, city, channel, age band, cohort week and week number."""
    crm = CrmExport(spark, data_dir)
    return facts.enrich_enrollments(
        crm.users, crm.enrollments, crm.courses, crm.sources
    )


def funnel_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts for every combination of channel, city and age band, with all subtotals."""
    crm = CrmExport(spark, data_dir)
    return conversion.segment_cube(crm.users, crm.enrollments, crm.sources)


def funnel_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who took a trial and then paid, per sign-up week and channel."""
    crm = CrmExport(spark, data_dir)
    return conversion.ordered_funnel(crm.users, crm.enrollments, crm.sources)


def course_trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each course's trial users who later buy it, or buy another course instead."""
    crm = CrmExport(spark, data_dir)
    return conversion.trial_outcomes(crm.enrollments, crm.courses)


def time_to_first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's exact median and 90th percentile of the time from sign-up to first payment."""
    crm = CrmExport(spark, data_dir)
    return conversion.first_payment_delays(crm.users, crm.enrollments, crm.sources)


def conversion_survival(
    spark: SparkSession, data_dir: str, end: date = LAST_OBSERVED_DAY
) -> DataFrame:
    """Estimate each channel's share of users who are still unpaid after a given number of days."""
    crm = CrmExport(spark, data_dir)
    return conversion.unpaid_survival(crm.users, crm.enrollments, crm.sources, end)


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly cohort retention by acquisition channel."""
    crm = CrmExport(spark, data_dir)
    return cohorts.channel_retention(
        crm.users, crm.enrollments, crm.sources, crm.calendar
    )


def approx_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full retention triangle, covering every cohort and every week in which it has payers."""
    crm = CrmExport(spark, data_dir)
    return cohorts.retention_triangle(crm.users, crm.enrollments)


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's cumulative revenue per registered user over its first six weeks."""
    crm = CrmExport(spark, data_dir)
    return cohorts.revenue_curve(crm.users, crm.enrollments, crm.courses)


def payer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed payers per week."""
    crm = CrmExport(spark, data_dir)
    return cohorts.growth_accounting(crm.enrollments, crm.calendar)


def dashboard_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense daily time series of sign-ups, trials, payments, revenue and payers."""
    crm = CrmExport(spark, data_dir)
    return revenue.daily_kpis(crm.users, crm.enrollments, crm.courses, crm.calendar)


def rolling_revenue_and_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's trailing 7-day and 28-day revenue and payers, and its month-to-date revenue."""
    crm = CrmExport(spark, data_dir)
    return revenue.trailing_totals(crm.enrollments, crm.courses, crm.calendar)


def revenue_by_source_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's revenue to the paying users' acquisition channels."""
    crm = CrmExport(spark, data_dir)
    return revenue.channel_revenue(crm.users, crm.enrollments, crm.courses, crm.sources)


def revenue_at_price_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue at both the price effective on that date and the current list price."""
    crm = CrmExport(spark, data_dir)
    return revenue.revenue_at_historical_prices(
        crm.enrollments, crm.course_prices, crm.courses, crm.calendar
    )


def top_courses_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three courses by revenue for each city and month."""
    crm = CrmExport(spark, data_dir)
    return revenue.top_courses(crm.users, crm.enrollments, crm.courses)


def course_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased course pairs and compute their lift."""
    crm = CrmExport(spark, data_dir)
    return courses.course_copurchases(crm.enrollments, crm.courses)


def frequent_course_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more courses in users' enrollments."""
    crm = CrmExport(spark, data_dir)
    return courses.frequent_bundles(crm.enrollments, crm.courses)


def course_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize course-to-course transitions between users' consecutive enrollments."""
    return courses.summarize_transitions(CrmExport(spark, data_dir).enrollments)


def course_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score courses by PageRank centrality in the course transition graph."""
    crm = CrmExport(spark, data_dir)
    return courses.course_pagerank(crm.enrollments, crm.courses)


def approx_course_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each course's distinct enrolled, trial and paying users from sketches."""
    return estimates.course_funnel(CrmExport(spark, data_dir).enrollments)


def approx_payers_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily payer sketches and roll them up into weekly, monthly and all-time payer estimates."""
    daily_sketches = estimates.daily_payer_sketches(
        CrmExport(spark, data_dir).enrollments
    )
    return estimates.roll_up_payers(
        Warehouse(spark, warehouse_dir).replace(estimates.DAILY_PAYERS, daily_sketches)
    )


def approx_payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each course's percentiles of the time from sign-up to payment."""
    crm = CrmExport(spark, data_dir)
    return estimates.payment_delays(crm.users, crm.enrollments)
