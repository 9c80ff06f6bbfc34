"""Train and apply the models on a directory of CRM exports.

The default cutoffs leave enough holdout data to evaluate each model.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lectern.defaults import LAST_OBSERVED_DAY
from lectern.models import forecast, journeys, payers, segments, signups
from lectern.sources.crm import CrmExport

SIGNUP_CUTOFF = date(2025, 4, 1)
ACTIVITY_CUTOFF = date(2025, 6, 1)
FORECAST_START = date(2025, 6, 11)


def conversion_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = SIGNUP_CUTOFF
) -> DataFrame:
    """Predict each new user's probability of paying within 30 days, training on earlier sign-ups."""
    crm = CrmExport(spark, data_dir)
    return payers.predict_conversion(crm.users, crm.enrollments, cutoff)


def payer_churn_risk(
    spark: SparkSession, data_dir: str, cutoff: date = ACTIVITY_CUTOFF
) -> DataFrame:
    """Predict each payer's risk of making no payment in the 30 days starting at the cutoff."""
    return payers.predict_churn(CrmExport(spark, data_dir).enrollments, cutoff)


def user_value_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = SIGNUP_CUTOFF
) -> DataFrame:
    """Use each new user's first week of activity to predict their spend over the next five weeks."""
    crm = CrmExport(spark, data_dir)
    return payers.predict_user_value(crm.users, crm.enrollments, crm.courses, cutoff)


def eventual_payment_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a trial or unpaid enrollment in each course leads to a payment."""
    return journeys.estimate_payment_probabilities(
        CrmExport(spark, data_dir).enrollments
    )


def course_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = ACTIVITY_CUTOFF
) -> DataFrame:
    """Recommend five untaken courses to each user with enrollments before the cutoff."""
    crm = CrmExport(spark, data_dir)
    return journeys.recommend_next_courses(crm.enrollments, crm.courses, cutoff)


def learner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their paid, trial and unpaid enrollment counts."""
    return segments.segment_learners(CrmExport(spark, data_dir).enrollments)


def registration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in each channel's daily sign-ups against a trailing four-week baseline."""
    crm = CrmExport(spark, data_dir)
    return signups.detect_signup_anomalies(crm.users, crm.calendar)


def registration_trend_fit(
    spark: SparkSession, data_dir: str, end: date = LAST_OBSERVED_DAY
) -> DataFrame:
    """Decompose each channel's sign-ups into a linear trend and monthly seasonality."""
    crm = CrmExport(spark, data_dir)
    return signups.fit_signup_trends(crm.users, crm.calendar, end)


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each course's daily revenue for four weeks, alongside actual revenue."""
    crm = CrmExport(spark, data_dir)
    return forecast.forecast_revenue(crm.enrollments, crm.courses, start)
