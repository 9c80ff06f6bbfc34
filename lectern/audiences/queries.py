"""Build the audience lists from a directory of CRM exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lectern.audiences import offers, sales, sampling
from lectern.defaults import RUN_DAY
from lectern.functions.draws import DEFAULT_SEED
from lectern.sources.crm import CrmExport


def user_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every registered user with the funnel stages that they reached."""
    crm = CrmExport(spark, data_dir)
    return sales.build_user_funnel(crm.users, crm.enrollments, crm.sources)


def payer_rfm_scores(
    spark: SparkSession, data_dir: str, today: date = RUN_DAY
) -> DataFrame:
    """Score every payer from 1 to 5 on recency, frequency and spend, relative to all payers."""
    crm = CrmExport(spark, data_dir)
    return sales.score_payers(crm.enrollments, crm.courses, today)


def unpaid_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unpaid enrollment to the payment that settled it, and compute outstanding amounts."""
    crm = CrmExport(spark, data_dir)
    return sales.match_unpaid_to_payments(crm.enrollments, crm.courses)


def prior_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user's prior courses for each incoming enrollment."""
    crm = CrmExport(spark, data_dir)
    return offers.flag_repeat_enrollments(crm.batch_enrollments, crm.enrollments)


def eligible_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog courses the user has not yet taken for each incoming registration."""
    crm = CrmExport(spark, data_dir)
    return offers.get_eligible_courses(crm.batch_users, crm.enrollments, crm.courses)


def pick_eligible_course(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deterministically sample one eligible course to offer for each incoming registration."""
    crm = CrmExport(spark, data_dir)
    return offers.pick_random_offer(crm.batch_users, crm.enrollments, crm.courses, seed)


def assign_weighted_groups(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deterministically assign every user to one of five groups, with weights 3:3:1:1:1."""
    return sampling.weighted_groups(CrmExport(spark, data_dir).users, seed=seed)


def sample_by_recency(
    spark: SparkSession, data_dir: str, today: date = RUN_DAY, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a deterministic sample of users, weighted towards recent sign-ups."""
    return sampling.recency_sample(CrmExport(spark, data_dir).users, today, seed)


def jitter_timestamps(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shift sign-up times by bounded random amounts. Keep the seed private if the result is shared."""
    return sampling.masked_times(CrmExport(spark, data_dir).users, seed)


def daily_quota_slots(
    spark: SparkSession, data_dir: str, cycle_start: date = RUN_DAY
) -> DataFrame:
    """Expand each calendar day into its quota slots, and fill them with its earliest sign-ups."""
    crm = CrmExport(spark, data_dir)
    return sampling.fill_quotas(crm.users, crm.calendar, cycle_start)
