"""Approximate metrics from small mergeable sketches, for when exact results do not justify shuffling every user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    when,
)

from lectern.functions.crm import FREE_TRIAL, PAID, has_status, all_not_null
from lectern.functions.dates import month_start, seconds_between, week_start
from lectern.marts.payments import filter_payments
from lectern.operators.users import join_users
from lectern.sources.schemas import BIGINT, BINARY, DATE, columns
from lectern.sources.warehouse import Table

# A HyperLogLog sketch of 2^15 registers takes at most 32 KB and has a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
# The percentile rank error is at most 1 / PERCENTILE_ACCURACY of a group's row count.
PERCENTILE_ACCURACY = 500
PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

DAILY_PAYERS = Table(
    "cdm.daily_payers", columns(date=DATE, payments=BIGINT, payer_sketch=BINARY)
)


def _user_sketch(condition: Column | None = None) -> Column:
    user_id = col("user_id") if condition is None else when(condition, col("user_id"))
    return hll_sketch_agg(user_id, HLL_LG_CONFIG_K)


def course_funnel(enrollments: DataFrame) -> DataFrame:
    """Estimate each course's enrolled, trial and paying users, and the overlap of trial and paying users."""
    trial_hll = _user_sketch(has_status(FREE_TRIAL))
    paid_hll = _user_sketch(has_status(PAID))
    n_trial, n_paid, n_union = map(
        hll_sketch_estimate, (trial_hll, paid_hll, hll_union(trial_hll, paid_hll))
    )
    n_overlap = greatest(least(n_trial + n_paid - n_union, n_trial, n_paid), lit(0))
    per_course = enrollments.filter(all_not_null("user_id")).groupBy("course_id")
    return per_course.agg(
        hll_sketch_estimate(_user_sketch()).alias("enrolled_users"),
        n_trial.alias("trial_users"),
        n_paid.alias("paid_users"),
        n_overlap.alias("trial_and_paid_users"),
    )


def daily_payer_sketches(enrollments: DataFrame) -> DataFrame:
    """Return the exact payment count and a HyperLogLog sketch of payers for each day."""
    per_day = (
        filter_payments(enrollments).filter(all_not_null("user_id")).groupBy("date")
    )
    return per_day.agg(
        count("*").alias("payments"), _user_sketch().alias("payer_sketch")
    )


def roll_up_payers(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into payment counts and estimated distinct payers by day, week, month and all time."""
    periods = {
        "day": col("date"),
        "week": week_start("date"),
        "month": month_start("date"),
        "all": lit(None).cast("date"),
    }
    payers = hll_sketch_estimate(hll_union_agg("payer_sketch"))
    return (
        daily_sketches.withColumns(periods)
        .unpivot(["payments", "payer_sketch"], list(periods), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(F.sum("payments").alias("payments"), payers.alias("payers"))
    )


def payment_delays(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Count each course's distinct payments since sign-up and estimate percentiles of their delay in seconds."""
    payments = filter_payments(enrollments).filter(all_not_null("user_id"))
    payments = payments.select("id", "user_id", "course_id", "enrolled_at")
    delay = seconds_between("registered_at", "enrolled_at")
    per_course = (
        join_users(payments, users, ["registered_at"], "inner")
        .filter("enrolled_at >= registered_at")
        .groupBy("course_id")
        .agg(
            count("*").alias("payments"),
            percentile_approx(
                delay, list(PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("delays"),
        )
    )
    percentile_cols = [
        col("delays")[position].alias(name) for position, name in enumerate(PERCENTILES)
    ]
    return per_course.select("course_id", "payments", *percentile_cols)
