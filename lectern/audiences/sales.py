"""Lists for the sales team: user funnel stages, payer RFM scores, and unpaid enrollments to follow up."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull, lit, struct, when

from lectern.functions.crm import FREE_TRIAL, PAID, UNPAID, has_status, all_not_null
from lectern.functions.dates import days_between
from lectern.functions.numbers import MONEY, PRICE, to_money
from lectern.marts import funnel
from lectern.marts.payments import filter_payments
from lectern.operators.dimensions import with_price, with_source
from lectern.operators.quantiles import quantile, rank_values
from lectern.operators.skew import with_neighbor_values
from lectern.session import materialize

SCORE_LEVELS = 5


def build_user_funnel(
    users: DataFrame, enrollments: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return each registered user's channel, funnel stage flags, and first trial and payment timestamps."""
    stage_timestamps = [
        when(has_status(FREE_TRIAL), col("enrolled_at")).alias("first_trial_at"),
        when(has_status(PAID), col("enrolled_at")).alias("first_paid_at"),
    ]
    stages = funnel.stages_per_user(
        funnel.stage_events(users, enrollments, of_enrollments=stage_timestamps)
    )
    return with_source(stages.filter("registered"), sources).select(
        "user_id",
        "source",
        "had_trial",
        "has_paid",
        (col("had_trial") & col("has_paid")).alias("trial_and_paid"),
        "first_trial_at",
        "first_paid_at",
    )


def score_payers(enrollments: DataFrame, courses: DataFrame, today: date) -> DataFrame:
    """Score each payer from 1 to 5 on recency, frequency and spend, by the share ranked strictly lower.

    Ties get the same score. Only the four exact quintile boundaries of each metric are computed, which
    avoids sorting the payers.
    """
    payments = filter_payments(enrollments).filter(
        all_not_null("user_id") & (col("date") <= today)
    )
    payers = materialize(
        with_price(payments, courses)
        .groupBy("user_id")
        .agg(
            days_between(F.max("date"), today).alias("recency_days"),
            count("*").alias("payments"),
            to_money(F.sum("price")).alias("revenue"),
        )
    )
    metrics = {
        "recency_score": (-col("recency_days")).cast(MONEY),
        "frequency_score": col("payments").cast(MONEY),
        "spend_score": col("revenue"),
    }
    unpivoted = payers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintiles = [
        quantile("merit", level, SCORE_LEVELS) for level in range(1, SCORE_LEVELS)
    ]
    ranked = rank_values(unpivoted, ["score"], "merit")
    bounds = dict(ranked.groupBy("score").agg(array(*quintiles)).collect())
    scores = {
        name: sum(
            ((metric > bound).cast("int") for bound in bounds.get(name, ())), lit(1)
        )
        for name, metric in metrics.items()
    }
    return payers.withColumns(scores)


def match_unpaid_to_payments(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Return each unpaid enrollment with the user's next payment for that course, or the amount outstanding."""
    purchase_keys = ["user_id", "course_id"]
    valid_enrollments = enrollments.filter(
        all_not_null(*purchase_keys, "enrolled_at") & has_status(UNPAID, PAID)
    )
    events = valid_enrollments.select(
        "id", *purchase_keys, "enrolled_at", has_status(PAID).alias("is_paid")
    )
    # Payments sort last on ties, so that they settle an unpaid row with the same timestamp.
    payment = when(col("is_paid"), struct("id", "enrolled_at"))
    matched = with_neighbor_values(
        events,
        purchase_keys,
        ["enrolled_at", "is_paid", "id"],
        after={"payment": payment},
    )
    open_amount = when(isnull("payment"), col("price"))
    return with_price(matched.filter("NOT is_paid"), courses).select(
        "id",
        *purchase_keys,
        "enrolled_at",
        col("payment.id").alias("paid_id"),
        col("payment.enrolled_at").alias("paid_at"),
        to_money(open_amount).cast(PRICE).alias("open_amount"),
    )
