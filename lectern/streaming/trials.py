"""Track each user's first trial of a course and report those with no payment within two weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from lectern.functions.crm import FREE_TRIAL, PAID, has_status, all_not_null
from lectern.functions.dates import day_of, week_start
from lectern.operators.joins import matching
from lectern.operators.merge import read_matching_partitions, replace_keys
from lectern.sources.schemas import BIGINT, TIME, columns
from lectern.sources.warehouse import Table, Transaction

TRIAL_LENGTH = timedelta(days=14)
PURCHASE_KEYS = ["user_id", "course_id"]

TRIAL_STATE = Table(
    "state.trial_evidence",
    columns(
        user_id=BIGINT,
        course_id=BIGINT,
        trial_at=TIME,
        first_paid_at=TIME,
        last_paid_at=TIME,
    ),
    keyed_by="user_id",
)
LAPSED_TRIALS = Table(
    "live.lapsed_trials",
    columns(user_id=BIGINT, course_id=BIGINT, trial_at=TIME, lapsed_at=TIME),
    keyed_by="user_id",
)


def _aggregate_by_week(state: DataFrame) -> DataFrame:
    """Return the first trial and the first and last payment per user, course and week.

    A late-arriving trial can shift the trial window, so payments must be kept in state. Two per week
    suffice: a 14-day window containing any payment of a calendar week also contains its first or last.
    """
    weekly = state.groupBy(
        *PURCHASE_KEYS, week_start(coalesce("trial_at", "first_paid_at"))
    ).agg(
        F.min("trial_at").alias("trial_at"),
        F.min("first_paid_at").alias("first_paid_at"),
        F.max("last_paid_at").alias("last_paid_at"),
    )
    return weekly.select(TRIAL_STATE.schema.names)


def _build_trial_state(enrollments: DataFrame) -> DataFrame:
    events = enrollments.filter(
        all_not_null(*PURCHASE_KEYS, "enrolled_at") & has_status(FREE_TRIAL, PAID)
    )
    trial_at, paid_at = (
        when(has_status(status), col("enrolled_at")) for status in (FREE_TRIAL, PAID)
    )
    return _aggregate_by_week(
        events.select(*PURCHASE_KEYS, trial_at, paid_at, paid_at).toDF(
            *TRIAL_STATE.schema.names
        )
    )


def _find_lapsed_trials(state: DataFrame, through: date) -> DataFrame:
    """Return trials lapsed as of `through`. `state` must be complete for each user and course in it."""
    trial_bounds = (col("trial_at"), col("lapsed_at"))
    is_converted = col("first_paid_at").between(*trial_bounds) | col(
        "last_paid_at"
    ).between(*trial_bounds)
    return (
        _aggregate_by_week(state)
        .withColumn(
            "trial_at", F.min("trial_at").over(Window.partitionBy(PURCHASE_KEYS))
        )
        .withColumn("lapsed_at", col("trial_at") + TRIAL_LENGTH)
        .filter(day_of("lapsed_at") <= through)
        .groupBy(LAPSED_TRIALS.schema.names)
        .agg(count_if(is_converted).alias("payments"))
        .filter("payments = 0")
    )


def update_lapsed_trials(
    transaction: Transaction, enrollments: DataFrame, through: date
) -> None:
    """Incrementally update the table of trials that lapsed on or before `through`.

    Recomputes only the (user, course) keys in the batch and those whose trials end between
    the previous and current `through` dates.
    """
    new_state = transaction.hold(_build_trial_state(enrollments))
    affected_keys = new_state.select(PURCHASE_KEYS)
    prev_through = date.fromordinal(
        transaction.marks.get(LAPSED_TRIALS.name, through.toordinal())
    )
    if prev_through != through:
        start_bounds = sorted(day - TRIAL_LENGTH for day in (prev_through, through))
        expiring_trials = transaction.read(TRIAL_STATE).filter(
            day_of("trial_at").between(*start_bounds)
        )
        affected_keys = transaction.hold(
            affected_keys.union(expiring_trials.select(PURCHASE_KEYS))
        )

    state = matching(
        read_matching_partitions(transaction, TRIAL_STATE, affected_keys), affected_keys
    ).unionByName(new_state)
    transaction.append(TRIAL_STATE, new_state)
    transaction.mark(LAPSED_TRIALS.name, through.toordinal())
    replace_keys(
        transaction, LAPSED_TRIALS, affected_keys, _find_lapsed_trials(state, through)
    )
