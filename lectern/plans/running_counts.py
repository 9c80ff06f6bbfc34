"""Funnel and retention counts maintained incrementally from new rows.

Each update records a user's new events in an append-only state table and applies the delta to the stored
counts. Updates are idempotent: events already in the state table have no effect, so loads may overlap,
be replayed or arrive out of order. An update reads only the state partitions (user id ranges) that it
has rows for. Daily loads and streams use the same updates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    when,
)

from lectern.functions.crm import all_not_null
from lectern.functions.numbers import RATIO, sum_columns
from lectern.marts import funnel, retention
from lectern.operators.joins import apply_bloom_filter
from lectern.operators.merge import read_matching_partitions
from lectern.sources.layout import RETENTION_HORIZON
from lectern.sources.schemas import BIGINT, BOOLEAN, DATE, INT, STRING, columns
from lectern.sources.warehouse import Table, Transaction

_FUNNEL_COUNTS = dict.fromkeys(funnel.COUNTS, BIGINT)

# At most three rows per user: one for each time that a stage was first seen.
FUNNEL_STAGE_STATE = Table(
    "state.funnel_stages",
    columns(user_id=BIGINT, source_id=BIGINT, **dict.fromkeys(funnel.FLAGS, BOOLEAN)),
    keyed_by="user_id",
)
# Counts are keyed by channel id, so relabelling a channel takes effect with the next update.
FUNNEL_BY_SOURCE_ID = Table(
    "state.funnel_counts", columns(source_id=BIGINT, **_FUNNEL_COUNTS)
)
RUNNING_FUNNEL = Table("cdm.running_funnel", columns(source=STRING, **_FUNNEL_COUNTS))

# One row per user sign-up, with `cohort_week`, and one per user and payment week, with `activity_week`.
RETENTION_WEEK_STATE = Table(
    "state.retention_weeks",
    columns(user_id=BIGINT, cohort_week=DATE, activity_week=DATE),
    keyed_by="user_id",
)
RUNNING_RETENTION = Table(
    "cdm.running_retention",
    columns(
        cohort_week=DATE,
        week_number=INT,
        cohort_size=BIGINT,
        retained_users=BIGINT,
        retention_rate=RATIO,
    ),
)


def _union_with_state(
    transaction: Transaction, state_table: Table, events: DataFrame
) -> DataFrame:
    """Union the events with their users' existing state rows, which are flagged by `is_noted`."""
    state = apply_bloom_filter(
        read_matching_partitions(transaction, state_table, events), events, ["user_id"]
    )
    return events.withColumn("is_noted", lit(False)).unionByName(
        state.withColumn("is_noted", lit(True))
    )


def _funnel_count_conditions(
    registered: Column, had_trial: Column, has_paid: Column
) -> dict[str, Column]:
    """Map each funnel count to the condition under which it includes a user with these flags."""
    stages = funnel.stage_conditions(registered, had_trial, has_paid)
    return {name: registered & condition for name, condition in stages.items()}


def update_funnel(
    transaction: Transaction,
    users: DataFrame,
    enrollments: DataFrame,
    sources: DataFrame,
) -> None:
    """Add new sign-ups and enrollments to the funnel. An enrollment is counted only after its user arrives."""
    events = _union_with_state(
        transaction, FUNNEL_STAGE_STATE, funnel.stage_events(users, enrollments)
    )
    per_user = events.groupBy("user_id").agg(
        F.max("source_id").alias("source_id"),
        *(F.max(flag).alias(flag) for flag in funnel.FLAGS),
        *(
            F.max(col(flag) & col("is_noted")).alias(f"{flag}_before")
            for flag in funnel.FLAGS
        ),
    )
    previous_flags = [col(f"{flag}_before") for flag in funnel.FLAGS]
    changed_users = transaction.hold(
        per_user.filter(array(*funnel.FLAGS) != array(*previous_flags))
    )

    # Stages are monotonic, so each count grows by the number of users who newly qualify for it.
    current = _funnel_count_conditions(*map(col, funnel.FLAGS))
    previous = _funnel_count_conditions(*previous_flags)
    increments = [
        (current[name] & ~previous[name]).cast("long").alias(name)
        for name in funnel.COUNTS
    ]
    counts = (
        transaction.read(FUNNEL_BY_SOURCE_ID)
        .unionByName(
            changed_users.filter("registered").select("source_id", *increments)
        )
        .groupBy("source_id")
        .agg(*sum_columns(*funnel.COUNTS))
    )
    transaction.append(FUNNEL_STAGE_STATE, changed_users)
    transaction.replace(FUNNEL_BY_SOURCE_ID, counts)
    transaction.replace(RUNNING_FUNNEL, funnel.counts_by_label(counts, sources))


def update_retention(
    transaction: Transaction,
    users: DataFrame,
    enrollments: DataFrame,
    start: date = retention.RETENTION_START,
    horizon: int = RETENTION_HORIZON,
) -> None:
    """Add new sign-ups and payments to retention. Use the same `start` and `horizon` every time."""
    signups = retention.get_signup_weeks(users, start)
    payments = retention.get_payment_weeks(enrollments, start)
    events = _union_with_state(
        transaction,
        RETENTION_WEEK_STATE,
        signups.unionByName(payments, allowMissingColumns=True),
    )
    existing_weeks = collect_set(when(col("is_noted"), col("activity_week")))
    is_existing_signup = col("is_noted") & all_not_null("cohort_week")
    per_user = events.groupBy("user_id").agg(
        F.max("cohort_week").alias("cohort_week"),
        (F.max(all_not_null("cohort_week")) & ~F.max(is_existing_signup)).alias(
            "is_new_user"
        ),
        collect_set("activity_week").alias("weeks"),
        array_except(collect_set("activity_week"), existing_weeks).alias("new_weeks"),
    )
    changed_users = transaction.hold(
        per_user.filter("is_new_user OR size(new_weeks) > 0")
    )

    # Payments recorded before their user arrived are counted when the sign-up arrives.
    weeks_to_count = when(col("is_new_user"), col("weeks")).otherwise(col("new_weeks"))
    cohort_members = changed_users.filter(all_not_null("cohort_week")).withColumn(
        "activity_weeks", weeks_to_count
    )
    increments = retention.count_active_by_week(
        cohort_members, horizon, size=count_if("is_new_user")
    )
    counts = (
        transaction.read(RUNNING_RETENTION)
        .unionByName(increments, allowMissingColumns=True)
        .groupBy(retention.CELL)
        .agg(*sum_columns("cohort_size", "retained_users"))
    )
    new_signups = changed_users.filter("is_new_user").select("user_id", "cohort_week")
    new_payments = changed_users.select(
        "user_id", explode("new_weeks").alias("activity_week")
    )
    transaction.append(
        RETENTION_WEEK_STATE,
        new_signups.unionByName(new_payments, allowMissingColumns=True),
    )
    transaction.replace(RUNNING_RETENTION, retention.with_retention_rate(counts))
