"""Sessionize each user's enrollments using a 30-minute inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    sequence,
    window,
)

from lectern.functions.crm import PAID, has_status, all_not_null
from lectern.functions.dates import day_of, days_between
from lectern.functions.numbers import sum_columns
from lectern.operators.joins import apply_bloom_filter
from lectern.operators.merge import read_matching_partitions, replace_keys
from lectern.sources.schemas import BIGINT, TIME, columns
from lectern.sources.warehouse import Table, Transaction
from lectern.streaming.dedupe import deduplicate_across_batches

SESSION_GAP_MINUTES = 30
LONGEST_SESSION_DAYS_KEY = "live.sessions.longest_days"

SESSIONS = Table(
    "live.sessions",
    columns(
        user_id=BIGINT,
        started_at=TIME,
        ended_at=TIME,
        enrollments=BIGINT,
        payments=BIGINT,
    ),
    dated_by="started_at",
)


def _aggregate_half_hour_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate by user and 30-minute tumbling window, since those events always share a session."""
    spans = events.groupBy(
        "user_id", window("enrolled_at", f"{SESSION_GAP_MINUTES} minutes")["start"]
    ).agg(
        F.min("enrolled_at").alias("started_at"),
        F.max("enrolled_at").alias("ended_at"),
        count("*").alias("enrollments"),
        count_if("is_paid").alias("payments"),
    )
    return spans.select(SESSIONS.schema.names)


def _merge_sessions(stored_sessions: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return new and updated sessions, with the start times of those they replace in `superseded`."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "stored_start")
    max_prev_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stored_sessions.withColumn("stored_start", col("started_at"))
        .unionByName(new_spans, allowMissingColumns=True)
        .withColumn(
            "opens",
            col("started_at") - max_prev_end > timedelta(minutes=SESSION_GAP_MINUTES),
        )
        .withColumn("session", count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns("enrollments", "payments"),
            collect_list("stored_start").alias("superseded"),
            count("*").alias("spans"),
        )
        .filter("spans > size(superseded)")
    )


def _explode_by_day(spans: DataFrame, margin: timedelta = timedelta(0)) -> DataFrame:
    """Explode each span into one row per `day` it covers, with both ends extended by `margin`."""
    first_day = day_of(col("started_at") - margin)
    last_day = day_of(col("ended_at") + margin)
    return spans.withColumn("day", explode(sequence(first_day, last_day)))


def _read_candidate_sessions(transaction: Transaction, events: DataFrame) -> DataFrame:
    """Read stored sessions that match an event on user and day, allowing for the session gap."""
    event_spans = events.withColumns(
        {"started_at": col("enrolled_at"), "ended_at": col("enrolled_at")}
    )
    user_days = _explode_by_day(
        event_spans, timedelta(minutes=SESSION_GAP_MINUTES)
    ).select("user_id", "day")
    # Sessions are partitioned by start month, so look back by the longest session duration.
    earliest_start = date_sub("day", transaction.marks.get(LONGEST_SESSION_DAYS_KEY, 0))
    affected_days = user_days.select("day").distinct()
    start_dates = affected_days.select(
        explode(sequence(earliest_start, "day")).alias("started_at")
    )
    stored_sessions = _explode_by_day(
        read_matching_partitions(transaction, SESSIONS, start_dates)
    )
    return (
        apply_bloom_filter(stored_sessions, user_days, user_days.columns)
        .drop("day")
        .distinct()
    )


def extend_sessions(transaction: Transaction, enrollments: DataFrame) -> None:
    """Merge new enrollments into user sessions. A late event can extend a session or merge two.

    The per-user sort size is bounded by the number of 30-minute windows in the affected days.
    """
    valid_enrollments = enrollments.filter(all_not_null("user_id", "enrolled_at"))
    events = valid_enrollments.select(
        "id", "user_id", "enrolled_at", has_status(PAID).alias("is_paid")
    )
    new_events = deduplicate_across_batches(transaction, "sessions", events)
    merged = _merge_sessions(
        _read_candidate_sessions(transaction, new_events),
        _aggregate_half_hour_spans(new_events),
    )
    observation = Observation()
    max_days = F.max(days_between("started_at", "ended_at")).alias("longest")
    changed = transaction.hold(merged.observe(observation, max_days))
    superseded_keys = changed.select(
        "user_id", explode("superseded").alias("started_at")
    )
    if transaction.parts(SESSIONS):
        # Few sessions are replaced per batch, so materializing their keys usually enables a broadcast join.
        superseded_keys = transaction.hold(superseded_keys)
    replace_keys(transaction, SESSIONS, superseded_keys, changed)
    prev_max_days = transaction.marks.get(LONGEST_SESSION_DAYS_KEY, 0)
    transaction.mark(
        LONGEST_SESSION_DAYS_KEY, max(observation.get["longest"] or 0, prev_max_days)
    )
