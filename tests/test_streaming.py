"""Streaming jobs match batch results regardless of arrival order, including after failures around a commit."""

import shutil
from dataclasses import replace
from datetime import timedelta
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lectern import catalog
from lectern.operators import joins
from lectern.session import materialize
from lectern.sources import schemas
from lectern.sources.warehouse import Warehouse
from lectern.streaming import feed, jobs, quick_enrollments, runner, sessions, trials
from tests.support.exports import at, day
from tests.support.rows import (
    assert_same_rows,
    create_df,
    count_rows_scanned,
    run_duckdb_query,
)

# Maps each streaming job over raw rows to the batch query that computes its expected result.
BATCH_REFERENCE_QUERIES = {
    "registration": "stream_registration_mart",
    "payments": "stream_payments_mart",
    "statuses": "stream_status_windows",
    "funnel": "stream_funnel",
    "retention": "stream_retention",
    "quick_enrollments": "stream_quick_enrollments",
    "sessions": "stream_enrollment_sessions",
    "lapsed_trials": "stream_lapsed_trials",
}

# Synthetic feed lines; the second and third are intentionally malformed.
FEED_LINES = [
    (1, '{"id":5,"user_id":1}'),
    (2, None),
    (3, '{"id":'),
    (4, '{"id":5,"user_id":4}'),
    (5, '{"id":6}'),
]


class CrashAfterCommit(Warehouse):
    """Simulates a crash after a batch is committed, before Spark checkpoints it as complete."""

    def _commit(self, *args):
        super()._commit(*args)
        raise InterruptedError("stopped after the commit")


def test_failed_batch_is_retried_and_deduplication_keeps_lowest_line_number(
    spark, warehouse
):
    job = jobs.feed_job()
    source_dfs = [create_df(spark, schemas.FEED_LINE, FEED_LINES)]

    def update_then_fail(transaction, batch_df):
        job.update(transaction, batch_df)
        raise InterruptedError("stopped before the commit")

    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        runner.replay(
            warehouse,
            replace(job, update=update_then_fail),
            source_dfs,
            [col("line_no") > 2],
        )
    assert warehouse.read(job.result).count() == 0
    result_df = runner.replay(warehouse, job, source_dfs, [col("line_no") <= 2])
    assert_same_rows(
        result_df.select("id", "user_id", "line_no"), [(5, 1, 1), (6, None, 5)]
    )
    assert_same_rows(
        warehouse.read(feed.FEED_QUARANTINE).drop("problem"), FEED_LINES[1:3]
    )


def test_continuous_job_processes_new_files_on_arrival(school, warehouse, tmp_path):
    job = jobs.registration_job()
    landing_dir = tmp_path / "inbox" / "users"
    landing_dir.mkdir(parents=True)
    query = runner.start(
        warehouse, job, str(landing_dir.parent), every="100 milliseconds"
    )
    try:
        for condition, expected_total in (("id > 3", 6), ("id <= 3", 9)):
            school.users.filter(condition).write.parquet(str(landing_dir), "append")
            query.processAllAvailable()
            assert (
                warehouse.read(job.result).agg(F.sum("users_count")).first()[0]
                == expected_total
            )
    finally:
        query.stop()


@pytest.mark.parametrize("fate", ["lost", "replaced", "set back"])
def test_job_fails_on_missing_or_mismatched_checkpoint(spark, school, tmp_path, fate):
    job = jobs.registration_job()
    original_root = tmp_path / "original"
    other_root = tmp_path / "other"
    runner.replay(Warehouse(spark, original_root), job, [school.users], [col("id") > 3])
    restored_root = shutil.copytree(
        original_root, tmp_path / "restored", ignore=shutil.ignore_patterns("_streams")
    )
    if fate == "replaced":
        runner.replay(
            Warehouse(spark, other_root), job, [school.users], [col("id") > 8]
        )
        shutil.copytree(other_root / "_streams", restored_root / "_streams")
    if fate == "set back":
        ignore_progress = shutil.ignore_patterns("offsets", "commits", "sources")
        shutil.copytree(
            original_root / "_streams",
            restored_root / "_streams",
            ignore=ignore_progress,
        )
    with pytest.raises(runner.CheckpointMismatchError):
        runner.replay(
            Warehouse(spark, restored_root), job, [school.users], [col("id") <= 3]
        )


def test_early_enrollment_is_buffered_only_until_its_user_arrives(school, warehouse):
    for user_filter, enrollment_filter, pending in (
        ("false", "true", 12),
        ("id <= 2", "false", 7),
        ("true", "true", 1),
    ):
        with warehouse.transaction() as transaction:
            quick_enrollments.pair_arrivals(
                transaction,
                school.users.filter(user_filter),
                school.enrollments.filter(enrollment_filter),
            )
        assert (
            warehouse.read(quick_enrollments.EARLY_ENROLLMENTS).distinct().count()
            == pending
        )


def test_large_batch_join_uses_single_key_filter(school, warehouse, monkeypatch):
    def process_batch(user_filter: str, enrollment_filter: str) -> None:
        with warehouse.transaction() as transaction:
            quick_enrollments.pair_arrivals(
                transaction,
                school.users.filter(user_filter),
                school.enrollments.filter(enrollment_filter),
            )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    process_batch("id <= 2", "true")
    monkeypatch.setattr(joins, "_sieve", key_filter_spy := Mock(wraps=joins._sieve))
    process_batch("true", "true")
    assert key_filter_spy.call_count == 1
    expected = run_duckdb_query(
        school.folder, catalog.load_duckdb_queries()["stream_quick_enrollments"]
    )
    assert_same_rows(warehouse.read(quick_enrollments.QUICK_ENROLLMENTS), expected)


def apply_update(warehouse: Warehouse, update, *events: tuple) -> None:
    rows = [
        (enrollment_id, 1, 1, at(event_time), status)
        for enrollment_id, event_time, status in events
    ]
    with warehouse.transaction() as transaction:
        update(transaction, create_df(warehouse.spark, schemas.ENROLLMENT, rows))


def test_late_event_merges_two_sessions_across_month_boundary(warehouse):
    first_ts = "2025-04-30 23:30:00"
    second_ts = "2025-05-01 00:30:00"
    after_gap_ts = "2025-05-01 01:00:00.000001"
    apply_update(
        warehouse,
        sessions.extend_sessions,
        (1, first_ts, "paid"),
        (2, second_ts, None),
        (3, after_gap_ts, "paid"),
    )
    assert warehouse.read(sessions.SESSIONS).count() == 3
    apply_update(
        warehouse,
        sessions.extend_sessions,
        (4, "2025-05-01 00:00:00", "paid"),
        (1, first_ts, "paid"),
    )
    expected = [
        (1, at(first_ts), at(second_ts), 3, 2),
        (1, at(after_gap_ts), at(after_gap_ts), 1, 1),
    ]
    assert_same_rows(warehouse.read(sessions.SESSIONS), expected)


def test_multi_day_session_is_extended_after_empty_and_invalid_batches(
    spark, warehouse
):
    start = at("2025-04-30 23:00:00")
    step = timedelta(minutes=30)
    events = [(i, str(start + i * step), "paid") for i in range(101)]
    apply_update(warehouse, sessions.extend_sessions)
    apply_update(warehouse, sessions.extend_sessions, *events[:-1])
    apply_update(warehouse, sessions.extend_sessions)
    invalid_df = create_df(
        spark,
        schemas.ENROLLMENT,
        [(200, None, 1, start, "paid"), (201, 1, 1, None, "paid")],
    )
    with warehouse.transaction() as transaction:
        sessions.extend_sessions(transaction, invalid_df)
    apply_update(warehouse, sessions.extend_sessions, events[0], events[-1], events[-1])
    assert_same_rows(
        warehouse.read(sessions.SESSIONS), [(1, start, start + 100 * step, 101, 101)]
    )


def make_users_and_enrollments(spark, start_id: int, end_id: int) -> list[DataFrame]:
    """Materialize synthetic users and enrollments to separate files; each user enrolls an hour after signup."""
    df = spark.range(start_id, end_id).selectExpr(
        *(
            "id",
            "id AS user_id",
            "1L AS source_id",
            "1L AS course_id",
            "'paid' AS payment_status",
        ),
        "TIMESTAMP_NTZ '2025-04-07 09:00:00' AS registered_at",
        "TIMESTAMP_NTZ '2025-04-07 10:00:00' AS enrolled_at",
    )
    return [
        materialize(df.select(schema.names))
        for schema in jobs.quick_enrollments_job().inputs.values()
    ]


def count_rows_scanned_by_update(
    warehouse: Warehouse, update, *input_dfs: DataFrame
) -> int:
    def commit_update() -> None:
        with warehouse.transaction() as transaction:
            update(transaction, *input_dfs)

    return count_rows_scanned(warehouse.spark, commit_update)


def test_sessionization_uses_four_scans(spark, warehouse):
    _, enrollments_df = make_users_and_enrollments(spark, 0, 1000)
    assert (
        count_rows_scanned_by_update(
            warehouse, sessions.extend_sessions, enrollments_df
        )
        == 4 * 1000
    )
    assert warehouse.read(sessions.SESSIONS).count() == 1000


def test_join_limits_batch_scans_and_scans_stored_users_once(spark, warehouse):
    update = quick_enrollments.pair_arrivals
    first_scan_rows = count_rows_scanned_by_update(
        warehouse, update, *make_users_and_enrollments(spark, 0, 5000)
    )
    second_scan_rows = count_rows_scanned_by_update(
        warehouse, update, *make_users_and_enrollments(spark, 5000, 5010)
    )
    # The first batch scans the users three times, the enrollments twice and the joined rows once.
    # The second scans the stored users and the stored joined rows once each.
    assert (first_scan_rows // 5000, second_scan_rows // 5000) == (6, 2)


def test_join_deduplicates_and_skips_rows_with_null_keys_or_timestamps(
    spark, warehouse
):
    signup_ts = at("2025-04-07 09:00:00")
    enroll_ts = at("2025-04-07 10:00:00")
    user_1 = (1, signup_ts, 7)
    user_2 = (2, signup_ts, None)
    null_ts_user = (3, None, 7)
    null_id_user = (None, signup_ts, 7)
    events = [
        (1, 1, 5, enroll_ts, "paid"),
        (2, 2, None, enroll_ts, None),
        (3, 3, 5, enroll_ts, "paid"),
    ]
    events += [
        (4, None, 5, enroll_ts, "paid"),
        (5, 1, 5, None, "paid"),
        (6, 4, 5, enroll_ts, "paid"),
    ]
    batches = [
        ([], []),
        ([user_1, user_1, null_id_user], events * 2),
        ([user_1, user_2, null_ts_user], events[:3]),
    ]
    for users, enrollments in batches:
        users = create_df(spark, quick_enrollments.KNOWN_USERS.schema, users)
        with warehouse.transaction() as transaction:
            quick_enrollments.pair_arrivals(
                transaction, users, create_df(spark, schemas.ENROLLMENT, enrollments)
            )
    expected = [(1, 1, 5, "paid", 7, 3600), (2, 2, None, None, None, 3600)]
    assert_same_rows(warehouse.read(quick_enrollments.QUICK_ENROLLMENTS), expected)
    assert_same_rows(warehouse.read(quick_enrollments.EARLY_ENROLLMENTS), events[5:])
    assert_same_rows(
        warehouse.read(quick_enrollments.KNOWN_USERS),
        [user_1, user_2, null_ts_user, null_id_user],
    )


def test_trial_lapses_over_time_and_late_events_update_or_retract_lapse(warehouse):
    def update_and_get_lapse_times(through: str, *events: tuple) -> list[str]:
        apply_update(
            warehouse,
            partial(trials.update_lapsed_trials, through=day(through)),
            *events,
        )
        return [
            str(row.lapsed_at) for row in warehouse.read(trials.LAPSED_TRIALS).collect()
        ]

    assert (
        update_and_get_lapse_times(
            "2025-05-14", (1, "2025-05-01 12:00:00", "free_trial")
        )
        == []
    )
    assert update_and_get_lapse_times("2025-05-15") == ["2025-05-15 12:00:00"]
    assert (
        update_and_get_lapse_times("2025-05-15", (2, "2025-05-15 12:00:00", "paid"))
        == []
    )
    assert update_and_get_lapse_times(
        "2025-05-16", (3, "2025-04-20 08:00:00", "free_trial")
    ) == ["2025-05-04 08:00:00"]
