"""Test that random draws follow the expected distributions and depend only on key and seed."""

import math
from collections import Counter
from datetime import time, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from lectern import catalog
from lectern.audiences import queries, sampling
from lectern.defaults import RUN_DAY
from lectern.functions import draws
from tests.support.rows import to_multiset, run_duckdb_query


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, folders):
    return folders[request.param]


def assert_counts_within_tolerance(observed: Counter, expected: dict) -> None:
    """Assert that every count is within five standard deviations (plus 3) of its expected value."""
    assert set(observed) <= {key for key, mean in expected.items() if mean > 0}
    for key, mean in expected.items():
        assert abs(observed[key] - mean) <= 5 * math.sqrt(mean) + 3, key


def test_group_sizes_match_weights_within_each_source(spark, data_dir):
    rows = queries.assign_weighted_groups(spark, data_dir).collect()
    users = run_duckdb_query(data_dir, "SELECT DISTINCT id, source_id FROM raw_users")
    assert to_multiset(row[:2] for row in rows) == to_multiset(users)
    shares = dict(zip(range(1, 6), np.array([3, 3, 1, 1, 1]) / 9))
    assert_counts_within_tolerance(
        Counter(row.group_no for row in rows),
        {g: len(rows) * s for g, s in shares.items()},
    )
    source_counts = Counter(row.source_id for row in rows)
    expected = {
        (source, group): n * share
        for source, n in source_counts.items()
        for group, share in shares.items()
    }
    assert_counts_within_tolerance(Counter(row[1:] for row in rows), expected)


def test_sample_favours_recent_signups(spark, data_dir):
    offsets_sql = "SELECT DISTINCT id, CAST(registered_at AS DATE) - DATE '2025-07-15' AS n FROM raw_users"
    users = run_duckdb_query(data_dir, f"{offsets_sql} WHERE n IS NOT NULL")
    sampled_rows = queries.sample_by_recency(spark, data_dir).collect()
    assert not to_multiset(sampled_rows) - to_multiset(users)

    def get_month_start(offset):
        return (RUN_DAY + timedelta(days=offset)).replace(day=1)

    expected = Counter()
    noise = np.linspace(-0.1, 0.1, 201)
    for _, offset in users:
        expected[get_month_start(offset)] += np.clip(
            0.5 + 0.3 * offset / 60 + noise, 0, 1
        ).mean()
    assert_counts_within_tolerance(
        Counter(get_month_start(offset) for _, offset in sampled_rows), expected
    )
    assert all(offset > -120 for _, offset in sampled_rows)


def test_timestamp_jitter_is_bounded_and_uniform(spark, data_dir):
    rows = queries.jitter_timestamps(spark, data_dir).collect()
    users = run_duckdb_query(
        data_dir, "SELECT DISTINCT id, registered_at FROM raw_users"
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(users)
    assert all(row[2:] == (None, None) for row in rows if row.registered_at is None)
    timestamped_rows = [row for row in rows if row.registered_at]
    for _, registered_at, daytime_at, _ in timestamped_rows:
        assert (daytime_at.date(), daytime_at.microsecond) == (registered_at.date(), 0)
        assert time(8) <= daytime_at.time() < time(21)
    shift_counts = Counter(
        (row.shifted_at - row.registered_at) / timedelta(minutes=1)
        for row in timestamped_rows
    )
    assert_counts_within_tolerance(
        shift_counts, dict.fromkeys(range(10, 301), len(timestamped_rows) / 291)
    )
    hour_counts = Counter(row.daytime_at.hour for row in timestamped_rows)
    assert_counts_within_tolerance(
        hour_counts, dict.fromkeys(range(8, 21), len(timestamped_rows) / 13)
    )


def test_every_eligible_course_is_equally_likely(spark, data_dir):
    eligible = {
        row[0]: row[2]
        for row in run_duckdb_query(
            data_dir, catalog.load_duckdb_queries()["eligible_courses"]
        )
    }
    picks = queries.pick_eligible_course(spark, data_dir).collect()
    assert to_multiset(pick[:2] for pick in picks) == to_multiset(
        (seq, len(candidates)) for seq, candidates in eligible.items()
    )
    assert all(pick.course_id in eligible[pick.seq] for pick in picks)
    expected = Counter()
    for candidates in eligible.values():
        expected.update(dict.fromkeys(candidates, 1 / len(candidates)))
    assert_counts_within_tolerance(Counter(pick.course_id for pick in picks), expected)


@pytest.mark.parametrize(
    "draw",
    [
        sampling.weighted_groups,
        sampling.masked_times,
        partial(sampling.recency_sample, today=RUN_DAY),
    ],
    ids=["groups", "masks", "sample"],
)
def test_draws_depend_on_seed_but_not_on_other_rows(awkward, draw):
    full_df = draw(awkward.users)
    shuffled_subset_df = draw(
        awkward.users.filter("id > 100").repartition(5).distinct()
    )
    assert to_multiset(shuffled_subset_df) == to_multiset(
        full_df.filter("user_id > 100")
    )
    assert to_multiset(draw(awkward.users, seed=2)) != to_multiset(full_df)


def test_draws_with_different_salts_are_independent(spark):
    bucket_cols = [
        draws.uniform_to_int(draws.uniform("id", salt), 0, 9)
        for salt in ("daytime", "shift")
    ]
    counts = {
        row[:2]: row[2]
        for row in spark.range(100_000).groupBy(bucket_cols).count().collect()
    }
    assert_counts_within_tolerance(
        Counter(counts), {(a, b): 1000 for a in range(10) for b in range(10)}
    )


def test_weighted_choice_skips_zero_weights_and_rejects_negative_weights(spark):
    choice = draws.weighted_choice(
        draws.uniform("id", "status"), {"a": 0, "b": 1, "c": 2, "d": 0}
    )
    assert set(to_multiset(spark.range(1000).select(choice))) == {("b",), ("c",)}
    with pytest.raises(ValueError):
        draws.weighted_choice(lit(0.5), {"a": -1, "b": 2})


def test_daily_quotas_sum_to_330_per_cycle(spark):
    dates_df = spark.range(-75, -15).select(
        date_add(lit(RUN_DAY), col("id").cast("int")).alias("date")
    )
    assert (
        dates_df.agg(F.sum(sampling.daily_quota(col("date"), RUN_DAY))).first()[0]
        == 330
    )
