"""Verify that sketch-based estimates match exact results within their error bounds."""

import math

import pytest
from pyspark.sql.functions import lit

from lectern.reports import estimates, queries
from tests.support.rows import run_duckdb_query


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, folders):
    return folders[request.param]


def is_close(estimate: int, true: int) -> bool:
    return (estimate == 0) == (true == 0) and abs(estimate - true) <= max(
        2, 0.05 * true
    )


def test_course_funnel(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        """SELECT course_id, count(*), count(*) FILTER (t), count(*) FILTER (p), count(*) FILTER (t AND p)
           FROM (SELECT course_id, bool_or(payment_status = 'free_trial') t,
                        bool_or(payment_status = 'paid') p
                 FROM raw_enrollments WHERE user_id IS NOT NULL GROUP BY course_id, user_id)
           GROUP BY course_id""",
    )
    estimated = {
        row[0]: row[1:]
        for row in queries.approx_course_funnel(spark, data_dir).collect()
    }
    assert set(estimated) == {row[0] for row in exact}
    for course_id, *counts in exact:
        assert all(map(is_close, estimated[course_id][:3], counts))
        assert abs(estimated[course_id][3] - counts[3]) <= max(3, 0.05 * counts[0])


def test_course_funnel_beyond_sketch_capacity(spark):
    num_users = 900_000
    trials_df = spark.range(0, 600_000).withColumn("payment_status", lit("free_trial"))
    payments_df = spark.range(400_000, num_users).withColumn(
        "payment_status", lit("paid")
    )
    enrollments_df = (
        trials_df.union(payments_df)
        .withColumnRenamed("id", "user_id")
        .withColumn("course_id", lit(1))
    )
    row = estimates.course_funnel(enrollments_df).first()
    assert all(map(is_close, row[1:4], (num_users, 600_000, 500_000)))
    assert abs(row.trial_and_paid_users - 200_000) <= 0.05 * num_users


def test_payers_rollup(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        """SELECT grain, CASE WHEN grain <> 'all' THEN CAST(date_trunc(grain, enrolled_at) AS DATE) END,
                  count(*), count(DISTINCT user_id)
           FROM raw_enrollments, unnest(['day', 'week', 'month', 'all']) AS grains (grain)
           WHERE payment_status = 'paid' AND user_id IS NOT NULL AND enrolled_at IS NOT NULL
           GROUP BY ALL""",
    )
    estimated = {
        row[:2]: row for row in queries.approx_payers_rollup(spark, data_dir).collect()
    }
    assert set(estimated) == {row[:2] for row in exact}
    for grain, period_start, payments, payers in exact:
        assert estimated[grain, period_start].payments == payments
        assert is_close(estimated[grain, period_start].payers, payers)


def test_payment_delay(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        """SELECT course_id, list_sort(list((epoch_us(enrolled_at) - epoch_us(registered_at)) // 1000000))
           FROM (SELECT DISTINCT * FROM raw_enrollments)
           JOIN (SELECT DISTINCT * FROM raw_users) u ON u.id = user_id
           WHERE payment_status = 'paid' AND enrolled_at >= registered_at
           GROUP BY course_id""",
    )
    estimated = {
        row[0]: row for row in queries.approx_payment_delay(spark, data_dir).collect()
    }
    assert set(estimated) == {course_id for course_id, _ in exact}
    for course_id, delays in exact:
        _, n, *percentiles = estimated[course_id]
        assert n == len(delays)
        assert percentiles == sorted(percentiles)
        for value, q in zip(percentiles, (0.5, 0.9, 0.99)):
            min_rank = max(1, math.floor((q - 0.01) * n))
            max_rank = min(n, math.ceil((q + 0.01) * n) + 1)
            assert delays[min_rank - 1] <= value <= delays[max_rank - 1]
