"""Test ML models against baselines on holdout data, and exact models against brute-force references."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, date_add, expr

from lectern.models import forecast, journeys, payers, queries, segments, signups
from lectern.models.chance import predict_probability
from lectern.models.queries import ACTIVITY_CUTOFF, FORECAST_START, SIGNUP_CUTOFF
from lectern.reports.queries import course_rank
from lectern.sources import schemas
from tests.support.exports import day
from tests.support.rows import (
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    create_df,
    run_duckdb_query,
)

# Minimum holdout size needed to measure a model's accuracy.
MIN_SAMPLE_SIZE = 1_000


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, folders):
    return folders[request.param]


def join_ground_truth(
    result_df, data_dir: str, truth_sql: str, join_keys: list[str]
) -> pd.DataFrame:
    """Join the result one-to-one to the output of `truth_sql`, asserting neither side has unmatched rows."""
    with connect_duckdb(data_dir) as conn:
        expected_pdf = conn.sql(truth_sql).df()
    actual_pdf = result_df.toArrow().to_pandas(date_as_object=False)
    joined_pdf = actual_pdf.merge(expected_pdf, on=join_keys, validate="one_to_one")
    assert len(joined_pdf) == len(actual_pdf) == len(expected_pdf)
    return joined_pdf


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_conversion_propensity_beats_channel_rate_baseline(spark, data_dir):
    truth_sql = """
        WITH users AS (
            SELECT DISTINCT id AS user_id, source_id, registered_at,
                   registered_at < DATE '2025-04-01' AS past,
                   EXISTS (FROM raw_enrollments e WHERE e.user_id = u.id AND payment_status = 'paid'
                           AND enrolled_at >= registered_at
                           AND enrolled_at < registered_at + INTERVAL 30 DAY) AS converts
            FROM raw_users u)
        SELECT *, avg(converts::INT) FILTER (past) OVER () AS past_rate,
               avg(converts::INT) FILTER (past) OVER (PARTITION BY source_id) AS channel_rate
        FROM users QUALIFY NOT past"""
    scored_pdf = join_ground_truth(
        queries.conversion_propensity(spark, data_dir), data_dir, truth_sql, ["user_id"]
    )
    assert scored_pdf.probability.between(0, 1).all()
    holdout_pdf = scored_pdf[scored_pdf.registered_at < "2025-06-01"]
    if len(holdout_pdf) >= MIN_SAMPLE_SIZE:
        baseline_auc = roc_auc(
            holdout_pdf.channel_rate.fillna(holdout_pdf.past_rate), holdout_pdf.converts
        )
        assert roc_auc(holdout_pdf.probability, holdout_pdf.converts) > baseline_auc
        assert holdout_pdf.probability.mean() == pytest.approx(
            holdout_pdf.converts.mean(), abs=0.05
        )


def test_predict_probability_distinguishes_large_channels_at_high_cardinality(spark):
    # Small channels span more (source, city) combinations than large ones, since their users live in more cities.
    train_df = spark.range(60_000).selectExpr(
        "if(id < 54000, id % 2, 2 + id % 1500) AS source",
        "if(id < 54000, 0, id DIV 1500) AS city",
        "id DIV 2 % 10 AS draw",
    )
    label = expr("draw < CASE source WHEN 0 THEN 9 WHEN 1 THEN 1 ELSE 5 END")
    scored_df = predict_probability(
        train_df,
        label,
        train_df.where("source < 2"),
        {name: col(name) for name in ("source", "city")},
        {},
    )
    probabilities = dict(scored_df.select("source", "chance").distinct().collect())
    assert probabilities == pytest.approx({0: 0.9, 1: 0.1}, abs=0.01)


def test_churn_risk_auc_is_comparable_to_recency_baseline(spark, data_dir):
    truth_sql = """
        SELECT user_id, count(*) FILTER (date_trunc('month', enrolled_at) = DATE '2025-06-01') = 0 AS lapses,
               DATE '2025-06-01' - max(enrolled_at::DATE) FILTER (enrolled_at < DATE '2025-06-01') AS idle
        FROM raw_enrollments WHERE payment_status = 'paid' AND user_id IS NOT NULL
        GROUP BY user_id HAVING idle IS NOT NULL"""
    scored_pdf = join_ground_truth(
        queries.payer_churn_risk(spark, data_dir), data_dir, truth_sql, ["user_id"]
    )
    assert (scored_pdf.recency_days == scored_pdf.idle).all()
    assert scored_pdf.risk.between(0, 1).all()
    if len(scored_pdf) >= MIN_SAMPLE_SIZE:
        assert (
            roc_auc(scored_pdf.risk, scored_pdf.lapses)
            >= roc_auc(scored_pdf.idle, scored_pdf.lapses) - 0.02
        )
        assert scored_pdf.risk.mean() == pytest.approx(
            scored_pdf.lapses.mean(), abs=0.05
        )


def test_user_value_prediction_beats_first_week_spend_baseline(spark, data_dir):
    truth_sql = """
        SELECT u.id AS user_id, registered_at,
               coalesce(sum(price) FILTER (enrolled_at::DATE - registered_at::DATE BETWEEN 0 AND 6), 0) early,
               coalesce(sum(price) FILTER (enrolled_at::DATE - registered_at::DATE BETWEEN 7 AND 41), 0) later
        FROM (SELECT DISTINCT * FROM raw_users) u
        LEFT JOIN (SELECT DISTINCT * FROM raw_enrollments) e ON e.user_id = u.id AND payment_status = 'paid'
        LEFT JOIN dim_courses c ON c.id = course_id
        WHERE registered_at >= DATE '2025-04-01' GROUP BY ALL"""
    scored_pdf = join_ground_truth(
        queries.user_value_prediction(spark, data_dir), data_dir, truth_sql, ["user_id"]
    )
    assert list(scored_pdf.first_week_spend.astype(float)) == pytest.approx(
        list(scored_pdf.early), abs=0.001
    )
    assert (
        np.isfinite(scored_pdf.predicted_spend) & (scored_pdf.predicted_spend >= 0)
    ).all()
    holdout_pdf = scored_pdf[scored_pdf.registered_at < "2025-05-30"].sort_values(
        "user_id"
    )
    if len(holdout_pdf) >= MIN_SAMPLE_SIZE:
        model_top, baseline_top = (
            holdout_pdf.nlargest(len(holdout_pdf) // 5, c)
            for c in ("predicted_spend", "early")
        )
        assert model_top.later.sum() > baseline_top.later.sum()
        assert holdout_pdf.predicted_spend.sum() == pytest.approx(
            holdout_pdf.later.sum(), rel=0.4
        )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, data_dir):
    catalog = [
        course
        for (course,) in run_duckdb_query(
            data_dir, "SELECT id FROM dim_courses ORDER BY id"
        )
    ]
    history = defaultdict(set)
    holdout = defaultdict(set)
    for _, user, course, enrolled_at, *_ in run_duckdb_query(
        data_dir, "FROM raw_enrollments"
    ):
        if course in catalog and None not in (user, enrolled_at):
            (history if enrolled_at.date() < ACTIVITY_CUTOFF else holdout)[user].add(
                course
            )
    recommendations = defaultdict(dict)
    for user, rank, course in queries.course_recommendations(spark, data_dir).collect():
        assert recommendations[user].setdefault(rank, course) == course

    assert set(recommendations) <= set(history)
    user_counts = Counter(
        course for enrolled in history.values() for course in enrolled
    )
    popular_courses = sorted(catalog, key=lambda course: -user_counts[course])
    model_hits = baseline_hits = 0
    for user, enrolled in history.items():
        candidates = [course for course in popular_courses if course not in enrolled]
        recommended = set(recommendations[user].values())
        assert sorted(recommendations[user]) == list(range(1, len(recommended) + 1))
        assert recommended <= set(candidates) and len(recommended) == len(
            candidates[:5]
        )
        model_hits += bool(holdout[user] & recommended)
        baseline_hits += bool(holdout[user] & set(candidates[:5]))
    if len(history) >= MIN_SAMPLE_SIZE:
        assert model_hits > baseline_hits


def test_segments_converge_and_beat_payment_count_baseline(spark, data_dir):
    counts_sql = ", ".join(
        f"count(DISTINCT id) FILTER (payment_status = '{s}')" for s in segments.STATUSES
    )
    truth_sql = f"SELECT user_id, {counts_sql} FROM raw_enrollments WHERE user_id IS NOT NULL GROUP BY user_id"
    rows = queries.learner_segments(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in rows], run_duckdb_query(data_dir, truth_sql))
    if not rows:
        return
    points = np.log1p([row[1:4] for row in rows])
    labels = np.array([row.segment for row in rows])

    def compute_inertia(clusters):
        return sum(
            ((points[clusters == c] - points[clusters == c].mean(0)) ** 2).sum()
            for c in set(clusters)
        )

    assert set(labels) == {1, 2, 3, 4, 5}
    centroids = np.array([points[labels == segment].mean(0) for segment in range(1, 6)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1) + 1 == labels
    ).mean() >= 0.95
    assert compute_inertia(labels) <= compute_inertia(
        np.minimum([row.paid for row in rows], 4)
    )


@pytest.mark.parametrize("users", [3, 5, 9])
def test_all_possible_segments_are_used_without_paid_enrollments(spark, users):
    rows = [
        (100 * user + n, user, 1, None, "unpaid")
        for user in range(1, users + 1)
        for n in range(user)
    ]
    result_df = segments.segment_learners(create_df(spark, schemas.ENROLLMENT, rows))
    assert {row.segment for row in result_df.collect()} == set(
        range(1, min(users, 5) + 1)
    )


def test_forecast_error_is_comparable_to_trailing_mean_baseline(spark, data_dir):
    truth_sql = """
        SELECT c.id AS course_id, date, coalesce(sum(price) FILTER (enrolled_at::DATE = date), 0) AS actual,
               count(*) FILTER (enrolled_at::DATE = date) AS payments,
               coalesce(sum(price) FILTER (enrolled_at < DATE '2025-06-11'), 0) AS earlier,
               coalesce(sum(price) FILTER (DATE '2025-06-11' - enrolled_at::DATE BETWEEN 1 AND 28), 0) / 28
                   AS usual
        FROM (FROM dim_courses, range(DATE '2025-06-11', DATE '2025-07-09', INTERVAL 1 DAY) days (date)) c
        LEFT JOIN raw_enrollments e ON e.course_id = c.id AND payment_status = 'paid'
        GROUP BY ALL"""
    pdf = join_ground_truth(
        queries.revenue_forecast(spark, data_dir),
        data_dir,
        truth_sql,
        ["course_id", "date"],
    )
    assert list(pdf.actual_revenue.astype(float)) == pytest.approx(
        list(pdf.actual), abs=0.001
    )
    assert np.isfinite(pdf.forecast_revenue).all()
    assert (pdf.forecast_revenue[pdf.earlier == 0] == 0).all()
    if pdf.payments.sum() >= MIN_SAMPLE_SIZE:
        assert math.dist(pdf.forecast_revenue, pdf.actual) <= 1.1 * math.dist(
            pdf.usual, pdf.actual
        )


def test_forecast_is_positive_for_course_with_only_old_sales(school):
    sales = [(1, days_ago) for days_ago in range(1, 90)] + [(2, 400)]
    start = datetime.combine(FORECAST_START, datetime.min.time())
    rows = [
        (days_ago, 1, course, start - timedelta(days=days_ago), "paid")
        for course, days_ago in sales
    ]
    result_df = forecast.forecast_revenue(
        create_df(school.spark, schemas.ENROLLMENT, rows),
        school.courses,
        FORECAST_START,
    )
    daily_avg = dict(
        result_df.groupBy("course_id").agg(avg("forecast_revenue")).collect()
    )
    assert (
        daily_avg[1] == pytest.approx(100, rel=0.01)
        and daily_avg[1] > daily_avg[2] > daily_avg[3] == 0
    )


def test_models_have_no_data_leakage(awkward):
    users = awkward.users
    enrollments = awkward.enrollments
    courses = awkward.courses
    scored_users = users.where(col("registered_at") >= SIGNUP_CUTOFF).select(
        col("id").alias("scored_id"),
        date_add(col("registered_at").cast("date"), 7).alias("day_7"),
    )
    is_scored = col("user_id") == col("scored_id")
    unscored_df = enrollments.join(scored_users, is_scored, "left_anti")
    censored_df = enrollments.join(
        scored_users, is_scored & (col("enrolled_at") >= col("day_7")), "left_anti"
    )
    before_cutoff_df = enrollments.where(col("enrolled_at") < ACTIVITY_CUTOFF)
    before_forecast_df = enrollments.where(col("enrolled_at") < FORECAST_START)
    # Exclude the course priced at ten billion so floating-point error stays below the nine decimal places compared.
    regular_courses = courses.where("price < 1000")

    def run_forecast(df):
        return forecast.forecast_revenue(df, courses, FORECAST_START).drop(
            "actual_revenue"
        )

    models = [
        (lambda df: payers.predict_conversion(users, df, SIGNUP_CUTOFF), unscored_df),
        (
            lambda df: payers.predict_user_value(
                users, df, regular_courses, SIGNUP_CUTOFF
            ),
            censored_df,
        ),
        (lambda df: payers.predict_churn(df, ACTIVITY_CUTOFF), before_cutoff_df),
        (
            lambda df: journeys.recommend_next_courses(df, courses, ACTIVITY_CUTOFF),
            before_cutoff_df,
        ),
        (run_forecast, before_forecast_df),
    ]
    for model, allowed_df in models:
        assert_same_rows(model(enrollments), model(allowed_df))


def get_enrollment_sequences(data_dir: str, condition: str) -> list[list[tuple]]:
    """Return each user's deduplicated, complete enrollments as (course, status) tuples in time order."""
    query = f"""
        SELECT list((course_id, payment_status) ORDER BY enrolled_at, id)
        FROM (SELECT DISTINCT * FROM raw_enrollments)
        WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND enrolled_at IS NOT NULL AND {condition}
        GROUP BY user_id"""
    return [sequence for (sequence,) in run_duckdb_query(data_dir, query)]


def test_course_rank_matches_power_iteration(spark, data_dir):
    courses = [
        course for (course,) in run_duckdb_query(data_dir, "SELECT id FROM dim_courses")
    ]
    transitions = np.zeros((len(courses), len(courses)), dtype=int)
    for sequence in get_enrollment_sequences(
        data_dir, "course_id IN (SELECT id FROM dim_courses)"
    ):
        for (src, _), (dst, _) in pairwise(sequence):
            transitions[courses.index(src), courses.index(dst)] += src != dst
    weights = np.where(transitions.any(axis=1, keepdims=True), transitions, 1)
    scores = np.full(len(courses), 1 / len(courses))
    for _ in range(300):
        scores = 0.15 / len(courses) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    assert_same_rows(
        course_rank(spark, data_dir),
        zip(courses, transitions.sum(axis=0).tolist(), scores.tolist()),
    )


def test_payment_probabilities_satisfy_markov_absorption_equations(spark, data_dir):
    transitions = defaultdict(list)
    for sequence in get_enrollment_sequences(
        data_dir, "payment_status IN ('paid', 'free_trial', 'unpaid')"
    ):
        for state, successor in pairwise([*sequence, (None, "left")]):
            if state[1] == "paid":
                break
            transitions[state].append(successor)
    rows = queries.eventual_payment_chance(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*state, len(successors)) for state, successors in transitions.items()
    )
    probabilities = {row[:2]: row.pay_chance for row in rows}
    for state, successors in transitions.items():
        expected = np.mean(
            [
                probabilities.get(successor, successor[1] == "paid")
                for successor in successors
            ]
        )
        assert probabilities[state] == pytest.approx(expected, abs=1e-9)


def test_trend_fit_matches_least_squares(spark, data_dir):
    calendar_sql = (
        "SELECT calendar_date - DATE '2025-07-10' AS i FROM dim_calendar WHERE i <= 0"
    )
    days = np.array(run_duckdb_query(data_dir, calendar_sql)).ravel()
    offsets_sql = (
        "SELECT source_id, registered_at::DATE - DATE '2025-07-10' FROM raw_users"
    )
    daily_signups = Counter(run_duckdb_query(data_dir, offsets_sql))
    angle = 4 * np.pi * days / 59
    design_matrix = np.column_stack(
        [np.ones(len(days)), days, np.sin(angle), np.cos(angle)]
    )
    expected = []
    for source in {source for source, _ in daily_signups}:
        counts = np.array([daily_signups[source, offset] for offset in days])
        coefficients = np.linalg.lstsq(design_matrix, counts)[0]
        rmse = math.sqrt(np.mean((design_matrix @ coefficients - counts) ** 2))
        if counts.any():
            expected.append(
                (
                    source,
                    counts.sum(),
                    *coefficients[:2].tolist(),
                    math.hypot(*coefficients[2:]),
                    rmse,
                )
            )
    assert_same_rows(queries.registration_trend_fit(spark, data_dir), expected)


@pytest.mark.parametrize(
    "offsets", [(0, 1, 2), (0, 59, 118, 177, 236)], ids=["too few", "all in one phase"]
)
def test_trend_fit_is_null_when_design_matrix_is_rank_deficient(spark, offsets):
    end = day("2025-07-10")
    calendar = create_df(
        spark,
        schemas.CALENDAR_DAY,
        [(end - timedelta(days=offset),) for offset in offsets],
    )
    users = create_df(spark, schemas.USER, [(1, datetime(2025, 7, 10), 30, 1, 4)])
    assert_same_rows(
        signups.fit_signup_trends(users, calendar, end),
        [(4, 1, None, None, None, None)],
    )


def test_exactly_three_standard_deviations_is_not_an_anomaly(spark):
    # Alternating 4 and 6 sign-ups give a mean of 5 and a standard deviation of 1.
    baseline = [4, 6] * 14
    last_day_counts = {1: 8, 2: 9, 3: 2, 4: 1}
    rows = [
        (0, datetime(2025, 6, 1) + timedelta(days=offset), None, None, source)
        for source, last_count in last_day_counts.items()
        for offset, count in enumerate([*baseline, last_count])
        for _ in range(count)
    ]
    calendar = create_df(spark, schemas.CALENDAR_DAY, [(day("2025-06-29"),)])
    result_df = signups.detect_signup_anomalies(
        create_df(spark, schemas.USER, rows), calendar
    ).select("source_id", "verdict")
    assert_same_rows(
        result_df, [(1, "normal"), (2, "spike"), (3, "normal"), (4, "drop")]
    )
