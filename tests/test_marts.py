"""Mart tests on a small school dataset with hand-computed expected results."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from lectern.functions.dates import window_start
from lectern.functions.numbers import float_or_null, float_or_zero, safe_ratio
from lectern.marts import queries
from lectern.marts.payments import build_payments
from lectern.marts.retention import build_retention
from tests.support.exports import day
from tests.support.rows import assert_same_rows, create_df
from tests.support.school_marts import EXPECTED_PAYMENTS


def parse_decimals(text: str) -> list[Decimal | None]:
    return [None if token == "-" else Decimal(token) for token in text.split()]


def steps(
    source: str | None, counts: list[int], from_previous: str, from_registration: str
) -> list[tuple]:
    step_names = ["registration", "free_trial", "free_trial_to_paid", "paid"]
    rows = zip(
        range(1, 5),
        step_names,
        counts,
        parse_decimals(from_previous),
        parse_decimals(from_registration),
    )
    return [(source, *row) for row in rows]


def test_payments(school):
    assert_same_rows(
        build_payments(school.enrollments, school.courses, school.calendar),
        EXPECTED_PAYMENTS,
    )


@pytest.mark.parametrize(
    ("payer", "second", "third"),
    [
        ("user_id", ".333 0 .333 0 0 -", "0 0 0 0 - -"),
        ("id", ".667 0 0 0 0 -", "0 1 0 0 - -"),
    ],
)
def test_retention(school, payer, second, third):
    expected_by_cohort = {
        "2025-03-31": ".25 .5 0 0 0 0",
        "2025-04-07": second,
        "2025-04-14": third,
        "2025-04-21": "0 0 0 - - -",
        "2025-04-28": "0 0 - - - -",
        "2025-05-05": "0 - - - - -",
    }
    retention_df = build_retention(
        school.users, school.enrollments, school.calendar, payer=payer
    )
    assert_same_rows(
        retention_df,
        [
            (day(week), *parse_decimals(rates))
            for week, rates in expected_by_cohort.items()
        ],
    )


def test_retention_with_midweek_start_includes_full_cohort(school):
    retention_df = build_retention(
        school.users, school.enrollments, school.calendar, day("2025-04-03"), horizon=1
    )
    assert tuple(retention_df.orderBy("cohort_week").first()) == (
        day("2025-03-31"),
        *parse_decimals(".25 .5"),
    )


def test_safe_ratio_rounds_half_up_exactly(spark):
    df = create_df(
        spark, "n long, d long", [(1, 16), (201, 400), (1, 0), (2**62, 2**63 - 1)]
    )
    assert [
        row[0] for row in df.select(safe_ratio("n", "d")).collect()
    ] == parse_decimals(".063 .503 - .5")


def test_float_conversions_never_return_nan(spark):
    df = create_df(spark, "x double", [(float("nan"),), (None,), (0.0625,)])
    result_df = df.select(float_or_null("x"), float_or_zero(col("x")))
    assert_same_rows(result_df, [(None, 0.0), (None, 0.0), (0.0625, 0.062)])


@pytest.mark.parametrize(
    ("as_of", "start"),
    [
        ("2025-04-30", "2025-02-01"),
        ("2025-01-31", "2024-11-01"),
        ("2025-02-01", "2024-12-01"),
    ],
)
def test_window_starts_two_months_back(as_of, start):
    assert window_start(day(as_of)) == day(start)
