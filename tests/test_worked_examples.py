"""Check reports on the small school dataset against hand-calculated results."""

from decimal import Decimal

from lectern import catalog
from lectern.functions.dates import date_range
from lectern.reports.courses import frequent_bundles
from lectern.reports.revenue import revenue_at_historical_prices
from lectern.sources import schemas
from tests.support import exports
from tests.support.exports import at, day
from tests.support.rows import assert_same_rows, create_df

MARCH = day("2025-03-01")
APRIL = day("2025-04-01")
MAY = day("2025-05-01")


def run_query(name: str, school, **options):
    return catalog.queries()[name](school.spark, school.folder, **options)


def run_query_with_enrollments(name: str, spark, folder, *extra_enrollments: tuple):
    """Run a query on the small school dataset with additional enrollments."""
    tables = exports.make_small_school_tables()
    tables["raw_enrollments"] += extra_enrollments
    return catalog.queries()[name](spark, exports.write(folder, tables))


def test_conversion_survival(school):
    # Of the four users from ads, two pay after a day, one after 8 days and one after the end date.
    expected = [
        ("ads", 1, 4, 2, 0.5),
        ("ads", 8, 2, 1, 0.25),
        ("organic", 1, 2, 1, 0.5),
        (None, 13, 2, 1, 0.5),
    ]
    assert_same_rows(
        run_query("conversion_survival", school, end=day("2025-05-11")), expected
    )


def test_funnel_segment_cube(school):
    cube_df = run_query("funnel_segment_cube", school).drop("age_group")
    by_source_df = cube_df.filter("NOT by_city AND NOT by_age").drop(
        "by_city", "by_age", "city_id"
    )
    expected = [
        (False, None, 9, 3, 2, 6),
        (True, "ads", 4, 2, 2, 4),
        (True, "organic", 2, 0, 0, 1),
        (True, "email", 1, 0, 0, 0),
        (True, None, 2, 1, 0, 1),
    ]
    assert_same_rows(by_source_df, expected)
    assert cube_df.filter("by_source AND by_city AND by_age").count() == 8


def test_cohort_revenue_curve(school):
    # Week 1 has user 1's two payments and user 4's. User 3 pays in week 6, which is not reported.
    first_cohort_df = (
        run_query("cohort_revenue_curve", school)
        .filter("cohort_week = '2025-03-31'")
        .drop("cohort_week")
    )
    later_weeks = [
        (week, 4, 601 * (week == 1), 701, Decimal("175.25")) for week in range(1, 6)
    ]
    assert_same_rows(first_cohort_df, [(0, 4, 100, 100, 25), *later_weeks])


def test_revenue_reconciliation(spark, tmp_path):
    duplicate_row = (2, 1, 1, at("2025-04-08 09:00:00"), "paid", day("2025-04-08"))
    invalid_rows = (20, 1, 2, at("2025-04-09 09:00:00"), " Paid", APRIL), (
        21,
        1,
        1,
        None,
        "paid",
        APRIL,
    )
    expected = [
        (APRIL, "counted", 7, 1001, 2, 200),
        (APRIL, "status_variant", 1, Decimal("250.50"), 0, 0),
        (APRIL, "unknown_course", 1, 0, 0, 0),
        (APRIL, "no_price", 1, 0, 0, 0),
        (MAY, "outside_calendar", 1, 0, 0, 0),
        (None, "no_time", 1, 100, 0, 0),
    ]
    assert_same_rows(
        run_query_with_enrollments(
            "revenue_reconciliation",
            spark,
            tmp_path,
            duplicate_row,
            duplicate_row,
            *invalid_rows,
        ),
        expected,
    )


def test_frequent_course_bundles(school):
    baskets = {1: [1, 2, 3, 3], 2: [3, 2, 1], 3: [1, 2, 9], 4: [2, 9], None: [1, 3]}
    rows = [
        (0, user_id, course_id, None, None)
        for user_id, course_ids in baskets.items()
        for course_id in course_ids
    ]
    bundles_df = frequent_bundles(
        create_df(school.spark, schemas.ENROLLMENT, rows), school.courses, min_users=2
    )
    assert_same_rows(
        bundles_df, [("1,2", 2, 3), ("1,3", 2, 2), ("2,3", 2, 2), ("1,2,3", 3, 2)]
    )


def test_reload_window_coverage(spark, tmp_path):
    late_enrollments = [
        (20 + month, 1, 1, at("2025-03-31 23:00:00"), "paid", day(f"2025-0{month}-01"))
        for month in (4, 4 + 2)
    ]
    coverage_df = run_query_with_enrollments(
        "reload_window_coverage", spark, tmp_path, *late_enrollments
    )
    expected = [("raw_enrollments", 0, 2, 14, Decimal("0.143"))]
    expected += [
        ("raw_enrollments", months, 1, 14, Decimal("0.071")) for months in (1, 2)
    ]
    assert_same_rows(coverage_df.filter("missed_rows > 0"), expected)
    assert coverage_df.count() == 14


def test_revenue_at_historical_prices(school):
    price_rows = [
        (1, 1, MARCH, 90),
        (3, 1, day("2025-04-08"), 80),
        (2, 1, day("2025-04-08"), 70),
        (4, 2, day("2025-04-08"), 0),
    ]
    prices_df = create_df(school.spark, schemas.COURSE_PRICE, price_rows)
    calendar_df = create_df(
        school.spark,
        schemas.CALENDAR_DAY,
        zip([APRIL, *date_range(day("2025-04-07"), day("2025-04-09"))]),
    )
    expected = [
        (APRIL, 1, 1, 0, 90, 100),
        (day("2025-04-07"), 2, 1, 1, 0, Decimal("250.50")),
        (day("2025-04-08"), 1, 2, 0, 160, 200),
        (day("2025-04-08"), 2, 1, 0, 0, Decimal("250.50")),
        (day("2025-04-09"), None, 0, 0, 0, 0),
    ]
    assert_same_rows(
        revenue_at_historical_prices(
            school.enrollments, prices_df, school.courses, calendar_df
        ),
        expected,
    )
