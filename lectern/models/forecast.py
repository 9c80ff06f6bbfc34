"""A four-week forecast of each course's daily revenue.

The forecast is the expected total payment count for the weekday, times the course's share of payments,
times its price. Using medians and discounting each course's peak day keeps outliers such as campaigns and
outages from being projected forward.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    percentile,
    sequence,
    weekday,
    when,
)

from lectern.functions.dates import day_of, days_between
from lectern.functions.numbers import to_money
from lectern.marts.payments import count_payments
from lectern.session import materialize

FORECAST_DAYS = 28
# Half-lives for exponentially weighting the full history. Course shares and weekday effects change
# slowly, while the overall level changes quickly.
SLOW_HALF_LIFE_DAYS = 21
QUICK_HALF_LIFE_DAYS = 10


def _explode_date_range(start: date, num_days: int) -> Column:
    return explode(
        sequence(lit(start), lit(start + timedelta(days=num_days - 1)))
    ).alias("date")


def _decay_weight(start: date, half_life_days: int) -> Column:
    """Return a positive integer weight that decays exponentially with the days from `date` to `start`."""
    return floor(1e9 * F.pow(0.5, days_between("date", start) / half_life_days)) + 1


def _compute_course_shares(history: DataFrame, start: date) -> DataFrame:
    """Compute each course's `share` of decay-weighted payments, counting its peak day as one payment."""
    weight = _decay_weight(start, SLOW_HALF_LIFE_DAYS).cast("double")
    payments = col("payments")
    trimmed_totals = history.groupBy("course_id").agg(
        (F.sum(weight * payments) - F.max(weight * (payments - 1))).alias("payments")
    )
    grand_total = trimmed_totals.select(F.sum("payments")).scalar()
    return trimmed_totals.select(
        "course_id", (col("payments") / grand_total).alias("share")
    )


def _expected_payments_by_weekday(history: DataFrame, start: date) -> Column:
    """Return an array of expected payment counts across all courses, indexed by weekday (Monday is 0)."""
    date_spine = history.select(
        explode(sequence(F.min("date"), lit(start - timedelta(days=1)))).alias("date")
    )
    daily_totals = date_spine.join(
        history.groupBy("date").agg(F.sum("payments").alias("total")), "date", "left"
    )

    def weighted_median(half_life_days: int, condition: Column) -> Column:
        return percentile(
            when(condition, coalesce("total", lit(0))),
            0.5,
            _decay_weight(start, half_life_days),
        )

    level, baseline = (
        weighted_median(days, lit(True))
        for days in (QUICK_HALF_LIFE_DAYS, SLOW_HALF_LIFE_DAYS)
    )
    # Each weekday has a small effective sample size, so shrink its deviation from the baseline by half.
    weekday_medians = [
        weighted_median(SLOW_HALF_LIFE_DAYS, weekday("date") == day) for day in range(7)
    ]
    expected_payments = [
        greatest(level + (median - baseline) / 2, lit(0.0))
        for median in weekday_medians
    ]
    return daily_totals.select(array(*expected_payments)).scalar()


def forecast_revenue(
    enrollments: DataFrame, courses: DataFrame, start: date
) -> DataFrame:
    """Return each course's daily forecast and actual revenue from `start`, fitting only on earlier dates."""
    end = start + timedelta(days=FORECAST_DAYS)
    counts = materialize(
        count_payments(enrollments.filter(day_of("enrolled_at") < end))
    )
    counts = counts.withColumnRenamed("successful_payments", "payments")
    history = counts.filter(col("date") < start)
    expected_payments = get(
        _expected_payments_by_weekday(history, start), weekday("date")
    ) * col("share")
    return (
        courses.withColumnRenamed("id", "course_id")
        .join(_compute_course_shares(history, start), "course_id", "left")
        .select("*", _explode_date_range(start, FORECAST_DAYS))
        .join(counts, ["course_id", "date"], "left")
        .select(
            "course_id",
            "date",
            to_money(col("payments") * col("price")).alias("actual_revenue"),
            coalesce(expected_payments * col("price"), lit(0.0)).alias(
                "forecast_revenue"
            ),
        )
    )
