"""Anomaly detection and trend fitting for each channel's daily sign-ups.

Rows are aggregated to daily counts first, so later steps scale with the number of days rather than users.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    first,
    hypot,
    lit,
    sin,
    sqrt,
    unix_date,
    when,
)

from lectern.functions.dates import day_of, days_between
from lectern.functions.numbers import sum_columns
from lectern.operators.dimensions import (
    calendar_days,
    cross_join_calendar,
    filter_to_calendar,
)
from lectern.session import materialize

BASELINE_DAYS = 28
ANOMALY_Z_THRESHOLD = 3

# Sign-ups have roughly monthly seasonality: two cycles every 59 days.
SEASONAL_PERIOD_DAYS = 59 / 2


def _count_daily_signups(users: DataFrame) -> DataFrame:
    grouped = users.groupBy(day_of("registered_at").alias("date"), "source_id")
    return grouped.agg(F.count("*").alias("registrations"))


def _fill_missing_days(daily_counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fill missing calendar days in each source's time series with a count of 0."""
    daily_counts = materialize(daily_counts)
    zeros = cross_join_calendar(
        daily_counts.select("source_id").distinct(), calendar
    ).withColumn("registrations", lit(0))
    return (
        daily_counts.unionByName(zeros)
        .groupBy("date", "source_id")
        .agg(*sum_columns("registrations"))
    )


def detect_signup_anomalies(users: DataFrame, calendar: DataFrame) -> DataFrame:
    """Classify each source's sign-ups on each calendar day by z-score against the preceding 28 days.

    The comparison uses exact integer arithmetic, so a day at exactly three standard deviations is 'normal'.
    """
    series = _fill_missing_days(_count_daily_signups(users), calendar)
    baseline_window = (
        Window.partitionBy("source_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    count = col("registrations").cast("decimal(15,0)")
    total = coalesce(F.sum(count).over(baseline_window), lit(0))
    sum_of_squares = coalesce(F.sum(count * count).over(baseline_window), lit(0))
    # `excess` is the deviation from the mean times BASELINE_DAYS; `spread` is the variance times BASELINE_DAYS**2.
    scaled_stats = series.select(
        "*",
        total.alias("total"),
        (BASELINE_DAYS * count - total).alias("excess"),
        (BASELINE_DAYS * sum_of_squares - total * total).alias("spread"),
    )
    scaled_deviation = col("excess")
    scaled_variance = col("spread")
    is_normal = (
        scaled_deviation * scaled_deviation <= ANOMALY_Z_THRESHOLD**2 * scaled_variance
    )
    return filter_to_calendar(scaled_stats, calendar).select(
        *series.columns,
        (col("total").cast("double") / BASELINE_DAYS).alias("baseline_mean"),
        (sqrt(scaled_variance) / BASELINE_DAYS).alias("baseline_sd"),
        when(is_normal, "normal")
        .when(scaled_deviation > 0, "spike")
        .otherwise("drop")
        .alias("verdict"),
    )


def fit_signup_trends(users: DataFrame, calendar: DataFrame, end: date) -> DataFrame:
    """Fit a linear trend plus a monthly sinusoid to each source's sign-ups on calendar days through `end`.

    `level` is the trend value at `end`. All sources share the same dates, so least squares needs only one
    4-by-4 Gram matrix and four sums per source. The estimates are null if the solution is not unique.
    """
    calendar = calendar.filter(col("calendar_date") <= end)
    day_offset = days_between(end, "date").cast("double")
    angle = 2 * math.pi * day_offset / SEASONAL_PERIOD_DAYS
    regressors = [lit(1.0), day_offset, sin(angle), cos(angle)]
    inverse_gram = _inverse_gram_matrix(calendar_days(calendar), regressors)

    count = col("registrations")
    moments = array(
        *(
            F.sum(regressor * count).over(Window.partitionBy("source_id"))
            for regressor in regressors
        )
    )
    coefficients = array(*(_dot(col("moments"), row) for row in inverse_gram))
    series = _fill_missing_days(
        filter_to_calendar(_count_daily_signups(users), calendar), calendar
    )
    fitted = series.withColumn("moments", moments).withColumn("fit", coefficients)
    level, slope, sin_coef, cos_coef = (first("fit")[i] for i in range(len(regressors)))
    return fitted.groupBy("source_id").agg(
        *sum_columns("registrations"),
        level.alias("level"),
        slope.alias("daily_growth"),
        hypot(sin_coef, cos_coef).alias("amplitude"),
        sqrt(avg((count - _dot(col("fit"), regressors)) ** 2)).alias("rmse"),
    )


def _dot(vector: Column, factors: list[Column]) -> Column:
    return sum(vector[i] * factor for i, factor in enumerate(factors))


def _inverse_gram_matrix(
    days: DataFrame, regressors: list[Column]
) -> list[list[Column]]:
    """Return the inverse Gram matrix of `regressors` over `days`, or a matrix of nulls if it is singular."""
    inner_products = days.agg(
        *(F.sum(left * right) for left in regressors for right in regressors)
    ).first()
    gram = np.nan_to_num(np.array(inner_products, dtype=float)).reshape(
        len(regressors), len(regressors)
    )
    if np.linalg.matrix_rank(gram) < len(regressors):
        return [[lit(None).cast("double")] * len(regressors)] * len(regressors)
    return [[lit(value) for value in row] for row in np.linalg.inv(gram).tolist()]
