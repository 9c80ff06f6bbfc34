"""Revenue reports by day, trailing window, channel and city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_add,
    dayofmonth,
    desc,
    explode,
    expr,
    get,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    when,
)

from lectern.functions.crm import FREE_TRIAL, PAID, has_status, all_not_null
from lectern.functions.dates import day_of, days_between, month_start
from lectern.functions.numbers import to_money, safe_ratio, sum_columns
from lectern.marts.payments import (
    build_payments,
    count_payments,
    filter_payments,
    with_revenue,
)
from lectern.operators.dimensions import (
    calendar_days,
    fill_calendar,
    with_price,
    with_source,
)
from lectern.operators.joins import broadcast_if_small
from lectern.operators.merge import last_per_key
from lectern.operators.users import distinct_users

TRAILING_DAYS = (7, 28)
_MAX_DAYS_IN_MONTH = 31


def _payer_days(enrollments: DataFrame) -> DataFrame:
    """Return one row per user and payment date, with an `is_first` flag and the days to their next payment date."""
    payers = (
        filter_payments(enrollments).filter(all_not_null("user_id")).groupBy("user_id")
    )
    payment_dates = payers.agg(sort_array(collect_set("date")).alias("days"))
    position = col("position")
    return payment_dates.select(
        "days", posexplode("days").alias("position", "date")
    ).select(
        "date",
        (position == 0).alias("is_first"),
        days_between("date", get("days", position + 1)).alias("days_to_next"),
    )


def daily_kpis(
    users: DataFrame, enrollments: DataFrame, courses: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return sign-ups, trials, payments, revenue, payers and first-time payers for every calendar day."""
    signups = users.groupBy(day_of("registered_at").alias("date")).agg(
        count("*").alias("registrations")
    )
    by_course = enrollments.groupBy(
        day_of("enrolled_at").alias("date"), "course_id"
    ).agg(
        count_if(has_status(FREE_TRIAL)).alias("trials"),
        count_if(has_status(PAID)).alias("payments"),
    )
    activity = (
        with_price(by_course, courses)
        .groupBy("date")
        .agg(
            *sum_columns("trials", "payments"),
            to_money(F.sum(col("payments") * col("price"))).alias("revenue"),
        )
    )
    payers = (
        _payer_days(enrollments)
        .groupBy("date")
        .agg(count("*").alias("payers"), count_if("is_first").alias("new_payers"))
    )
    kpis = calendar_days(calendar)
    for measures in (signups, activity, payers):
        kpis = kpis.join(measures, "date", "left")
    return kpis.fillna(0)


def trailing_totals(
    enrollments: DataFrame, courses: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each day's trailing-window revenue and exact distinct payers, plus month-to-date revenue.

    Each payment date is carried forward only until the user's next one, so a user counts once per window.
    Only daily aggregates, never user-level rows, are exploded across the following days.
    """
    payers = (
        _payer_days(enrollments)
        .groupBy("date", "days_to_next")
        .agg(count("*").alias("payers"))
    )
    revenue = (
        with_revenue(count_payments(enrollments), courses)
        .groupBy("date")
        .agg(*sum_columns("revenue"))
    )
    daily = payers.unionByName(revenue, allowMissingColumns=True)
    max_window_days = max(*TRAILING_DAYS, _MAX_DAYS_IN_MONTH)
    day_offsets = sequence(lit(0), least("days_to_next", lit(max_window_days)) - 1)
    day_offset = col("age")
    exploded = daily.withColumn("age", explode(day_offsets)).withColumn(
        "date", date_add("date", day_offset)
    )
    totals = exploded.groupBy("date").agg(
        *(
            to_money(F.sum(when(day_offset < n, col("revenue")))).alias(f"revenue_{n}d")
            for n in TRAILING_DAYS
        ),
        to_money(F.sum(when(day_offset < dayofmonth("date"), col("revenue")))).alias(
            "revenue_mtd"
        ),
        *(
            F.sum(when(day_offset < n, col("payers"))).alias(f"payers_{n}d")
            for n in TRAILING_DAYS
        ),
    )
    return fill_calendar(totals, calendar, totals.columns[1:])


def channel_revenue(
    users: DataFrame, enrollments: DataFrame, courses: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return monthly payments, payers, revenue and revenue share by acquisition channel."""
    per_user = (
        with_price(filter_payments(enrollments), courses)
        .groupBy("user_id", month_start("date").alias("month"))
        .agg(count("*").alias("payments"), F.sum("price").alias("revenue"))
    )
    by_source_id = (
        per_user.join(distinct_users(users, "source_id"), "user_id", "left")
        .groupBy("month", "source_id")
        .agg(*sum_columns("payments", "revenue"), count("user_id").alias("payers"))
    )
    by_source_label = (
        with_source(by_source_id, sources)
        .groupBy("month", "source")
        .agg(
            *sum_columns("payments", "payers"),
            to_money(F.sum("revenue")).alias("revenue"),
        )
    )
    monthly_total = F.sum("revenue").over(Window.partitionBy("month"))
    return by_source_label.withColumn(
        "revenue_share", safe_ratio("revenue", monthly_total)
    )


def top_courses(
    users: DataFrame, enrollments: DataFrame, courses: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` catalog courses by revenue per month and city, breaking ties by lowest course id."""
    per_user = (
        filter_payments(enrollments)
        .groupBy("user_id", month_start("date").alias("month"), "course_id")
        .agg(count("*").alias("payments"))
    )
    per_city = (
        per_user.join(distinct_users(users, "city_id"), "user_id")
        .groupBy("month", "city_id", "course_id")
        .agg(*sum_columns("payments"))
    )
    rank_window = Window.partitionBy("month", "city_id").orderBy(
        desc("revenue"), "course_id"
    )
    return (
        with_price(per_city, courses)
        .filter("in_catalog")
        .withColumn("revenue", to_money(col("payments") * col("price")))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("month", "city_id", "place", "course_id", "payments", "revenue")
    )


def _price_periods(price_history: DataFrame) -> DataFrame:
    """Return each course's `price_paid` for [`valid_from`, `valid_to`) intervals, keeping each day's last entry."""
    daily_prices = last_per_key(
        price_history.filter(all_not_null("course_id", "valid_from")),
        ["course_id", "valid_from"],
        ["seq"],
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("course_id").orderBy("valid_from")
    )
    return daily_prices.select(
        col("course_id").alias("priced_id"),
        "valid_from",
        valid_to.alias("valid_to"),
        col("price").alias("price_paid"),
    )


def revenue_at_historical_prices(
    enrollments: DataFrame,
    price_history: DataFrame,
    courses: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Return the payments mart with `revenue` at each day's effective price and the original as `list_revenue`.

    Prices are joined to daily course totals rather than individual payments. Payments with no
    effective price count as unpriced.
    """
    mart = build_payments(enrollments, courses, calendar)
    join_condition = expr(
        "course_id = priced_id AND valid_from <= date AND (valid_to IS NULL OR date < valid_to)"
    )
    return mart.join(
        broadcast_if_small(_price_periods(price_history)), join_condition, "left"
    ).select(
        "date",
        "course_id",
        "successful_payments",
        when(all_not_null("price_paid"), 0)
        .otherwise(col("successful_payments"))
        .alias("unpriced_payments"),
        to_money(col("successful_payments") * col("price_paid")).alias("revenue"),
        col("revenue").alias("list_revenue"),
    )
