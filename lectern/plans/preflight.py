"""Checks and data fixes to run before a load."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lectern.functions.dates import day_of, days_between
from lectern.functions.numbers import sum_columns
from lectern.operators.dimensions import fill_calendar
from lectern.operators.joins import apply_bloom_filter
from lectern.operators.skew import salted_join, total_before
from lectern.sources.schemas import ARRIVAL_ORDER


def classify_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Classify each batch row by how a load would treat it.

    The outcome is 'no_id' if its id is null; 'unchanged' or 'changed' if its id already exists; 'repeat'
    if an earlier batch row has the same id; and otherwise 'new'.
    """
    payload = struct(
        *(name for name in batch.columns if name not in ("id", *ARRIVAL_ORDER))
    )
    arrival = struct(*ARRIVAL_ORDER)
    candidates = apply_bloom_filter(existing, batch, ["id"])
    per_id = (
        batch.select("id", arrival.alias("arrival"))
        .unionByName(
            candidates.select("id", payload.alias("content")), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            F.min("arrival")["seq"].alias("first_seq"),
            any_value("content", True).alias("stored"),
        )
    )
    outcome = (
        when(isnull("id"), "no_id")
        .when(col("stored") == payload, "unchanged")
        .when(isnotnull("stored"), "changed")
        .when(col("seq") != col("first_seq"), "repeat")
        .otherwise("new")
    )
    return salted_join(batch, per_id, "id", "seq", "left").select(
        "seq", "id", outcome.alias("outcome")
    )


def get_max_id(batch: DataFrame, existing: DataFrame) -> int:
    """Return the highest id in `batch` or `existing`, or 0 if there is none."""
    return (
        existing.select("id")
        .union(batch.select("id"))
        .agg(coalesce(F.max("id"), lit(0)))
        .first()[0]
    )


def fill_missing_ids(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Fill null ids in the batch sequentially in arrival order, starting after the highest id in use.

    Adds `assigned`, which flags generated ids. The numbering runs in parallel slices.
    """
    numbered = total_before(batch.filter(isnull("id")), ["id"], ARRIVAL_ORDER, lit(1))
    new_id = get_max_id(batch, existing) + col("total_before") + 1
    with_new_ids = numbered.withColumn("id", new_id).drop("total_before")
    with_original_ids = batch.filter(isnotnull("id")).withColumn("assigned", lit(False))
    return with_original_ids.unionByName(with_new_ids.withColumn("assigned", lit(True)))


def summarize_backlog(
    raw: DataFrame, time_column: str, high_water_mark: date, today: date
) -> DataFrame:
    """Return a one-row summary of a mart's lag and the raw rows pending after its high-water mark."""
    event_date = day_of(time_column)
    return raw.filter(event_date > high_water_mark).agg(
        lit(high_water_mark).alias("mark"),
        F.min(event_date).alias("first_new_day"),
        (count("*") > 0).alias("has_new_data"),
        count("*").alias("new_rows"),
        lit((today - high_water_mark).days).alias("days_behind"),
    )


def count_rows_per_day(
    users: DataFrame, enrollments: DataFrame, calendar: DataFrame, today: date
) -> DataFrame:
    """Count raw rows by event date for each calendar day, flagging days without rows as `not_loaded`."""
    measures = ["user_rows", "enrollment_rows"]
    signup_dates = users.select(
        day_of("registered_at").alias("date"), lit(1).alias("user_rows")
    )
    enrollment_dates = enrollments.select(
        day_of("enrolled_at").alias("date"), lit(1).alias("enrollment_rows")
    )
    daily_counts = (
        signup_dates.unionByName(enrollment_dates, allowMissingColumns=True)
        .groupBy("date")
        .agg(*sum_columns(*measures))
    )
    return fill_calendar(daily_counts, calendar, measures).withColumns(
        {
            "not_loaded": col("user_rows") + col("enrollment_rows") == 0,
            "day_offset": days_between(today, "date"),
        }
    )
