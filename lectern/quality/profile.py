"""Raw table profiling: column statistics, late-arriving rows, orphan keys and heavy hitters."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    months_between,
    posexplode,
    when,
)

from lectern.functions.crm import all_not_null
from lectern.functions.dates import day_of, days_between, month_start
from lectern.functions.numbers import safe_ratio
from lectern.operators.joins import broadcast_if_small

MAX_WINDOW_MONTHS = 6
HEAVY_HITTER_MIN_SHARE = 0.005


def _profile_column(df: DataFrame, col_name: str) -> DataFrame:
    frequencies = df.groupBy(col(col_name).alias("value")).agg(count("*").alias("rows"))
    return frequencies.agg(
        lit(col_name).alias("column_name"),
        F.sum("rows").alias("row_count"),
        F.sum(when(isnull("value"), col("rows"))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(when(isnotnull("value"), col("rows"))).alias("top_count"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and top value frequency.

    Each column is scanned separately and grouped in its native type, so the total I/O is one table scan.
    """
    return reduce(
        DataFrame.union, (_profile_column(df, col_name) for col_name in df.columns)
    ).fillna(0)


def summarize_arrival_lag(df: DataFrame, event_time_col: str) -> DataFrame:
    """Count on-time, late, early and undated rows per `load_date`, and report the maximum lag."""
    lag_days = days_between(event_time_col, "load_date")
    return df.groupBy("load_date").agg(
        count_if(lag_days == 0).alias("on_time_rows"),
        count_if(lag_days > 0).alias("late_rows"),
        count_if(lag_days < 0).alias("early_rows"),
        count_if(lag_days.isNull()).alias("undated_rows"),
        F.max(lag_days).alias("max_lag_days"),
    )


def count_rows_missed_by_window(
    df: DataFrame, event_time_col: str, max_months: int = MAX_WINDOW_MONTHS
) -> DataFrame:
    """For each rolling window size, count the rows loaded after their event month left the window.

    A daily publish never includes these rows. A window of 0 months covers only the current month.
    Rows with a null event time are ignored.
    """
    months_late = months_between(month_start("load_date"), month_start("date"))
    daily = (
        df.filter(all_not_null(event_time_col))
        .groupBy("load_date", day_of(event_time_col).alias("date"))
        .count()
    )
    missed_counts = [
        F.sum(when(months_late > months, col("count")))
        for months in range(max_months + 1)
    ]
    return (
        daily.agg(
            F.sum("count").alias("timed_rows"), array(*missed_counts).alias("missed")
        )
        .select(
            posexplode("missed").alias("window_months", "missed_rows"), "timed_rows"
        )
        .fillna(0)
        .withColumn("missed_share", safe_ratio("missed_rows", "timed_rows"))
    )


def find_orphan_keys(
    df: DataFrame, foreign_key: str, dimension: DataFrame
) -> DataFrame:
    """Return `foreign_key` values missing from the dimension, with row counts and first and last load dates."""
    key_stats = (
        df.filter(all_not_null(foreign_key))
        .groupBy(col(foreign_key).alias("id"))
        .agg(
            count("*").alias("row_count"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )
    orphan_keys = key_stats.join(broadcast_if_small(dimension), "id", "left_anti")
    return orphan_keys.select(lit(foreign_key).alias("column_name"), "*")


def find_heavy_hitters(
    enrollments: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return exact counts for users with at least `min_share` of the enrollment rows that have a `user_id`.

    The fixed-size frequent-items sketch has no false negatives. A second pass counts only its
    candidates, which avoids shuffling all users.
    """
    user_ids = enrollments.select("user_id").dropna()
    (candidates,) = user_ids.freqItems(["user_id"], support=min_share).first()
    candidate_rows = user_ids.filter(col("user_id").isin(candidates))
    counts = candidate_rows.groupBy("user_id").agg(count("*").alias("enrollments"))
    min_count = user_ids.select(
        count("*") * lit(min_share).cast("decimal(12,12)")
    ).scalar()
    return counts.filter(col("enrollments") >= min_count)
