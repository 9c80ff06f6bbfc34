"""Lookups against the course catalog, channel and calendar dimensions.

Small dimensions are broadcast. Larger ones are first pruned to the keys in use. If the result is still
too large to broadcast, rows with skewed join keys are distributed across several tasks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, sequence, struct

from lectern.functions.dates import week_start
from lectern.operators.joins import is_broadcastable, join_lookup
from lectern.session import materialize

# An array of this many course ids is 8 MB, small enough to send to every task.
MAX_COLLECTED_COURSES = 1_000_000


def _left_join_dimension(
    df: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Left join `df` to `dimension`, which must be unique on `join_key`. Unmatched rows get nulls."""
    if is_broadcastable(dimension):
        return df.join(broadcast(dimension), join_key, "left")
    pruned_dimension = (
        df.groupBy(join_key)
        .agg(count("*").alias("n_rows"))
        .join(dimension, join_key, "left")
    )
    return join_lookup(df, materialize(pruned_dimension), join_key, struct(*df.columns))


def _semi_join_dimension(df: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    """Keep the rows whose `join_key` appears in `keys`, which must be distinct."""
    if is_broadcastable(keys):
        return df.join(broadcast(keys), join_key, "left_semi")
    return (
        _left_join_dimension(df, keys.withColumn("_found", lit(True)), join_key)
        .filter("_found")
        .drop("_found")
    )


def catalog_ids(courses: DataFrame) -> DataFrame:
    """Return the catalog's course ids as `course_id`."""
    return courses.select(col("id").alias("course_id"))


def collect_catalog_array(courses: DataFrame, array_agg: Column) -> Column:
    """Aggregate `courses` (one row per course) with `array_agg` and return the array as a scalar subquery."""
    if courses.count() > MAX_COLLECTED_COURSES:
        raise ValueError(
            f"a catalog of over {MAX_COLLECTED_COURSES:,} courses cannot be listed in one row"
        )
    return courses.select(array_agg).scalar()


def in_catalog(df: DataFrame, courses: DataFrame) -> DataFrame:
    """Keep the rows whose `course_id` is in the catalog."""
    return _semi_join_dimension(df, catalog_ids(courses), "course_id")


def with_price(df: DataFrame, courses: DataFrame) -> DataFrame:
    """Add the `price` for `course_id` (null if unknown) and a non-null `in_catalog` flag."""
    prices = courses.select(
        col("id").alias("course_id"), "price", lit(True).alias("in_catalog")
    )
    return _left_join_dimension(df, prices, "course_id").fillna({"in_catalog": False})


def with_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the `source` label for `source_id`. Null and unknown ids get a null label."""
    labels = sources.select(col("id").alias("source_id"), "source")
    return _left_join_dimension(df, labels, "source_id")


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Return the calendar's dates as `date`."""
    return calendar.select(col("calendar_date").alias("date"))


def calendar_weeks(
    calendar: DataFrame, output_col: str, start: date | None = None
) -> DataFrame:
    """Return the calendar's distinct week starts (Mondays), ignoring calendar dates before `start` if given."""
    days = calendar.filter(col("calendar_date") >= start) if start else calendar
    return days.select(week_start("calendar_date").alias(output_col)).distinct()


def filter_to_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep the rows whose `date` is in the calendar."""
    return _semi_join_dimension(df, calendar_days(calendar), "date")


def with_calendar_flag(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add an `in_calendar` flag indicating whether `date` is in the calendar."""
    days = calendar_days(calendar).withColumn("in_calendar", lit(True))
    return _left_join_dimension(df, days, "date").fillna({"in_calendar": False})


def fill_calendar(
    daily_df: DataFrame, calendar: DataFrame, measures: list[str]
) -> DataFrame:
    """Restrict `daily_df` to calendar dates and add a row with zero `measures` for each missing date."""
    return calendar_days(calendar).join(daily_df, "date", "left").fillna(0, measures)


def cross_join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expand each row into a dense time series with one row per calendar `date`."""
    date_range = calendar.select(
        sequence(F.min("calendar_date"), F.max("calendar_date"))
    ).scalar()
    return filter_to_calendar(df.withColumn("date", explode(date_range)), calendar)
