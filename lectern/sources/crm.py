"""Readers for a CRM export directory, which has one Parquet file or directory per table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lectern.sources import schemas


@dataclass(frozen=True)
class CrmExport:
    """Reads `<folder>/<table>.parquet` with the declared schemas.

    In `users` and `enrollments`, `id` and `load_date` are never null and rows with the same id are exact
    duplicates. The first column of every other table is a unique key. Other values may be null or invalid.
    """

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    @property
    def users(self) -> DataFrame:
        return self._read("raw_users", schemas.STORED_USER)

    @property
    def enrollments(self) -> DataFrame:
        return self._read("raw_enrollments", schemas.STORED_ENROLLMENT)

    @property
    def batch_users(self) -> DataFrame:
        return self._read("batch_users", schemas.BATCH_USER)

    @property
    def batch_enrollments(self) -> DataFrame:
        return self._read("batch_enrollments", schemas.BATCH_ENROLLMENT)

    @property
    def user_feed(self) -> DataFrame:
        return self._read("user_feed", schemas.FEED_LINE)

    @property
    def enrollment_feed(self) -> DataFrame:
        return self._read("enrollment_feed", schemas.FEED_LINE)

    @property
    def calendar(self) -> DataFrame:
        return self._read("dim_calendar", schemas.CALENDAR_DAY)

    @property
    def courses(self) -> DataFrame:
        return self._read("dim_courses", schemas.COURSE)

    @property
    def course_prices(self) -> DataFrame:
        return self._read("dim_course_prices", schemas.COURSE_PRICE)

    @property
    def sources(self) -> DataFrame:
        return self._read("dim_source", schemas.SOURCE)


def loaded_between(after: date | None, through: date | None) -> Column:
    """Build the predicate `after < load_date <= through`. A bound of None leaves that side unbounded."""
    load_date = col("load_date")
    return (load_date > after if after else lit(True)) & (
        load_date <= through if through else lit(True)
    )


def loaded(
    rows: DataFrame, *, after: date | None = None, through: date | None = None
) -> DataFrame:
    """Filter raw rows to those with `after < load_date <= through`."""
    return rows.filter(loaded_between(after, through))


def union_raw_tables(users: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Union both raw tables, adding `table_name` and renaming each event timestamp to `event_at`."""
    signup_events = users.withColumnRenamed("registered_at", "event_at").withColumn(
        "table_name", lit("raw_users")
    )
    enrollment_events = enrollments.withColumnRenamed("enrolled_at", "event_at")
    events = signup_events.unionByName(
        enrollment_events.withColumn("table_name", lit("raw_enrollments")), True
    )
    leading_cols = "table_name id event_at age city_id source_id user_id course_id payment_status".split()
    return events.select(
        *leading_cols, *(name for name in events.columns if name not in leading_cols)
    )
