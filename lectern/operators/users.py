"""Joins and aggregations of users and their enrollments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lectern.functions.crm import has_status, all_not_null
from lectern.operators.skew import salted_join


def distinct_users(users: DataFrame, *attributes: Column | str) -> DataFrame:
    """Return one row per `user_id`, partitioned by it so that a subsequent join needs no shuffle."""
    return users.select(col("id").alias("user_id"), *attributes).dropDuplicates(
        ["user_id"]
    )


def join_users(
    enrollments: DataFrame,
    users: DataFrame,
    attributes: list[str],
    how: str,
    distinct: bool = True,
    probe_pool: DataFrame | None = None,
) -> DataFrame:
    """Join user attributes to each distinct enrollment. `registered` flags whether a user matched."""
    lookup = users.select(
        col("id").alias("user_id"), lit(True).alias("registered"), *attributes
    )
    joined = salted_join(
        enrollments, lookup, "user_id", "id", how, distinct, probe_pool
    )
    return joined.fillna({"registered": False})


def summarize_users(
    users: DataFrame,
    enrollments: DataFrame,
    attributes: list[str],
    distinct: bool = True,
    **measures: Column
) -> DataFrame:
    """Aggregate `measures` over distinct enrollments, returning one row per user with a sign-up time.

    The measures may compare an enrollment with `registered_at`. They must ignore rows whose enrollment
    columns are null, which represent users without enrollments. Min and max are unaffected by
    duplicates, so they can use `distinct=False`.
    """
    attributes = ["registered_at", *attributes]
    valid_enrollments = enrollments.filter(all_not_null("user_id", "enrolled_at"))
    joined = join_users(
        valid_enrollments,
        users.filter(all_not_null("registered_at")),
        attributes,
        "right",
        distinct,
    )
    attribute_aggs = [F.max(name).alias(name) for name in attributes]
    return joined.groupBy("user_id").agg(
        *attribute_aggs, *(value.alias(name) for name, value in measures.items())
    )


def first_enrollment_since_signup(status: str) -> Column:
    """Return a `summarize_users` measure: the earliest enrollment time with `status` at or after sign-up."""
    is_eligible = has_status(status) & (col("enrolled_at") >= col("registered_at"))
    return F.min(when(is_eligible, col("enrolled_at")))
