"""Validate enrollments and split them into clean and quarantined rows."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_remove,
    col,
    explode,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from lectern.functions.crm import STATUSES, has_status, all_not_null
from lectern.functions.dates import day_of
from lectern.operators.dimensions import with_calendar_flag, with_price
from lectern.operators.users import join_users
from lectern.session import materialize
from lectern.sources.schemas import STORED_ENROLLMENT, STRING, columns
from lectern.sources.warehouse import Table, Warehouse

CLEAN_ENROLLMENTS = Table("raw.clean_enrollments", STORED_ENROLLMENT)
QUARANTINED_ENROLLMENTS = Table(
    "quarantine.enrollments", columns(STORED_ENROLLMENT, problems=ArrayType(STRING))
)

# The only problem that deduplication resolves, so it does not quarantine a row on its own.
REPEATED = "repeated"


def with_problems(
    enrollments: DataFrame, users: DataFrame, courses: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Deduplicate enrollments and add a `problems` array of failed validation rules, null if all pass."""
    joined = join_users(enrollments, users, ["registered_at"], "left")
    enriched = with_calendar_flag(
        joined.withColumn("date", day_of("enrolled_at")), calendar
    )
    rules = {
        "no_user": isnull("user_id"),
        "unknown_user": all_not_null("user_id") & ~col("registered"),
        "no_course": isnull("course_id"),
        "unknown_course": all_not_null("course_id") & ~col("in_catalog"),
        "no_time": isnull("enrolled_at"),
        "outside_calendar": all_not_null("enrolled_at") & ~col("in_calendar"),
        "before_registration": col("enrolled_at") < col("registered_at"),
        "bad_status": isnull("payment_status") | ~has_status(*STATUSES),
    }
    rule_results = array(
        *(when(is_violated, name).otherwise("") for name, is_violated in rules.items())
    )
    problems = when(
        reduce(operator.or_, rules.values()), array_remove(rule_results, "")
    ).alias("problems")
    return with_price(enriched, courses).select(*enrollments.columns, problems)


def split_enrollments(
    warehouse: Warehouse,
    enrollments: DataFrame,
    users: DataFrame,
    courses: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Write deduplicated enrollments to the clean and quarantine tables, and return one row per id and problem."""
    id_counts = enrollments.groupBy("id").count()
    duplicate_ids = materialize(
        id_counts.filter("count > 1").select("id", lit(REPEATED).alias("problem"))
    )
    with warehouse.transaction() as transaction:
        validated = transaction.hold(
            with_problems(enrollments, users, courses, calendar)
        )
        invalid = validated.filter(all_not_null("problems")).join(
            duplicate_ids, "id", "left"
        )
        all_problems = array_compact(array_append("problems", col("problem")))
        transaction.replace(CLEAN_ENROLLMENTS, validated.filter(isnull("problems")))
        transaction.replace(
            QUARANTINED_ENROLLMENTS, invalid.withColumn("problems", all_problems)
        )

    rule_violations = explode(array_remove("problems", REPEATED))
    return duplicate_ids.union(
        warehouse.read(QUARANTINED_ENROLLMENTS).select("id", rule_violations)
    )
