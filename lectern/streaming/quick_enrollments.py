"""Detect enrollments made within hours of sign-up, regardless of which record arrives first."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lectern.functions.crm import all_not_null
from lectern.functions.dates import seconds_between
from lectern.operators.joins import matching, apply_bloom_filter
from lectern.operators.merge import (
    drop_existing_keys,
    read_matching_partitions,
    replace_keys,
)
from lectern.operators.users import join_users
from lectern.sources.schemas import BIGINT, ENROLLMENT, STRING, TIME, columns
from lectern.sources.warehouse import Table, Transaction

# Inclusive bounds on the delay between sign-up and a quick enrollment.
QUICK_DELAY_RANGE = (timedelta(minutes=10), timedelta(minutes=300))
# Fraction of each batch sampled to detect skewed join keys. Affects partitioning only, not results.
SAMPLE_FRACTION = 0.01

KNOWN_USERS = Table(
    "state.quick_users",
    columns(id=BIGINT, registered_at=TIME, source_id=BIGINT),
    keyed_by="id",
)
EARLY_ENROLLMENTS = Table(
    "state.quick_early_enrollments", ENROLLMENT, keyed_by="user_id"
)
QUICK_ENROLLMENTS = Table(
    "live.quick_enrollments",
    columns(
        enrollment_id=BIGINT,
        user_id=BIGINT,
        course_id=BIGINT,
        payment_status=STRING,
        source_id=BIGINT,
        delay_seconds=BIGINT,
    ),
    keyed_by="user_id",
)


def _get_batch_users(
    transaction: Transaction, users: DataFrame, enrollments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's new users and all candidate users for the enrollment join.

    The incoming and stored users are each scanned once.
    """
    incoming_users = transaction.hold(
        users.select(KNOWN_USERS.schema.names).dropDuplicates(["id"])
    )
    if not transaction.parts(KNOWN_USERS):
        return incoming_users, incoming_users
    ids = incoming_users.select("id").union(enrollments.select("user_id"))
    stored_users = transaction.hold(
        apply_bloom_filter(
            read_matching_partitions(transaction, KNOWN_USERS, ids), ids, ["id"]
        )
    )
    new_users = transaction.hold(
        drop_existing_keys(incoming_users, stored_users, ["id"])
    )
    return new_users, stored_users.union(new_users)


def pair_arrivals(
    transaction: Transaction, users: DataFrame, enrollments: DataFrame
) -> None:
    """Join enrollments to users and append each quick enrollment exactly once.

    Unmatched enrollments are buffered in state until their user arrives.
    """
    valid_enrollments = enrollments.filter(
        all_not_null("user_id", "enrolled_at")
    ).select(ENROLLMENT.names)
    new_users, candidate_users = _get_batch_users(transaction, users, valid_enrollments)
    new_user_ids = new_users.select(col("id").alias("user_id"))
    buffered = transaction.hold(
        matching(
            read_matching_partitions(transaction, EARLY_ENROLLMENTS, new_user_ids),
            new_user_ids,
        )
    )

    pending = valid_enrollments.union(buffered)
    skew_sample = transaction.hold(pending.sample(SAMPLE_FRACTION, seed=0))
    joined = join_users(
        pending,
        candidate_users,
        ["registered_at", "source_id"],
        "left",
        probe_pool=skew_sample,
    )
    is_quick = (col("enrolled_at") - col("registered_at")).between(*QUICK_DELAY_RANGE)
    quick_or_unmatched = transaction.hold(joined.filter(is_quick | ~col("registered")))
    matches = quick_or_unmatched.filter("registered").withColumns(
        {
            "enrollment_id": col("id"),
            "delay_seconds": seconds_between("registered_at", "enrolled_at"),
        }
    )
    new_matches = drop_existing_keys(
        matches,
        read_matching_partitions(transaction, QUICK_ENROLLMENTS, matches),
        ["enrollment_id"],
    )
    transaction.append(KNOWN_USERS, new_users)
    resolved_user_ids = buffered.select("user_id").distinct()
    replace_keys(
        transaction,
        EARLY_ENROLLMENTS,
        resolved_user_ids,
        quick_or_unmatched.filter("NOT registered"),
    )
    transaction.append(QUICK_ENROLLMENTS, new_matches)
