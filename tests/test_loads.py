"""Test ingestion, incremental loads, corrections and publishing, including failures and reruns."""

import pytest
from lectern.marts.payments import build_payments
from lectern.marts.retention import build_retention, count_retained
from lectern.operators import merge
from lectern.plans import history, queries
from lectern.sources import layout
from lectern.sources.warehouse import Warehouse
from tests.support.exports import day
from tests.support.rows import assert_same_rows, to_multiset, with_read_failure


def test_user_history_is_order_independent_and_unchanged_by_failed_merge(
    awkward, warehouse
):
    history.record_batches(
        warehouse, awkward.batch_users.filter("batch_date > '2025-07-13'")
    )
    rows_before_failure = to_multiset(warehouse.read(history.USER_HISTORY))
    with pytest.raises(Exception, match="task lost"):
        history.record_batches(warehouse, with_read_failure(awkward.batch_users))
    assert to_multiset(warehouse.read(history.USER_HISTORY)) == rows_before_failure
    history.record_batches(warehouse, awkward.batch_users)
    history.record_stored_users(warehouse, awkward.users)
    assert_same_rows(
        warehouse.read(history.USER_HISTORY),
        queries.user_history(awkward.spark, awkward.folder),
    )


def rebuild_payments(warehouse: Warehouse, crm):
    return build_payments(
        warehouse.read(layout.RAW_ENROLLMENTS), crm.courses, crm.calendar
    )
