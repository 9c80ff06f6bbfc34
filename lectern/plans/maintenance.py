"""Maintenance operations on warehouse tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from lectern.functions.dates import month_start, window_start
from lectern.operators.merge import replace_date_range
from lectern.sources.schemas import BIGINT, DATE, STORED_ENROLLMENT, columns
from lectern.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

COMPACT_ENROLLMENTS = Table(
    "raw.compact_enrollments",
    columns(STORED_ENROLLMENT, month=DATE, copies=BIGINT),
    dated_by="month",
)


def delete_window(warehouse: Warehouse, table: Table, as_of: date) -> list[str]:
    """Delete a table's rolling window, including future-dated rows, so that it can be reloaded.

    The window covers whole months, so no row is read or rewritten. Rows with a null date are kept. Files
    written by this application are removed. Jobs never remove another run's files, so the folders that
    the table no longer references are logged and returned for the warehouse owner to purge.
    """
    with warehouse.transaction() as transaction:
        replace_date_range(transaction, table, None, window_start(as_of))
    warehouse.discard_replaced()
    if orphaned_folders := warehouse.unused_folders(table):
        log.warning(
            "deleted rows of %s are still stored in %s",
            table.name,
            ", ".join(orphaned_folders),
        )
    return orphaned_folders


def deduplicate_enrollments(warehouse: Warehouse, enrollments: DataFrame) -> DataFrame:
    """Write deduplicated enrollments by month, with row counts in `copies`, and return the written table."""
    deduplicated = enrollments.groupBy(STORED_ENROLLMENT.names).agg(
        count("*").alias("copies")
    )
    return warehouse.replace(
        COMPACT_ENROLLMENTS,
        deduplicated.withColumn("month", month_start("enrolled_at")),
    )
