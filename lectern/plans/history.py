"""SCD Type 2 user history: each version with its validity period, so past reports can be reproduced."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct

from lectern.functions.crm import all_not_null
from lectern.operators.joins import matching
from lectern.operators.merge import last_per_key, read_matching_partitions, replace_keys
from lectern.sources.schemas import BIGINT, BOOLEAN, DATE, INT, USER, columns
from lectern.sources.warehouse import Table, Warehouse

_TRACKED_COLUMNS = USER[1:]

# The latest record per user and day. Unchanged records are kept too, since they start a new version if a
# different record arrives late for an earlier day. Stored rows have no `seq`, so batch rows take precedence.
USER_RECORDS = Table(
    "state.user_records", columns(USER, date=DATE, seq=BIGINT), keyed_by="id"
)
USER_HISTORY = Table(
    "cdm.user_history",
    columns(
        columns(id=BIGINT, version=INT),
        _TRACKED_COLUMNS,
        valid_from=DATE,
        valid_to=DATE,
        is_current=BOOLEAN,
    ),
    keyed_by="id",
)


def _build_versions(records: DataFrame) -> DataFrame:
    """Build a version for each change in a user's record. Expects at most one record per user and day."""
    window = Window.partitionBy("id").orderBy("date")
    tracked_values = struct(*_TRACKED_COLUMNS.names)
    changes = records.withColumn(
        "same", lag(tracked_values).over(window).eqNullSafe(tracked_values)
    ).filter("NOT same")
    valid_to = lead("date").over(window)
    return changes.withColumns(
        {
            "version": row_number().over(window),
            "valid_from": col("date"),
            "valid_to": valid_to,
            "is_current": valid_to.isNull(),
        }
    )


def _merge_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Merge new records and rebuild the affected users' history in one commit."""
    records = records.filter(all_not_null("id")).select(USER_RECORDS.schema.names)
    with warehouse.transaction() as transaction:
        user_ids = transaction.hold(records.select("id").distinct())
        combined = matching(
            read_matching_partitions(transaction, USER_RECORDS, user_ids), user_ids
        ).unionByName(records)
        latest_records = transaction.hold(
            last_per_key(combined, ["id", "date"], ["date", "seq"])
        )
        replace_keys(transaction, USER_RECORDS, user_ids, latest_records)
        replace_keys(
            transaction, USER_HISTORY, user_ids, _build_versions(latest_records)
        )


def record_stored_users(warehouse: Warehouse, users: DataFrame) -> None:
    """Merge stored users into the history, each as of its `load_date`."""
    _merge_records(
        warehouse,
        users.withColumns({"date": col("load_date"), "seq": lit(None).cast(BIGINT)}),
    )


def record_batches(warehouse: Warehouse, batch: DataFrame) -> None:
    """Merge batch rows as of their `batch_date`. Batches may be replayed or arrive out of order."""
    _merge_records(warehouse, batch.withColumnRenamed("batch_date", "date"))
