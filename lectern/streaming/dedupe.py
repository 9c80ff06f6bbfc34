"""Deduplication of streamed enrollments across micro-batches, however late the duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lectern.operators.joins import apply_bloom_filter
from lectern.operators.merge import read_matching_partitions
from lectern.sources.schemas import BIGINT, DATE, columns
from lectern.sources.warehouse import Table, Transaction


def deduplicate_across_batches(
    transaction: Transaction, job_name: str, enrollments: DataFrame
) -> DataFrame:
    """Return the distinct enrollments that the job has not seen, and record their ids in this transaction.

    Duplicates have the same timestamp, so only the state partitions for the batch's months are read.
    """
    state_table = Table(
        f"state.{job_name}_seen", columns(id=BIGINT, date=DATE), dated_by="date"
    )
    batch = enrollments.withColumn("date", col("enrolled_at").cast("date"))
    new_enrollments = batch.dropDuplicates(["id"])
    if transaction.parts(state_table):
        seen_ids = apply_bloom_filter(
            read_matching_partitions(transaction, state_table, batch), batch, ["id"]
        )
        new_enrollments = new_enrollments.join(seen_ids, "id", "left_anti")
    new_enrollments = transaction.hold(new_enrollments)
    transaction.append(state_table, new_enrollments)
    return new_enrollments.drop("date")
