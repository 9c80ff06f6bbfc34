"""Apply streaming micro-batches to the warehouse with exactly-once semantics."""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lectern.session import run_concurrently
from lectern.sources.files import Location
from lectern.sources.warehouse import Table, Warehouse

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 * 1024**3
# Each batch adds a directory to the tables it appends to. Partitions are compacted at this threshold.
MAX_DIRS_PER_PARTITION = 100
# Grace period before a running job deletes directories that it wrote and later replaced.
READER_GRACE_SECONDS = 3600


class CheckpointMismatchError(RuntimeError):
    """Raised when a job's checkpoint does not match its tables, so batch IDs are not comparable."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition: name, input schemas by name, update function and result table.

    `update` takes a transaction and one micro-batch per input, and writes its changes to the transaction.
    """

    name: str
    inputs: Mapping[str, StructType]
    update: Callable[..., None]
    result: Table


def _read_query_id(warehouse: Warehouse, checkpoint: str) -> int | None:
    """Return the Spark query ID from the checkpoint metadata, or None if the file is missing."""
    metadata = Location(warehouse.spark, f"{checkpoint}/metadata")
    return (
        uuid.UUID(json.loads(metadata.read_text())["id"]).int
        if metadata.exists()
        else None
    )


def start(
    warehouse: Warehouse, job: StreamJob, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Start or resume a job that reads Parquet files from `<inbox>/<input name>`.

    `every` is the trigger interval. If omitted, the job processes the available files and stops.
    Spark retries an interrupted batch on restart, so each batch ID is committed with its changes and
    committed batches are skipped. Batch IDs are scoped to a checkpoint, so a lost, replaced or
    rolled-back checkpoint raises `CheckpointMismatchError` to prevent data loss or duplicates.
    """
    batch_id_key = f"stream.{job.name}"
    query_id_key = f"stream.{job.name}.query"
    checkpoint = f"{warehouse.root}/_streams/{job.name}"
    if batch_id_key in (marks := warehouse.snapshot().marks):
        has_last_offset = Location(
            warehouse.spark, f"{checkpoint}/offsets/{marks[batch_id_key]}"
        ).exists()
        if not has_last_offset or marks.get(query_id_key) != _read_query_id(
            warehouse, checkpoint
        ):
            raise CheckpointMismatchError(
                f"restore {checkpoint}, or replay the inbox into a new warehouse"
            )

    def read_stream(name: str, schema: StructType) -> DataFrame:
        reader = warehouse.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES
        )
        return reader.parquet(f"{inbox}/{name}").withColumn("_input", lit(name))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        input_dfs = [
            batch.filter(col("_input") == name).select(job.inputs[name].names)
            for name in job.inputs
        ]
        with warehouse.transaction() as transaction:
            if batch_id > transaction.marks.get(batch_id_key, -1):
                job.update(transaction, *input_dfs)
                transaction.merge_crowded_parts(MAX_DIRS_PER_PARTITION)
                transaction.mark(batch_id_key, batch_id)
                transaction.mark(query_id_key, _read_query_id(warehouse, checkpoint))
        warehouse.discard_replaced(READER_GRACE_SECONDS)

    streams = [read_stream(name, schema) for name, schema in job.inputs.items()]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{job.name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def replay(
    warehouse: Warehouse,
    job: StreamJob,
    tables: Sequence[DataFrame],
    batch_filters: Sequence[Column],
) -> DataFrame:
    """Replay one stored table per input through a job and return its result table.

    Each predicate in `batch_filters` selects the next rows to write to the inbox. After each write,
    the job resumes from its checkpoint, processes the available files and stops.
    """
    inbox = f"{warehouse.root}/_inbox/{job.name}"

    def write_input(name: str, df: DataFrame) -> None:
        df.select(job.inputs[name].names).write.parquet(
            f"{inbox}/{name}", mode="append"
        )

    for batch_filter in batch_filters:
        writes = [
            partial(write_input, name, table.filter(batch_filter))
            for name, table in zip(job.inputs, tables)
        ]
        run_concurrently(warehouse.spark, writes)
        start(warehouse, job, inbox).awaitTermination()
    return warehouse.read(job.result)
