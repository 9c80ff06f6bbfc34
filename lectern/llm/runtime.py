"""Execution helpers that bound Python worker memory and the disk usage of expensive stages."""

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from lectern.session import interim_tables

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Workers are reused across tasks. These settings make them return large freed buffers to the OS.
ALLOCATOR_SETTINGS = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(2 * 1024 * 1024),
    "MALLOC_TRIM_THRESHOLD_": str(8 * 1024 * 1024),
}

Batches = Iterator[pa.RecordBatch]
Materializer = Callable[[DataFrame], DataFrame]


def _configure_workers(spark: SparkSession) -> None:
    """Add the source checkout to the workers' PYTHONPATH and apply low-memory defaults where unset."""
    environment = spark.sparkContext.environment
    environment.update(ALLOCATOR_SETTINGS | environment)
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def apply_arrow_udf(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply `func` to each row's values, transferring data to and from Python in Arrow batches."""
    _configure_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return arrow_udf(apply, spark_type)(*columns)


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches."""
    _configure_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by `key` so that no group spans batches. Groups must be of bounded size."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints DataFrames to the shared directory for the life of the context.

    A checkpointed result no longer needs its shuffle files, so eager shuffle cleanup is enabled.
    """
    previous_setting = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, True)
    try:
        with interim_tables(spark) as checkpoint:
            yield checkpoint
    finally:
        spark.conf.set(CLEANUP_SETTING, previous_setting)
