"""Spark sessions, shared scratch space and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lectern.sources.files import Location

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Loads and micro-batches repeat the same query plans. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than planning a typical query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("lectern").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lectern-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/lectern/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet directory and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss and gives later joins size statistics. Without
    `path`, the data is written under the shared directory and deleted when the application exits.
    """
    spark = df.sparkSession
    output_path = path or new_scratch_dir(spark, "step")
    df.write.parquet(output_path)
    if path is None:
        Location(spark, output_path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(output_path)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes intermediate results, and delete them when the block exits."""
    scratch_dir = new_scratch_dir(spark, "steps")
    try:
        yield lambda df: materialize(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        Location(spark, scratch_dir).remove()


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame, such as a run report, that can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, so that none waits on another's straggler tasks."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
