"""Test helpers for creating DataFrames, running queries and comparing rows."""

from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, raise_error
from pyspark.sql.types import StructType

from lectern.session import create_literal_df


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable = ()
) -> DataFrame:
    return create_literal_df(
        spark, StructType.fromDDL(schema) if isinstance(schema, str) else schema, rows
    )


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(query).fetchall()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _normalize_value(value):
    if isinstance(value, float):
        # Offset short binary fractions from rounding ties, where floating-point error could flip the result.
        return round(value + 3e-13, 9)
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count occurrences of each row, ignoring row order and rounding floats to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])


def with_read_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails any task reading a row."""
    message = concat(lit("task lost at "), F.hash(*df.columns).cast("string"))
    return df.filter(raise_error(message).isNull())


def list_parquet_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def count_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows its tasks read from files."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counting scanned rows")
    try:
        action()
    finally:
        jvm_context.clearJobGroup()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
