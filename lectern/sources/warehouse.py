"""A warehouse of Parquet tables with atomic commits.

Overwriting a Parquet directory empties it first, and two appends cannot be committed atomically. Each
change is therefore written to a new directory, and a small commit file then lists the directories that
make up each table. A job that fails before committing leaves every table unchanged.

    <warehouse>/_commits/0000000042.json
    <warehouse>/cdm/payments/<write id>/month_key=202505/part-....parquet

Tables are partitioned by month or key range, so that a job reads only the partitions (`parts`) it needs.
Only one application may write to a warehouse at a time. Its threads may modify different tables concurrently.
"""

import json
import threading
import time
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit, month, year
from pyspark.sql.types import StructType

from lectern.session import (
    create_literal_df,
    materialize,
    run_concurrently,
    new_scratch_dir,
)
from lectern.sources.files import Location

MONTH_KEY, KEY_RANGE = "month_key", "key_range"
# Default partition for rows with a null date or key, and for all rows of an unpartitioned table.
UNDATED_PARTITION = 0
# Ids increase monotonically, so a batch's keys span few ranges. Distant ranges can share a partition.
RANGE_KEYS, KEY_RANGES = 2**20, 1024

# Directories written by this application: those still in use, and when each of the others was replaced.
_written_by_process: set[str] = set()
_replaced_by_process: dict[str, float] = {}
_lock = threading.RLock()


def month_key(day: date) -> int:
    return day.year * 100 + day.month


def _table_path(table_name: str) -> str:
    return table_name.replace(".", "/")


def _parse_partition_key(folder: str) -> int:
    _, separator, key = folder.rpartition("=")
    return int(key) if separator else UNDATED_PARTITION


class ConcurrentModificationError(RuntimeError):
    """Another job modified the same table first. Nothing was committed, so the job is safe to retry."""


@dataclass(frozen=True)
class Table:
    """A table definition: its `layer.name`, schema, sort order, and date or key column to partition by.

    Each month of an ordered table is one sorted file. This suits marts, whose size is bounded by the
    cardinality of their dimensions.
    """

    name: str
    schema: StructType
    dated_by: str | None = None
    order: tuple[str, ...] = ()
    keyed_by: str | None = None

    @property
    def flat_name(self) -> str:
        """The table name with dots replaced by underscores, for views and exported files."""
        return self.name.replace(".", "_")

    @property
    def divided_by(self) -> str | None:
        return self.dated_by or self.keyed_by

    def part(self) -> Column:
        """Return the expression that computes a row's partition key."""
        if self.keyed_by:
            return coalesce(
                expr(f"pmod({self.keyed_by} DIV {RANGE_KEYS}, {KEY_RANGES})"),
                lit(UNDATED_PARTITION),
            )
        if self.dated_by is None:
            return lit(UNDATED_PARTITION)
        return coalesce(
            year(self.dated_by) * 100 + month(self.dated_by), lit(UNDATED_PARTITION)
        )


@dataclass
class Snapshot:
    """The state of the warehouse as of one commit."""

    spark: SparkSession
    root: str
    folders: dict[str, list[str]]
    marks: dict[str, int]
    version: int

    def parts(
        self, table: Table, start_date: date | None = None, end_date: date | None = None
    ) -> set[int]:
        """Return the table's partition keys, optionally limited to months that overlap the date range."""
        keys = {
            _parse_partition_key(folder) for folder in self.folders.get(table.name, ())
        }
        if start_date:
            keys = {key for key in keys if key >= month_key(start_date)}
        if end_date:
            keys = {
                key for key in keys - {UNDATED_PARTITION} if key <= month_key(end_date)
            }
        return keys

    def read(self, table: Table, parts: Collection[int] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. A table that was never written is empty."""
        paths = [
            f"{self.root}/{folder}"
            for folder in self.folders.get(table.name, ())
            if parts is None or _parse_partition_key(folder) in parts
        ]
        if not paths:
            return create_literal_df(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def read_period(
        self, table: Table, start_date: date, end_date: date | None = None
    ) -> DataFrame:
        """Read rows from `start_date` through `end_date` inclusive, pruning other months' partitions."""
        date_col = col(table.dated_by).cast("date")
        df = self.read(table, self.parts(table, start_date, end_date))
        return df.filter(
            date_col.between(start_date, end_date)
            if end_date
            else date_col >= start_date
        )

    def added_since(self, earlier: "Snapshot") -> "Snapshot":
        """Return a snapshot containing only the data written after `earlier`."""
        old_folders = set().union(*earlier.folders.values())
        added = {
            name: [folder for folder in folders if folder not in old_folders]
            for name, folders in self.folders.items()
        }
        return Snapshot(self.spark, self.root, added, self.marks, self.version)


@dataclass(frozen=True)
class _TableChange:
    table: Table
    rows: DataFrame | None
    dropped_parts: Collection[int]


@dataclass
class Transaction(Snapshot):
    """Changes to be committed atomically. Reads see the snapshot taken when the transaction started."""

    changes: list[_TableChange] = field(default_factory=list)
    new_marks: dict[str, int] = field(default_factory=dict)
    held: list[str] = field(default_factory=list)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table, matching columns by name."""
        self.replace(table, df, parts=())

    def replace(
        self, table: Table, df: DataFrame | None, parts: Collection[int] | None = None
    ) -> None:
        """Drop the given partitions (all of them by default) and append `df`."""
        self.changes.append(
            _TableChange(table, df, self.parts(table) if parts is None else parts)
        )

    def merge_crowded_parts(self, most_folders: int) -> None:
        """Compact partitions of the changed tables that span at least `most_folders` directories.

        Each call compacts just enough partitions to keep up with appends, so that no single commit
        rewrites all of a large table.
        """
        for table in {change.table for change in self.changes}:
            dropped = set().union(
                *(c.dropped_parts for c in self.changes if c.table == table)
            )
            folder_counts = Counter(
                map(_parse_partition_key, self.folders.get(table.name, ()))
            )
            fragmented = [
                key
                for key, n in folder_counts.most_common()
                if n >= most_folders and key not in dropped
            ]
            if to_compact := fragmented[: 1 + 2 * len(folder_counts) // most_folders]:
                self.replace(table, self.read(table, to_compact), to_compact)

    def mark(self, name: str, offset: int) -> None:
        """Record a job's progress offset in the same commit as its data."""
        self.new_marks[name] = offset

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result. It remains readable until the transaction ends."""
        scratch_dir = new_scratch_dir(self.spark, "held")
        self.held.append(scratch_dir)
        return materialize(df, scratch_dir)


class Warehouse:
    """Opens the warehouse at `root`, which need not exist yet, or a new one under the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_dir(spark, "warehouse")
        )
        commits = self._location("_commits").children()
        self._version = max(
            (int(name[:-5]) for name in commits if name.endswith(".json")), default=0
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, which defaults to the latest commit."""
        with _lock:
            while self._commit_file(self._version + 1).exists():
                self._version += 1
            version = self._version if version is None else version
        manifest = json.loads(self._commit_file(version).read_text()) if version else {}
        return Snapshot(
            self.spark,
            self.root,
            manifest.get("folders", {}),
            manifest.get("marks", {}),
            version,
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def create_views(self, tables: Collection[Table]) -> None:
        """Register the tables as temporary views, such as `cdm_payments`, all from the same snapshot."""
        snapshot = self.snapshot()
        for table in tables:
            snapshot.read(table).createOrReplaceTempView(table.flat_name)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with `df` and return the committed table."""
        with self.transaction() as transaction:
            transaction.replace(table, df)
        return self.read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction, then write and commit its changes if the block exits without an error."""
        transaction = Transaction(**vars(self.snapshot()))
        try:
            yield transaction
            if transaction.changes or transaction.new_marks:
                write_jobs = [
                    partial(self._write, change) for change in transaction.changes
                ]
                self._commit(transaction, run_concurrently(self.spark, write_jobs))
        finally:
            for folder in transaction.held:
                Location(self.spark, folder).remove()

    def discard_replaced(self, grace_seconds: float = 0) -> None:
        """Delete directories that this application both wrote and replaced. Other runs' data is retained.

        Directories replaced within the last `grace_seconds` are also retained, for in-flight reads.
        """
        with _lock:
            for folder, replaced_at in list(_replaced_by_process.items()):
                if (
                    folder.startswith(f"{self.root}/")
                    and time.monotonic() - replaced_at >= grace_seconds
                ):
                    Location(self.spark, folder).remove()
                    del _replaced_by_process[folder]

    def unused_folders(self, *tables: Table) -> list[str]:
        """List the replaced or uncommitted directories of the given tables (all tables by default).

        Call this only while no job is writing.
        """
        unused, folders = [], self.snapshot().folders
        for name in [table.name for table in tables] or folders:
            table_dir, active_folders = _table_path(name), folders.get(name, ())
            for folder in (
                f"{table_dir}/{write_id}"
                for write_id in self._location(table_dir).children()
            ):
                unused += [
                    path
                    for path in self._part_folders(folder) or [folder]
                    if path not in active_folders
                ]
        return [f"{self.root}/{folder}" for folder in unused]

    def _location(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.root}/{relative_path}")

    def _commit_file(self, version: int) -> Location:
        return self._location(f"_commits/{version:010d}.json")

    def _part_folders(self, folder: str) -> list[str]:
        names = self._location(folder).children()
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith((MONTH_KEY, KEY_RANGE))
        ]

    def _write(self, change: _TableChange) -> list[str]:
        """Stage a change's rows in new directories, invisible until committed, and return their paths."""
        if change.rows is None:
            return []
        table = change.table
        folder = f"{_table_path(table.name)}/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        df = change.rows.select(table.schema.names).to(table.schema)
        sort_cols = [asc_nulls_last(name) for name in table.order]
        if table.divided_by is None:
            (df.orderBy(sort_cols) if sort_cols else df).write.parquet(path)
            return [folder]
        partition_col = MONTH_KEY if table.dated_by else KEY_RANGE
        keyed_df = df.withColumn(partition_col, table.part())
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        repartitioned_df = (
            keyed_df.repartition(partition_col)
            if sort_cols
            else keyed_df.hint("rebalance", partition_col)
        )
        sorted_df = repartitioned_df.sortWithinPartitions(
            partition_col, *([table.keyed_by] if table.keyed_by else sort_cols)
        )
        sorted_df.write.partitionBy(partition_col).parquet(path)
        return self._part_folders(folder)

    def _commit(
        self, transaction: Transaction, staged_folders: list[list[str]]
    ) -> None:
        with _lock:
            latest = self.snapshot()
            folders = dict(latest.folders)
            for change in transaction.changes:
                name = change.table.name
                if latest.folders.get(name) != transaction.folders.get(name):
                    raise ConcurrentModificationError(name)
                existing = folders.get(name, ())
                folders[name] = [
                    folder
                    for folder in existing
                    if _parse_partition_key(folder) not in change.dropped_parts
                ]
            for change, added in zip(transaction.changes, staged_folders):
                folders[change.table.name] += added
            manifest = {
                "folders": folders,
                "marks": latest.marks | transaction.new_marks,
            }
            self._commit_file(self._version + 1).create_text(
                json.dumps(manifest, indent=1)
            )

            dropped = (
                set().union(*latest.folders.values()).difference(*folders.values())
            )
            replaced = _written_by_process.intersection(
                f"{self.root}/{folder}" for folder in dropped
            )
            _replaced_by_process.update(dict.fromkeys(replaced, time.monotonic()))
            _written_by_process.difference_update(replaced)
            _written_by_process.update(
                f"{self.root}/{folder}" for added in staged_folders for folder in added
            )
