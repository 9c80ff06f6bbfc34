"""Deduplication by key, and merges into warehouse tables."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from lectern.functions.dates import day_of
from lectern.functions.numbers import sum_columns
from lectern.operators.joins import (
    choose_bloom_filter_size,
    join_null_safe,
    matching,
    apply_bloom_filter,
    not_matching,
    force_shuffle_join,
)
from lectern.sources.warehouse import Snapshot, Table, Transaction, month_key


def _deduplicate_by_key(
    df: DataFrame, keys: list[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    value_columns = [name for name in df.columns if name not in keys]
    return df.groupBy(keys).agg(
        *(agg_func(name, sort_key).alias(name) for name in value_columns)
    )


def first_per_key(df: DataFrame, keys: list[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by `order`, which must be unique and non-null."""
    return _deduplicate_by_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: list[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by `order`, which must be unique and non-null."""
    return _deduplicate_by_key(df, keys, order, max_by)


def drop_existing_keys(
    incoming: DataFrame, existing: DataFrame, keys: list[str]
) -> DataFrame:
    """Drop incoming rows whose keys already exist. A much larger table is prefiltered to reduce the shuffle."""
    existing_keys = existing.select(keys)
    if size := choose_bloom_filter_size(existing_keys, incoming):
        existing_keys = apply_bloom_filter(existing_keys, incoming, keys, size)
    return incoming.join(
        force_shuffle_join(existing_keys.distinct()), keys, "left_anti"
    )


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `existing` with `updates` added, replacing all rows with matching keys."""
    return join_null_safe(
        existing, updates.select(*keys), keys, "left_anti"
    ).unionByName(updates)


def find_matching_partitions(
    snapshot: Snapshot, table: Table, df: DataFrame
) -> set[int]:
    """Return the existing partitions of `table` that the rows of `df` map to."""
    partitions = snapshot.parts(table)
    if not partitions or table.divided_by is None:
        return partitions
    return partitions & {
        partition for (partition,) in df.select(table.part()).distinct().collect()
    }


def read_matching_partitions(
    snapshot: Snapshot, table: Table, df: DataFrame
) -> DataFrame:
    """Read the partitions of `table` that the rows of `df` map to, pruning the others."""
    return snapshot.read(
        table,
        (
            find_matching_partitions(snapshot, table, df)
            if len(snapshot.parts(table)) > 1
            else None
        ),
    )


def replace_keys(
    transaction: Transaction, table: Table, keys: DataFrame, df: DataFrame
) -> None:
    """Delete the existing rows that match `keys` and insert `df`.

    Only partitions with deleted rows are rewritten. `keys` is read more than once, so materialize it
    first with `Transaction.hold`.
    """
    to_delete = keys
    if table.keyed_by in keys.columns:
        to_delete = matching(read_matching_partitions(transaction, table, keys), keys)
    elif table.dated_by not in keys.columns:
        to_delete = matching(transaction.read(table), keys)
    partitions = find_matching_partitions(transaction, table, to_delete)
    retained = not_matching(transaction.read(table, partitions), keys)
    transaction.replace(
        table, retained.unionByName(df.select(retained.columns)), partitions
    )


def replace_date_range(
    transaction: Transaction,
    table: Table,
    df: DataFrame | None,
    start: date,
    end: date | None = None,
) -> None:
    """Delete the existing rows dated from `start` through `end` (unbounded if None) and insert `df`.

    Whole months are dropped without being read. Only the boundary months are rewritten.
    """
    months = transaction.parts(table, start, end)
    boundary_months = {month_key(start)} if start.day > 1 else set()
    outside_range = day_of(table.dated_by) < start
    if end:
        boundary_months.add(month_key(end))
        outside_range |= day_of(table.dated_by) > end
    if boundary_months & months:
        retained = transaction.read(table, boundary_months & months).filter(
            outside_range
        )
        df = retained if df is None else retained.unionByName(df)
    transaction.replace(table, df, months)


def increment_counts(
    transaction: Transaction, table: Table, increments: DataFrame, keys: Sequence[str]
) -> None:
    """Add `increments` to the stored measures of each key, rewriting only the affected months."""
    increments = transaction.hold(increments)
    months = find_matching_partitions(transaction, table, increments)
    measures = [name for name in table.schema.names if name not in keys]
    totals = (
        transaction.read(table, months)
        .unionByName(increments)
        .groupBy(*keys)
        .agg(*sum_columns(*measures))
    )
    transaction.replace(table, totals, months)
