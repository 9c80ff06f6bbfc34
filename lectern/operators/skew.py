"""Joins and ordered scans that stay spread out when one key holds a large share of the rows.

A group account can own a third of all enrollments, and a retried insert can repeat one row as often.
Each operator here first draws a few rows per shuffle partition to learn where the rows crowd, and then
splits every key into about as many parts as it has drawn rows. The draw only decides which task
handles a row. Every row is processed, and results are exact whichever rows were drawn.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from lectern.operators.joins import join_null_safe
from lectern.session import materialize, shuffle_partitions

SAMPLES_PER_PARTITION = 32
# Every table broadcast in this module has at most two entries per probe.
MAX_PROBES = 250_000


def _max_sample_size(rows: DataFrame) -> int:
    return min(
        2 * SAMPLES_PER_PARTITION * shuffle_partitions(rows.sparkSession) - 1,
        MAX_PROBES,
    )


def _sample_rows(rows: DataFrame) -> DataFrame:
    """A checked number of random rows, written down so that every task and retry sees the same ones."""
    most = _max_sample_size(rows)
    fraction = min(1.0, most / 2 / max(rows.count(), 1))
    while (
        probes := materialize(rows.sample(fraction, seed=0).distinct())
    ).count() > most:
        fraction /= 2
    return probes


def _deduplicate_sampled_rows(
    rows: DataFrame, probes: DataFrame, identity: str
) -> DataFrame:
    """Reduce each probed row to one copy before the shuffle. A row with many copies is among them."""
    return rows.join(
        broadcast(probes.select(identity)), identity, "left_anti"
    ).unionByName(probes)


def _drop_adjacent_duplicates(
    rows: DataFrame, window: WindowSpec, identity: str
) -> DataFrame:
    """Drop the remaining copies, which `window` sorts next to each other, without another shuffle."""
    repeats = lag(identity).over(window).eqNullSafe(col(identity))
    return rows.withColumn("_repeats", repeats).filter("NOT _repeats").drop("_repeats")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    identity: str,
    how: str,
    distinct: bool = True,
    probe_pool: DataFrame | None = None,
) -> DataFrame:
    """Join each distinct fact to the one `lookup` row with its key.

    Facts with the same `identity`, which is never null, are copies, and so are lookup rows with the
    same key. A crowded key's facts are dealt to several tasks, each with its own copy of the lookup
    row. In a right join such a row can therefore also come out unmatched, so aggregate by key after it.
    Where copies do no harm, turning `distinct` off lets some through and saves a sort.

    The draw takes two passes over the facts. Where even counting them is costly, as in a micro-batch,
    give a stored random share of them as `probe_pool`, and the probes are drawn from that.
    """
    probes = _sample_rows(facts if probe_pool is None else probe_pool)
    crowds = broadcast(probes.groupBy(key).agg(count("*").cast("int").alias("_probes")))
    salts = coalesce("_probes", lit(1))

    dealt = join_null_safe(
        _deduplicate_sampled_rows(facts, probes, identity), crowds, [key], "left"
    )
    dealt = dealt.select(*facts.columns, pmod(F.hash(identity), salts).alias("_salt"))
    if distinct:
        dealt = _drop_adjacent_duplicates(
            dealt, Window.partitionBy(key, "_salt").orderBy(identity), identity
        )

    every_salt = explode(sequence(lit(0), salts - 1)).alias("_salt")
    copied = lookup.join(crowds, key, "left").select(*lookup.columns, every_salt)
    return dealt.join(copied.dropDuplicates([key, "_salt"]), [key, "_salt"], how).drop(
        "_salt"
    )


def _split_groups_by_range(
    rows: DataFrame, probes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Cut each group at its probes: add `_slice`, which rises with `order`, and `_is_cut`."""
    position = f"struct({', '.join(order)})"
    cuts = probes.groupBy(*keys).agg(
        expr(f"sort_array(collect_list({position}))").alias("_cuts")
    )
    sliced = join_null_safe(rows, broadcast(cuts), keys, "left").withColumn(
        "_slice", lit(0)
    )
    # A binary search for the number of cuts before the row, unrolled so that it is compiled.
    for bit in reversed(range(_max_sample_size(rows).bit_length())):
        passed = f"get(_cuts, _slice + {2**bit - 1}) < {position}"
        sliced = sliced.withColumn(
            "_slice", expr(f"_slice + if({passed}, {2**bit}, 0)")
        )
    return sliced.withColumn("_is_cut", isnotnull("_cuts")).drop("_cuts")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_preceding_value(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(_preceding_frame(window))


class _NeighborSearch(NamedTuple):
    """A value to look for, the sort that passes it first, and the aggregate that finds the last passed."""

    name: str
    value: Column
    direction: Callable[[str], Column]
    outermost: Callable[[Column, Column], Column]


def _get_cross_slice_neighbors(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    searches: Sequence[_NeighborSearch],
) -> DataFrame:
    """For each slice of the groups that were cut, the nearest values in the group's other slices."""
    edges, handed = [], []
    for name, value, direction, outermost in searches:
        edges.append(
            outermost(value, when(value.isNotNull(), struct(*order))).alias(name)
        )
        among_slices = Window.partitionBy(*keys).orderBy(direction("_slice"))
        handed.append(
            _last_preceding_value(col(name), among_slices).alias(f"_handed_{name}")
        )
    return (
        sliced.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(*edges)
        .select(*keys, "_slice", *handed)
    )


def with_neighbor_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add to each row the nearest non-null values among the rows of its group `before` and `after` it.

    This is `lag` or `lead` for a value that is never null, and an as-of join for one that often is.
    No column of `order` is null, and its last one identifies a row: copies come out once. `rows` is read
    once and stored, so select only the columns that are needed.
    """
    rows = materialize(rows)
    searches = [
        _NeighborSearch(name, value, asc, max_by)
        for name, value in (before or {}).items()
    ]
    searches += [
        _NeighborSearch(name, value, desc, min_by)
        for name, value in (after or {}).items()
    ]
    probes, identity = _sample_rows(rows), order[-1]
    sliced = _split_groups_by_range(
        _deduplicate_sampled_rows(rows, probes, identity), probes, keys, order
    )

    def in_slice(search: _NeighborSearch) -> WindowSpec:
        return Window.partitionBy(*keys, "_slice").orderBy(
            *map(search.direction, order)
        )

    # A value is found within the row's own slice, or else handed on from the edge of another.
    found = _drop_adjacent_duplicates(sliced, in_slice(searches[0]), identity)
    for search in searches:
        found = found.withColumn(
            search.name, _last_preceding_value(search.value, in_slice(search))
        )
    handed = _get_cross_slice_neighbors(sliced, keys, order, searches)
    joined = join_null_safe(found, broadcast(handed), [*keys, "_slice"], "left")
    values = [
        coalesce(search.name, f"_handed_{search.name}").alias(search.name)
        for search in searches
    ]
    return joined.select(*rows.columns, *values)


def total_before(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], amount: Column
) -> DataFrame:
    """Add `total_before`, the sum of `amount` over the earlier rows of the group.

    `order` must be unique within a group. An amount of 1 numbers the rows from 0.
    """
    sliced = _split_groups_by_range(rows, _sample_rows(rows), keys, order)
    subtotals = (
        sliced.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(F.sum(amount).alias("_subtotal"))
    )
    passed_slices = _preceding_frame(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = subtotals.select(
        *keys, "_slice", F.sum("_subtotal").over(passed_slices).alias("_offset")
    )

    in_slice = _preceding_frame(Window.partitionBy(*keys, "_slice").orderBy(*order))
    summed = sliced.withColumn("_in_slice", F.sum(amount).over(in_slice))
    joined = join_null_safe(summed, broadcast(offsets), [*keys, "_slice"], "left")
    total = coalesce("_offset", lit(0)) + coalesce("_in_slice", lit(0))
    return joined.select(*rows.columns, total.alias("total_before"))
