"""Warehouse writes are atomic, isolated and limited to the affected month partitions."""

import shutil
from pathlib import Path

import pytest

from lectern.operators.merge import increment_counts, replace_keys, replace_date_range
from lectern.plans.maintenance import delete_window
from lectern.sources.schemas import BIGINT, DATE, columns
from lectern.sources.warehouse import (
    RANGE_KEYS,
    ConcurrentModificationError,
    Table,
    Warehouse,
)
from tests.support.exports import day
from tests.support.rows import (
    assert_same_rows,
    list_parquet_files,
    with_read_failure,
    create_df,
)

PARTITIONED_TABLE = Table(
    "test.dated", columns(date=DATE, n=BIGINT), dated_by="date", order=("date",)
)
UNPARTITIONED_TABLE = Table("test.plain", PARTITIONED_TABLE.schema)
JUNE_5 = day("2025-06-05")
JULY_1 = day("2025-07-01")
ROWS = [
    (None, 0),
    (day("2025-03-31"), 1),
    (day("2025-04-10"), 2),
    (day("2025-04-20"), 3),
    (JUNE_5, 4),
]


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, PARTITIONED_TABLE.schema, values)


@pytest.fixture
def filled(warehouse, rows):
    warehouse.replace(PARTITIONED_TABLE, rows(*ROWS))
    return warehouse


def list_month_files(warehouse: Warehouse, month_key: int) -> set[str]:
    return set(warehouse.snapshot().read(PARTITIONED_TABLE, {month_key}).inputFiles())


def test_unwritten_table_is_empty(warehouse):
    assert (
        warehouse.read(PARTITIONED_TABLE).schema,
        warehouse.read(PARTITIONED_TABLE).count(),
    ) == (PARTITIONED_TABLE.schema, 0)


def test_replace_overwrites_all_rows_and_matches_columns_by_name(spark, filled, rows):
    filled.replace(PARTITIONED_TABLE, rows((day("2024-01-01"), 9)).select("n", "date"))
    assert_same_rows(
        Warehouse(spark, filled.root).read(PARTITIONED_TABLE), [(day("2024-01-01"), 9)]
    )


def test_replace_can_read_from_target_table(filled):
    assert_same_rows(
        filled.replace(
            PARTITIONED_TABLE, filled.read(PARTITIONED_TABLE).filter("n < 2")
        ),
        ROWS[:2],
    )


def test_failed_write_rolls_back_entire_transaction(filled, rows):
    with pytest.raises(
        Exception, match="task lost"
    ), filled.transaction() as transaction:
        transaction.append(UNPARTITIONED_TABLE, rows(*ROWS))
        transaction.replace(
            PARTITIONED_TABLE, with_read_failure(transaction.read(PARTITIONED_TABLE))
        )
        transaction.mark("job", 1)
    assert_same_rows(filled.read(PARTITIONED_TABLE), ROWS)
    assert (filled.read(UNPARTITIONED_TABLE).count(), filled.snapshot().marks) == (
        0,
        {},
    )


def test_concurrent_writes_conflict_only_on_same_table(spark, filled, rows):
    concurrent_writer = Warehouse(spark, filled.root)
    with filled.transaction() as transaction:
        transaction.append(PARTITIONED_TABLE, rows(ROWS[0]))
        concurrent_writer.replace(UNPARTITIONED_TABLE, rows(ROWS[1]))
    assert (
        filled.read(PARTITIONED_TABLE).count(),
        filled.read(UNPARTITIONED_TABLE).count(),
    ) == (6, 1)
    with pytest.raises(
        ConcurrentModificationError
    ), filled.transaction() as transaction:
        transaction.append(UNPARTITIONED_TABLE, rows(ROWS[0]))
        concurrent_writer.replace(UNPARTITIONED_TABLE, rows(ROWS[2]))
    assert_same_rows(filled.read(UNPARTITIONED_TABLE), [ROWS[2]])


def test_read_period_prunes_partitions(filled):
    april_df = filled.snapshot().read_period(
        PARTITIONED_TABLE, day("2025-04-15"), day("2025-05-31")
    )
    assert set(april_df.inputFiles()) == list_month_files(filled, 202504)
    assert_same_rows(april_df, [ROWS[3]])


def test_replace_date_range_preserves_other_rows_in_boundary_partitions(filled, rows):
    march_files = list_month_files(filled, 202503)
    with filled.transaction() as transaction:
        replace_date_range(
            transaction,
            PARTITIONED_TABLE,
            rows((day("2025-05-01"), 7)),
            day("2025-04-15"),
            day("2025-06-04"),
        )
    assert_same_rows(
        filled.read(PARTITIONED_TABLE), [*ROWS[:3], (day("2025-05-01"), 7), ROWS[4]]
    )
    assert list_month_files(filled, 202503) == march_files


def test_replace_keys_rewrites_only_partitions_with_deleted_rows(filled, rows):
    june_files = list_month_files(filled, 202506)
    with filled.transaction() as transaction:
        updates_df = transaction.hold(
            rows((day("2025-06-06"), 0), (day("2025-06-07"), 2))
        )
        replace_keys(transaction, PARTITIONED_TABLE, updates_df.select("n"), updates_df)
    assert_same_rows(
        filled.read(PARTITIONED_TABLE),
        [ROWS[1], *ROWS[3:], (day("2025-06-06"), 0), (day("2025-06-07"), 2)],
    )
    assert list_month_files(filled, 202506) > june_files


def test_increment_counts_updates_existing_keys_and_inserts_new_keys(filled, rows):
    march_files = list_month_files(filled, 202503)
    with filled.transaction() as transaction:
        increment_counts(
            transaction,
            PARTITIONED_TABLE,
            rows((None, 5), (JUNE_5, 1), (JULY_1, 1)),
            ["date"],
        )
    assert_same_rows(
        filled.read(PARTITIONED_TABLE),
        [(None, 5), *ROWS[1:4], (JUNE_5, 5), (JULY_1, 1)],
    )
    assert list_month_files(filled, 202503) == march_files


def test_compacting_fragmented_partitions_preserves_rows(filled, rows):
    march_files = list_month_files(filled, 202503)
    for _ in range(3):
        with filled.transaction() as transaction:
            transaction.append(PARTITIONED_TABLE, rows(ROWS[4]))
            transaction.merge_crowded_parts(most_folders=3)
    assert_same_rows(filled.read(PARTITIONED_TABLE), ROWS + 3 * [ROWS[4]])
    assert len({Path(file).parent for file in list_month_files(filled, 202506)}) == 2
    assert list_month_files(filled, 202503) == march_files


def test_delete_window_removes_files_from_current_run(spark, filled):
    for _ in range(2):
        delete_window(filled, PARTITIONED_TABLE, as_of=day("2025-06-15"))
        assert_same_rows(filled.read(PARTITIONED_TABLE), ROWS[:2])
    assert_same_rows(
        spark.read.parquet(*map(str, list_parquet_files(filled.root))), ROWS[:2]
    )


def test_replaced_folders_stay_readable_during_grace_period(filled, rows):
    stale_df = filled.read(PARTITIONED_TABLE)
    filled.replace(PARTITIONED_TABLE, rows(ROWS[0]))
    filled.discard_replaced(grace_seconds=600)
    assert_same_rows(stale_df, ROWS)
    filled.discard_replaced()
    assert len(list_parquet_files(filled.root)) == 1


def test_reopened_warehouse_completes_delete_interrupted_after_commit(spark, filled):
    with filled.transaction() as transaction:
        replace_date_range(transaction, PARTITIONED_TABLE, None, day("2025-04-01"))
    active_files = set(filled.read(PARTITIONED_TABLE).inputFiles())
    assert (
        delete_window(
            Warehouse(spark, filled.root), PARTITIONED_TABLE, as_of=day("2025-06-15")
        )
        == []
    )
    assert {
        f"file://{file}" for file in list_parquet_files(filled.root)
    } == active_files


def test_files_from_previous_run_are_reported_but_not_removed(spark, filled, tmp_path):
    copied_warehouse = Warehouse(
        spark, shutil.copytree(filled.root, tmp_path / "written_by_another_run")
    )
    files_before = list_parquet_files(copied_warehouse.root)
    unreferenced_dirs = delete_window(
        copied_warehouse, PARTITIONED_TABLE, as_of=day("2025-06-15")
    )
    assert_same_rows(copied_warehouse.read(PARTITIONED_TABLE), ROWS[:2])
    assert list_parquet_files(copied_warehouse.root) == files_before
    assert unreferenced_dirs == copied_warehouse.unused_folders()
    assert [Path(path).name for path in unreferenced_dirs] == [
        "month_key=202504",
        "month_key=202506",
    ]


def test_small_partition_is_written_as_one_file_regardless_of_task_count(
    spark, warehouse
):
    table = Table("test.unordered", PARTITIONED_TABLE.schema, dated_by="date")
    dates_df = spark.range(5000).selectExpr(
        "date_add(DATE '2025-01-01', int(id % 365)) AS date", "id AS n"
    )
    assert len(warehouse.replace(table, dates_df.repartition(64)).inputFiles()) == 12


def test_fragmented_key_ranges_are_compacted_incrementally(spark, warehouse):
    table = Table("test.keyed", columns(id=BIGINT), keyed_by="id")
    for _ in range(9):
        files_before = set(warehouse.read(table).inputFiles())
        with warehouse.transaction() as transaction:
            transaction.append(
                table, spark.range(-4 * RANGE_KEYS, 4 * RANGE_KEYS, RANGE_KEYS)
            )
            transaction.merge_crowded_parts(most_folders=6)
        files_after = set(warehouse.read(table).inputFiles())
        assert len(files_before - files_after) <= 3 * 7 and len(files_after) <= 8 * 6
    assert warehouse.read(table).count() == 72


def test_materialized_results_are_deleted_when_transaction_ends(warehouse, rows):
    with warehouse.transaction() as transaction:
        temp_file = Path(
            transaction.hold(rows(*ROWS)).inputFiles()[0].removeprefix("file:")
        )
        assert temp_file.exists()
    assert not temp_file.parent.exists()
