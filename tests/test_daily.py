"""Test the daily job and its CLI."""

from itertools import count

import pytest

from lectern import cli
from lectern.plans import backfill, queries
from lectern.sources import layout
from lectern.sources.warehouse import Warehouse
from lectern.streaming.marts import LIVE_REGISTRATION
from tests.support.exports import at, day
from tests.support.rows import assert_same_rows, to_multiset
from tests.support.school_marts import EXPECTED_REGISTRATION


def read_layer_contents(warehouse: Warehouse, layer: str = "") -> dict:
    tables = [table for table in layout.CORE_TABLES if table.name.startswith(layer)]
    return {table.name: to_multiset(warehouse.read(table)) for table in tables}


def test_cli_stream_processes_all_available_data(school, warehouse, tmp_path):
    school.users.write.parquet(str(tmp_path / "inbox" / "users"))
    cli.main(
        [
            "import",
            "--warehouse",
            warehouse.root,
            "--data",
            school.folder,
            "--dimensions-only",
        ]
    )
    path_args = ["--warehouse", warehouse.root, "--inbox", str(tmp_path / "inbox")]
    cli.main(["stream", "registration", *path_args, "--day", "2025-05-01"])
    assert_same_rows(warehouse.read(LIVE_REGISTRATION), EXPECTED_REGISTRATION)
