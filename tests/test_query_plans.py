"""Test that physical plans avoid unnecessary scans and results do not depend on the join strategy."""

import re

import pytest

from lectern import catalog
from lectern.marts.retention import build_retention
from lectern.operators import joins
from lectern.reports.courses import course_copurchases, extract_transitions
from tests.support.rows import assert_same_rows, get_physical_plan, run_duckdb_query


def parse_table_scans(plan: str, table: str) -> list[tuple[str, list[str]]]:
    """Return the pushed filters and the columns read for each scan of a table."""
    matches = re.findall(
        rf"/{table}\.parquet\]\n(PushedFilters: .*\n)?ReadSchema: struct<(.*)>", plan
    )
    return [(filters, re.findall(r"(\w+):", schema)) for filters, schema in matches]


def test_course_copurchases_uses_no_python_udfs(school):
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(course_copurchases(school.enrollments, school.courses)),
    )


def test_extract_transitions_does_not_rescan_source(school):
    assert (
        parse_table_scans(
            get_physical_plan(extract_transitions(school.enrollments)),
            "raw_enrollments",
        )
        == []
    )


@pytest.mark.parametrize(
    "name",
    ["enrollment_facts", "stream_lapsed_trials"],
)
def test_results_match_duckdb_when_no_table_is_small_enough_to_broadcast(
    awkward, fixed_plans, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    result_df = catalog.queries()[name](awkward.spark, awkward.folder)
    assert_same_rows(
        result_df, run_duckdb_query(awkward.folder, catalog.load_duckdb_queries()[name])
    )
