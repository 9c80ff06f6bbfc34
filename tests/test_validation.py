"""Validation writes every enrollment exactly once, to either the clean or the quarantine table."""

from collections import defaultdict

from lectern import catalog
from lectern.quality.queries import validate_enrollments
from lectern.quality.validation import CLEAN_ENROLLMENTS, QUARANTINED_ENROLLMENTS
from tests.support.rows import assert_same_rows, run_duckdb_query


def test_removes_duplicates_and_quarantines_invalid_rows_with_all_problems(
    spark, awkward, warehouse
):
    problems_by_id = defaultdict(list)
    for enrollment_id, problem in run_duckdb_query(
        awkward.folder, catalog.load_duckdb_queries()["validate_enrollments"]
    ):
        problems_by_id[enrollment_id].append(problem)
    distinct_rows = run_duckdb_query(
        awkward.folder, "SELECT DISTINCT * FROM raw_enrollments"
    )
    clean_rows = {
        row for row in distinct_rows if problems_by_id[row[0]] in ([], ["repeated"])
    }

    validate_enrollments(spark, awkward.folder, warehouse.root)
    assert_same_rows(warehouse.read(CLEAN_ENROLLMENTS), clean_rows)
    assert_same_rows(
        [
            (*row[:-1], sorted(row.problems))
            for row in warehouse.read(QUARANTINED_ENROLLMENTS).collect()
        ],
        [
            (*row, sorted(problems_by_id[row[0]]))
            for row in distinct_rows
            if row not in clean_rows
        ],
    )
