"""Verify feed parsing against Python's standard JSON parser."""

import json
import re
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from lectern.sources import schemas
from lectern.sources.json_lines import parse_feed, read_json_lines
from lectern.streaming.queries import stream_enrollment_feed
from tests.support.rows import assert_same_rows, create_df, run_duckdb_query


def _reject_json_constant(constant):
    raise ValueError(constant)


def _parse_typed_value(value, data_type):
    if value is None:
        return None
    if data_type == schemas.STRING and isinstance(value, str):
        return value
    if data_type == schemas.TIME and re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", str(value), re.ASCII
    ):
        return datetime.strptime(value, "%Y-%m-%dT%H:%M:%S")
    limit = {schemas.BIGINT: 2**63, schemas.INT: 2**31}.get(data_type)
    if limit and type(value) is int and -limit <= value < limit:
        return value
    raise ValueError(value)


def parse_line(payload, schema) -> tuple[str | None, tuple]:
    """Parse a feed line and return its error code (None if valid) and field values."""
    error_code = "malformed"
    try:
        record = json.loads(payload or "", parse_constant=_reject_json_constant)
        if isinstance(record, dict):
            error_code = "bad_id"
            if _parse_typed_value(record.get("id"), schemas.BIGINT) is not None:
                error_code = "bad_field"
                return None, tuple(
                    _parse_typed_value(record.get(field.name), field.dataType)
                    for field in schema
                )
    except ValueError:
        pass
    return error_code, (None,) * len(schema)


def test_enrollment_feed_keeps_first_valid_line_per_id(spark, data_dir):
    expected = {}
    for line_no, payload in run_duckdb_query(
        data_dir, "FROM enrollment_feed ORDER BY line_no"
    ):
        error_code, values = parse_line(payload, schemas.ENROLLMENT)
        if not error_code:
            expected.setdefault(values[0], (*values, line_no))
    assert_same_rows(stream_enrollment_feed(spark, data_dir), expected.values())


# A synthetic line that the test corrupts by deleting substrings and inserting JSON tokens.
VALID_LINE = '{"id":12,"user_id":-3,"enrolled_at":"2025-07-16T09:30:00","payment_status":"a","x":[{"id":1}]}'
TOKENS = [
    "",
    " ",
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"',
    "\\",
    "0",
    ".5",
    "e1",
    "null",
    '"id":',
    ',"id":7',
    "é",
]
EDIT_STRATEGY = st.tuples(
    st.integers(0, len(VALID_LINE)), st.integers(0, 4), st.sampled_from(TOKENS)
)
CORRUPTION_STRATEGY = st.lists(EDIT_STRATEGY, max_size=3)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=HealthCheck,
)
@given(st.lists(CORRUPTION_STRATEGY, min_size=150, max_size=150))
def test_parse_feed_matches_python_on_corrupted_lines(spark, corruptions):
    lines = []
    for line_no, edits in enumerate(corruptions):
        line = VALID_LINE
        for start, length, token in edits:
            line = line[:start] + token + line[start + length :]
        lines.append((line_no, line))
    expected = [
        (line_no, *parse_line(line, schemas.ENROLLMENT)) for line_no, line in lines
    ]
    parsed_df = parse_feed(
        create_df(spark, schemas.FEED_LINE, lines), schemas.ENROLLMENT
    ).drop("payload")
    assert_same_rows(
        parsed_df,
        [(line_no, *values, error_code) for line_no, error_code, values in expected],
    )


def test_parse_feed_handles_lines_exceeding_default_parser_limits(spark):
    # Synthetic lines; the last four are intentionally malformed.
    digits = "9" * 5000
    nested_array = "[" * 50_000 + "]" * 50_000
    outcomes = {
        f'{{"id":1,"x":{digits},"payment_status":"]\\"é"}}': (1, ']"é', None),
        f'{{"x":{nested_array},"id":2,"y":0.{digits}}} ': (2, None, None),
        f'{{"{digits * 11}":{{"id":0}},"id":3}}': (3, None, None),
        f'{{"id":{digits}}}': (None, None, "bad_id"),
        f'{{"id":4,"user_id":{nested_array}}}': (None, None, "bad_field"),
        f'{{"id":5,"x":{nested_array}]}}': (None, None, "malformed"),
        f'{{"id":6,"x":[{digits},NaN]}}': (None, None, "malformed"),
        f'{{"id":7,"x":{digits}}}{{}}': (None, None, "malformed"),
        f'[{{"id":8,"x":{digits}}}]': (None, None, "malformed"),
    }
    parsed_df = parse_feed(
        create_df(spark, schemas.FEED_LINE, enumerate(outcomes)), schemas.ENROLLMENT
    )
    expected = [(*outcome, outcome[2] and line) for line, outcome in outcomes.items()]
    assert_same_rows(
        parsed_df.select("id", "payment_status", "problem", "payload"), expected
    )


def test_corrupt_staging_file_raises_instead_of_dropping_data(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "part.json").write_text(
        '{"calendar_date":"2025-01-01"}\n{"calendar_da\n'
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_json_lines(spark, str(tmp_path), schemas.CALENDAR_DAY).collect()
