"""Builders for test CRM exports. All users, payments and feed lines are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lectern.functions.dates import date_range
from lectern.sources import schemas

Tables = dict[str, list[tuple]]

SCHEMAS = {
    "raw_users": schemas.STORED_USER,
    "raw_enrollments": schemas.STORED_ENROLLMENT,
    "batch_users": schemas.BATCH_USER,
    "batch_enrollments": schemas.BATCH_ENROLLMENT,
    "user_feed": schemas.FEED_LINE,
    "enrollment_feed": schemas.FEED_LINE,
    "dim_calendar": schemas.CALENDAR_DAY,
    "dim_courses": schemas.COURSE,
    "dim_course_prices": schemas.COURSE_PRICE,
    "dim_source": schemas.SOURCE,
}

at = datetime.fromisoformat
day = date.fromisoformat


def write(output_dir: Path, tables: Tables) -> str:
    """Write each export table as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_small_school_tables() -> Tables:
    users = [
        (1, at("2025-03-31 08:00:00"), 17, 1, 1),
        (2, at("2025-03-31 20:59:59"), 18, 1, 1),
        (3, at("2025-03-31 12:00:00"), 24, 1, 1),
        (4, at("2025-04-06 23:59:59"), 25, 2, 2),  # the last second of a week
        (5, at("2025-04-07 00:00:00"), 34, 2, 3),  # the second source ID labelled "ads"
        (6, at("2025-04-08 10:00:00"), 35, None, 99),  # an unknown source
        (7, at("2025-04-09 10:00:00"), 44, 3, None),
        (8, at("2025-03-30 10:00:00"), 45, 3, 2),  # before the first reported cohort
        (9, at("2025-04-14 10:00:00"), None, 1, 5),
    ]
    enrollments = [
        (1, 1, 1, at("2025-03-31 09:00:00"), "free_trial"),
        (2, 1, 1, at("2025-04-08 09:00:00"), "paid"),
        (3, 1, 2, at("2025-04-08 10:00:00"), "paid"),  # a second payment in one week
        (4, 2, 1, at("2025-04-01 01:00:00"), "paid"),
        (5, 2, 2, at("2025-04-15 09:00:00"), "free_trial"),  # a trial after paying
        (
            6,
            4,
            2,
            at("2025-04-07 00:30:00"),
            "paid",
        ),  # week 1, half an hour after sign-up
        (7, 5, 1, at("2025-04-08 12:00:00"), "paid"),
        (8, 6, 1, at("2025-04-08 11:00:00"), "free_trial"),
        (9, 7, 9, at("2025-04-22 10:00:00"), "paid"),  # an unknown course
        (
            10,
            3,
            3,
            at("2025-05-12 10:00:00"),
            "paid",
        ),  # week 6, after the last dim_calendar date
        (
            11,
            404,
            3,
            at("2025-04-10 10:00:00"),
            "paid",
        ),  # an unknown user and a null course price
        (12, 9, 1, at("2025-04-14 11:00:00"), "unpaid"),
    ]
    return {
        "raw_users": [(*row, row[1].date()) for row in users],
        "raw_enrollments": [(*row, row[3].date()) for row in enrollments],
        "batch_users": [
            (1, day("2025-05-01"), 10, at("2025-05-01 09:00:00"), 30, 1, 2),
            (
                2,
                day("2025-05-01"),
                10,
                at("2025-05-01 09:05:00"),
                31,
                1,
                2,
            ),  # duplicate user ID
            (
                3,
                day("2025-05-01"),
                1,
                at("2025-05-01 10:00:00"),
                None,
                1,
                1,
            ),  # already in raw_users
            (4, day("2025-05-01"), None, at("2025-05-01 11:00:00"), 50, 2, 2),
            (5, day("2025-05-02"), 11, at("2025-05-02 09:00:00"), 20, 2, 1),
        ],
        "batch_enrollments": [
            (1, day("2025-05-01"), 13, 10, 1, at("2025-05-01 09:30:00"), "paid"),
            (
                2,
                day("2025-05-01"),
                14,
                10,
                2,
                at("2025-05-02 00:30:00"),
                "unpaid",
            ),  # past midnight
            (3, day("2025-05-02"), 4, 2, 1, at("2025-04-01 01:00:00"), "refunded"),
        ],
        "dim_calendar": [
            (d,) for d in date_range(day("2025-03-24"), day("2025-05-11"))
        ],
        "dim_courses": [(1, Decimal("100.00")), (2, Decimal("250.50")), (3, None)],
        "dim_source": [
            (1, "ads"),
            (2, "organic"),
            (3, "ads"),
            (4, "referral"),
            (5, "email"),
        ],
    }


def make_dimension_only_tables() -> Tables:
    return {name: rows for name, rows in awkward().items() if name.startswith("dim_")}


# Intentionally malformed and edge-case feed lines. TIME and NUMBER are placeholders for per-table field names.
EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "export paused",
    "{}",
    '[{"id":1}]',
    '{"id":2',
    '{"id":3} trailing',
    '{"id":4}{"id":5}',
    '{"id":6},{"id":7}',
    '{"id":8}]}',
    '{"id":9,}',
    "{'id':10}",
    '{"id":011}',
    '{"id":12,"x":NaN}',
    '{"id":13,"x":"raw\ttab"}',
    '{"id":"14"}',
    '{"id":15.0}',
    '{"id":16e0}',
    '{"id":true}',
    '{"id":null}',
    '{"ID":17}',
    '{"x":{"id":18}}',
    '{"id":9223372036854775807}',
    '{"id":9223372036854775808}',
    '{"id":-9223372036854775808}',
    '{"id":-0}',
    '{"id":"x","id":19}',
    '{"id":20,"id":null}',
    '{"\\u0069d":21}',
    ' \n{ "id" :\t22 ,"x":{"a":1,"a":[2]}}\r\n',
    '{"id":23,"NUMBER":"5"}',
    '{"id":24,"NUMBER":2147483648}',
    '{"id":25,"NUMBER":-2147483648}',
    '{"id":26,"NUMBER":[1]}',
    '{"id":27,"NUMBER":{"a":1,"a":2}}',
    '{"NUMBER":{"a":1,"a":2},"id":28}',
    '{"id":29,"NUMBER":1.5,"NUMBER":null}',
    '{"id":30,"NUMBER":""}',
    '{"id":31,"TIME":"2025-02-29T10:00:00"}',
    '{"id":32,"TIME":"2024-02-29T23:59:59"}',
    '{"id":33,"TIME":"2025-03-09T02:30:00"}',
    '{"id":34,"TIME":"2025-07-16T24:00:00"}',
    '{"id":35,"TIME":"2025-07-16T10:00:60"}',
    '{"id":36,"TIME":"2025-07-16 10:00:00"}',
    '{"id":37,"TIME":"2025-07-16T10:00:00Z"}',
    '{"id":38,"TIME":"2025-07-16T10:00:00\\n"}',
    '{"id":39,"TIME":"2025-7-16T10:00:00"}',
    '{"id":40,"TIME":"0000-01-01T00:00:00"}',
    '{"id":41,"TIME":1752624000}',
    '{"id":42,"TIME":""}',
    '{"id":43,"payment_status":5}',
    '{"id":44,"payment_status":""}',
    '{"id":45,"payment_status":"a \\"b\\"\\n\\\\ \\ud83d\\ude42 оплачено"}',
    '{"id":46,"_seal":[1],"unreadable":"x","items":2}',
    '{"id":47,"NUMBER":{"a":1,"a":2},"NUMBER":3}',
    '{"note":"' + "课程 🙂 " * 5000 + '","NUMBER":7,"id":49}',
    '{"id":48,"NUMBER":[{"a":1,"a":2},5],"x":1}',
]


def awkward(seed: int = 7) -> Tables:
    """Generate a few thousand rows covering the boundary conditions the jobs handle.

    IDs use all 64 bits, and timestamps tie or differ by a microsecond. The data is skewed toward one
    user and one group of duplicates, and the calendar is missing run dates and a full week.
    """
    rng = random.Random(seed)
    choice = rng.choice
    large_id = 2**62
    course_ids = [1, 2, 3, 4, 10, -5, large_id + 1, large_id + 2]
    prices = [
        "10.00",
        "10.00",
        "0.00",
        None,
        "9999999999.99",
        "0.01",
        "249.50",
        "33.33",
    ]
    source_labels = ["ads", "ads", "Ads", "ads ", "", None, "общая", "unused"]
    statuses = ["paid"] * 8 + ["free_trial"] * 6 + ["unpaid"] * 5
    statuses += [None, "", "Paid", " paid ", 'a "b"\n\\ ж']
    dates = [
        "1969-12-31",
        "2000-01-01",
        "2000-01-02",
        "2025-02-28",
        "2025-03-09",
        "2025-03-30",
        "2025-03-31",
    ]
    dates += [
        "2025-04-06",
        "2025-04-07",
        "2025-04-30",
        "2025-05-01",
        "2025-05-14",
        "2025-05-15",
        "2025-05-31",
    ]
    dates += ["2025-06-10", "2025-06-26", "2025-06-27", "2025-07-10"]
    times = ["00:00:00", "02:30:00", "09:14:59.999999", "09:15:00", "23:59:59.999999"]
    delay_minutes = [-1440, -1, 0, 10, 15, 25, 30, 40, 60, 300] + [
        1440 * n for n in (1, 7, 14, 21, 30, 35, 42)
    ]
    batch_dates = [day("2025-05-15"), *date_range(day("2025-07-12"), day("2025-07-15"))]

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def make_timestamp():
        return maybe_null(at(f"{choice(dates)} {choice(times)}"))

    def make_user(user_id):
        age = choice([None, -1, 17, 18, 24, 25, 34, 35, 44, 45, 1994])
        return (
            user_id,
            make_timestamp(),
            age,
            choice([None, 1, 2, large_id]),
            choice([None, 0, 1, 2, 3, 4, 5, 6, 99]),
        )

    def make_enrollment(enrollment_id):
        user = users[0] if rng.random() < 0.35 else choice([*users, *unknown_users])
        delay = timedelta(
            minutes=choice(delay_minutes), microseconds=choice([0, 0, 0, 1, -1])
        )
        enrolled_at = (
            choice([user[1], user[1], make_timestamp()]) or at("2025-04-01 12:00:00")
        ) + delay
        enrolled_at = (
            None if enrolled_at.date() in batch_dates[1:] else maybe_null(enrolled_at)
        )
        return (
            enrollment_id,
            maybe_null(user[0]),
            maybe_null(choice([*course_ids, 77])),
            enrolled_at,
            choice(statuses),
        )

    def make_raw_rows(rows, timestamp_index):
        def make_load_date(row):
            base_date = max(
                (row[timestamp_index] or at("2025-05-15")).date(), day("2025-02-01")
            )
            return base_date + timedelta(days=choice([0, 0, 0, 0, -20, 1, 45]))

        dated_rows = [(*row, make_load_date(row)) for row in rows]
        rows_with_duplicates = (
            dated_rows
            + rng.sample(dated_rows, len(dated_rows) // 10)
            + [dated_rows[-1]] * (len(dated_rows) // 2)
        )
        rng.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def make_batch_rows(make_row, existing_rows, timestamp_index):
        rows = []
        for seq in rng.sample(range(-50, 500), 300):
            batch_date = choice(batch_dates)
            duplicate_row = choice(existing_rows)
            updated_row = make_row(choice(existing_rows)[0])
            row = list(
                choice(
                    [
                        duplicate_row,
                        updated_row,
                        make_row(maybe_null(5000 + rng.randrange(60))),
                    ]
                )
            )
            if rng.random() < 0.4:
                day_offset = timedelta(
                    days=batch_date == day("2025-07-12") and rng.random() < 0.5
                )
                row[timestamp_index] = at(f"{batch_date} {choice(times)}") + day_offset
            rows.append((seq, batch_date, *row))
        return rows

    def make_feed_rows(make_row, schema, time_key, number_key):
        def to_json_line(row):
            return json.dumps(
                dict(zip(schema.names, row)),
                default=lambda t: t.isoformat(timespec="seconds"),
            )

        lines = [
            line and line.replace("TIME", time_key).replace("NUMBER", number_key)
            for line in EDGE_CASE_LINES
        ]
        lines += [
            to_json_line(make_row(choice([100, rng.randrange(100, 160)])))
            for _ in range(150)
        ]
        return list(zip(rng.sample(range(-20, 1000), len(lines)), lines))

    users = [(1, at("2025-03-31 00:00:00"), 30, 1, 1)]
    users += [
        make_user(user_id)
        for user_id in [*range(2, 220), 0, -3, -(2**63), large_id + 1, large_id + 2]
    ]
    unknown_users = [make_user(user_id) for user_id in range(900, 910)]
    enrollments = [
        make_enrollment(enrollment_id)
        for enrollment_id in [*range(-5, 1800), -(2**63), large_id + 1, large_id + 2]
    ]
    enrollments.append((1800, 1, 1, at("2025-05-01 09:15:00"), "paid"))
    missing_dates = {
        *date_range(day("2025-04-14"), day("2025-04-20")),
        day("2025-05-15"),
        day("2025-07-14"),
    }
    return {
        "raw_users": make_raw_rows(users, 1),
        "raw_enrollments": make_raw_rows(enrollments, 3),
        "batch_users": make_batch_rows(make_user, users, 1),
        "batch_enrollments": make_batch_rows(make_enrollment, enrollments, 3),
        "user_feed": make_feed_rows(make_user, schemas.USER, "registered_at", "age"),
        "enrollment_feed": make_feed_rows(
            make_enrollment, schemas.ENROLLMENT, "enrolled_at", "course_id"
        ),
        "dim_calendar": [
            (d,)
            for d in date_range(day("2025-02-26"), day("2025-07-22"))
            if d not in missing_dates
        ],
        "dim_courses": [
            (course_id, price and Decimal(price))
            for course_id, price in zip(course_ids, prices)
        ],
        "dim_source": list(enumerate(source_labels)),
        "dim_course_prices": [
            (
                seq,
                maybe_null(choice([*course_ids[1:], 77])),
                maybe_null(day(choice(dates))),
                price and Decimal(price),
            )
            for seq, price in zip(rng.sample(range(200), 96), prices * 12)
        ],
    }
