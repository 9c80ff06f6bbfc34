"""Expected registration and payments mart rows for the small school dataset, calculated by hand."""

from decimal import Decimal

from lectern.functions.dates import date_range
from tests.support.exports import day

EXPECTED_REGISTRATION = [
    (day("2025-03-30"), 3, 2, "45+", 1),
    (day("2025-03-31"), 1, 1, "<18", 1),
    (day("2025-03-31"), 1, 1, "18-24", 2),
    (day("2025-04-06"), 2, 2, "25-34", 1),
    (day("2025-04-07"), 2, 3, "25-34", 1),
    (day("2025-04-08"), None, 99, "35-44", 1),
    (day("2025-04-09"), 3, None, "35-44", 1),
    (day("2025-04-14"), 1, 5, "Unknown", 1),
]
_PAID_DAYS = [
    (day("2025-04-01"), 1, 1, Decimal("100.00")),
    (day("2025-04-07"), 2, 1, Decimal("250.50")),
    (day("2025-04-08"), 1, 2, Decimal("200.00")),
    (day("2025-04-08"), 2, 1, Decimal("250.50")),
    (day("2025-04-10"), 3, 1, 0),
    (day("2025-04-22"), 9, 1, 0),
]
_EMPTY_DAYS = set(date_range(day("2025-03-24"), day("2025-05-11"))) - {
    row[0] for row in _PAID_DAYS
}
EXPECTED_PAYMENTS = _PAID_DAYS + [
    (calendar_date, None, 0, 0) for calendar_date in _EMPTY_DAYS
]
