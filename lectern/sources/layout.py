"""Definitions of the core warehouse tables.

`raw` holds the ingested CRM data, `dim` the dimensions, `cdm` the marts and `bi` their serving copies.
"""

from lectern.functions.numbers import MONEY, RATIO
from lectern.sources import schemas
from lectern.sources.schemas import BIGINT, DATE, DOUBLE, INT, STRING, columns
from lectern.sources.warehouse import Table

# Retention tracks each cohort from week 0 (the cohort week) through this week number.
RETENTION_HORIZON = 5
RETENTION_WEEKS = tuple(f"week_{week}" for week in range(RETENTION_HORIZON + 1))
FUNNEL_RATIOS = ("cv_from_prev", "cv_from_reg")

_REGISTRATION = columns(
    date=DATE, city_id=BIGINT, source_id=BIGINT, age_group=STRING, users_count=BIGINT
)
_PAYMENTS = columns(
    date=DATE, course_id=BIGINT, successful_payments=BIGINT, revenue=MONEY
)
_FUNNEL_STEP = columns(
    source=STRING, step_number=INT, funnel_step=STRING, users_count=BIGINT
)
_FUNNEL_ORDER = ("source", "step_number")

RAW_USERS = Table("raw.users", schemas.STORED_USER, dated_by="registered_at")
RAW_ENROLLMENTS = Table(
    "raw.enrollments", schemas.STORED_ENROLLMENT, dated_by="enrolled_at"
)

DIM_CALENDAR = Table("dim.calendar", schemas.CALENDAR_DAY)
DIM_COURSES = Table("dim.courses", schemas.COURSE)
DIM_SOURCE = Table("dim.source", schemas.SOURCE)

ROW_COUNTS = Table(
    "cdm.raw_table_row_counts",
    columns(id=INT, users_row_count=BIGINT, enrollments_row_count=BIGINT),
)

CDM_REGISTRATION = Table(
    "cdm.registration", _REGISTRATION, dated_by="date", order=("date",)
)
CDM_PAYMENTS = Table("cdm.payments", _PAYMENTS, dated_by="date", order=("date",))
CDM_FUNNEL = Table(
    "cdm.funnel",
    columns(_FUNNEL_STEP, **dict.fromkeys(FUNNEL_RATIOS, RATIO)),
    order=_FUNNEL_ORDER,
)
CDM_RETENTION = Table(
    "cdm.retention",
    columns(cohort_week=DATE, **dict.fromkeys(RETENTION_WEEKS, RATIO)),
    order=("cohort_week",),
)

BI_REGISTRATION = Table(
    "bi.registration", _REGISTRATION, dated_by="date", order=("date",)
)
BI_PAYMENTS = Table("bi.payments", _PAYMENTS, dated_by="date", order=("date",))
BI_FUNNEL = Table(
    "bi.funnel",
    columns(_FUNNEL_STEP, **dict.fromkeys(FUNNEL_RATIOS, DOUBLE)),
    order=_FUNNEL_ORDER,
)
BI_RETENTION = Table(
    "bi.retention",
    columns(cohort_week=DATE, **dict.fromkeys(RETENTION_WEEKS, DOUBLE)),
    order=("cohort_week",),
)

RAW_TABLES = (RAW_USERS, RAW_ENROLLMENTS)
DIMENSIONS = (DIM_CALENDAR, DIM_COURSES, DIM_SOURCE)
MARTS = (CDM_REGISTRATION, CDM_PAYMENTS, CDM_FUNNEL, CDM_RETENTION)
SERVING_TABLES = (BI_REGISTRATION, BI_PAYMENTS, BI_FUNNEL, BI_RETENTION)
CORE_TABLES = (*RAW_TABLES, *DIMENSIONS, ROW_COUNTS, *MARTS, *SERVING_TABLES)
