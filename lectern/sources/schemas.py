"""Explicit schemas for the CRM source data. Readers never use schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lectern.functions.numbers import PRICE

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the columns given as keywords."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


USER = columns(id=BIGINT, registered_at=TIME, age=INT, city_id=BIGINT, source_id=BIGINT)
ENROLLMENT = columns(
    id=BIGINT, user_id=BIGINT, course_id=BIGINT, enrolled_at=TIME, payment_status=STRING
)

STORED_USER = columns(USER, load_date=DATE)
STORED_ENROLLMENT = columns(ENROLLMENT, load_date=DATE)

BATCH_POSITION = columns(seq=BIGINT, batch_date=DATE)
BATCH_USER = columns(BATCH_POSITION, USER)
BATCH_ENROLLMENT = columns(BATCH_POSITION, ENROLLMENT)

# Sort keys that order batch rows by arrival.
ARRIVAL_ORDER = ("batch_date", "seq")

FEED_LINE = columns(line_no=BIGINT, payload=STRING)

CALENDAR_DAY = columns(calendar_date=DATE)
COURSE = columns(id=BIGINT, price=PRICE)
COURSE_PRICE = columns(seq=BIGINT, course_id=BIGINT, valid_from=DATE, price=PRICE)
SOURCE = columns(id=BIGINT, source=STRING)
