"""Exact decimal ratios and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, nanvl, try_divide
from pyspark.sql.types import DecimalType

PRICE = DecimalType(12, 2)
MONEY = DecimalType(22, 2)
RATIO = DecimalType(24, 3)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def safe_ratio(
    numerator: Column | str, denominator: Column | str, result_type: DecimalType = RATIO
) -> Column:
    """Return `numerator / denominator` rounded half up, or null when `denominator` is 0.

    Uses decimal division because floats can round ties incorrectly: 201/400 must give 0.503, not 0.502.
    """
    return try_divide(
        _to_column(numerator).cast(MONEY), _to_column(denominator).cast(MONEY)
    ).cast(result_type)


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the `MONEY` type used by the marts, replacing null with 0."""
    return coalesce(_to_column(amount), lit(0)).cast(MONEY)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def float_or_null(value: Column | str) -> Column:
    """Cast a number to double for dashboards, replacing NaN with null."""
    return nanvl(_to_column(value).cast("double"), lit(None).cast("double"))


def float_or_zero(value: Column | str, scale: int = RATIO.scale) -> Column:
    """Cast a number to double and round to `scale` decimal places, replacing null and NaN with 0."""
    return bround(coalesce(float_or_null(value), lit(0.0)), scale)
