"""The school's business definitions: payment statuses and age bands."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull, when

# Payment statuses as stored in the CRM. Matching is exact and case-sensitive: 'Paid' is not a payment.
PAID = "paid"
FREE_TRIAL = "free_trial"
UNPAID = "unpaid"
STATUSES = (PAID, FREE_TRIAL, UNPAID)

# Age bands with their inclusive upper bounds, followed by the open-ended band and the band for null ages.
AGE_BANDS = (("<18", 17), ("18-24", 24), ("25-34", 34), ("35-44", 44))
OLDEST_BAND = "45+"
UNKNOWN_BAND = "Unknown"


def has_status(*statuses: str) -> Column:
    """Return whether an enrollment has one of the given statuses, or null if its status is null."""
    return col("payment_status").isin(*statuses)


def age_band(age_col: str = "age") -> Column:
    """Map an age to its band label. Implausible ages get no special handling."""
    band = when(isnull(age_col), UNKNOWN_BAND)
    for label, max_age in AGE_BANDS:
        band = band.when(col(age_col) <= max_age, label)
    return band.otherwise(OLDEST_BAND)


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null. Unlike `dropna`, this is pushed down to the file scan."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
