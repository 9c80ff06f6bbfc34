"""Default run dates for the built-in queries.

Jobs never read the system clock. The run date is always an argument, so any run can be repeated or backfilled.
"""

from datetime import date

RUN_DAY = date(2025, 7, 15)
PREVIOUS_RUN_DAY = date(2025, 5, 15)

# Cutoff dates for replaying history as a sequence of incremental loads.
LOAD_DAYS = (PREVIOUS_RUN_DAY, date(2025, 6, 15), RUN_DAY)

# The last day for which the raw tables are complete.
LAST_OBSERVED_DAY = date(2025, 7, 10)
