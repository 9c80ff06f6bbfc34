"""Deterministic group assignment, sampling, timestamp masking and daily quotas for users."""

import math
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    sin,
)

from lectern.functions.crm import all_not_null
from lectern.functions.dates import day_of, days_between
from lectern.functions.draws import (
    DEFAULT_SEED,
    uniform,
    weighted_choice,
    uniform_to_int,
)
from lectern.operators.dimensions import calendar_days
from lectern.operators.users import distinct_users

# Group numbers and their weights.
GROUP_WEIGHTS = {1: 3, 2: 3, 3: 1, 4: 1, 5: 1}

# Sampling probability for today's sign-ups, its decay per day since sign-up, and the per-user noise.
BASE_SAMPLE_PROBABILITY = 0.5
PROBABILITY_DECAY_PER_DAY = 0.3 / 60
PROBABILITY_NOISE = 0.1

# Ranges for masked timestamps: seconds since midnight, and minutes after the original timestamp.
DAYTIME_SECONDS = (8 * 3600, 21 * 3600 - 1)
JITTER_RANGE_MINUTES = (10, 300)

# Over each cycle the daily quota ramps linearly from its lowest to its highest level, plus two sine periods.
CYCLE_DAYS = 60
OSCILLATIONS_PER_CYCLE = 2
QUOTA_LEVELS = (4, 8)
QUOTA_AMPLITUDE = 1.5


def weighted_groups(
    users: DataFrame,
    weights: Mapping[int, float] = GROUP_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each user to one group by weight. The assignment depends only on the user id and seed."""
    group = weighted_choice(uniform("user_id", "group", seed), weights)
    return distinct_users(users, "source_id").withColumn("group_no", group)


def recency_sample(
    users: DataFrame, today: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample users with a probability that decays with the number of days since sign-up."""
    day_offset = days_between(today, "registered_at")
    noise = (2 * uniform("id", "noise", seed) - 1) * PROBABILITY_NOISE
    sampled = users.filter(
        uniform("id", "sample", seed)
        < BASE_SAMPLE_PROBABILITY + PROBABILITY_DECAY_PER_DAY * day_offset + noise
    )
    return distinct_users(sampled, day_offset.alias("day_offset"))


def masked_times(users: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mask each sign-up timestamp in two ways: a random daytime second that day, and a random delay in minutes."""
    second_of_day = uniform_to_int(
        uniform("user_id", "daytime", seed), *DAYTIME_SECONDS
    )
    jitter_minutes = uniform_to_int(
        uniform("user_id", "shift", seed), *JITTER_RANGE_MINUTES
    )
    midnight = day_of("registered_at").cast("timestamp_ntz")
    return distinct_users(users, "registered_at").withColumns(
        {
            "daytime_at": midnight + lit(timedelta(seconds=1)) * second_of_day,
            "shifted_at": col("registered_at")
            + lit(timedelta(minutes=1)) * jitter_minutes,
        }
    )


def daily_quota(day: Column, cycle_start: date) -> Column:
    """Return the number of slots planned for a day.

    On a cycle's last day, floating-point error leaves the sum just below the highest level, so that day
    gets one slot fewer.
    """
    min_level, max_level = QUOTA_LEVELS
    progress = pmod(days_between(cycle_start, day), lit(CYCLE_DAYS)) / (CYCLE_DAYS - 1)
    oscillation = QUOTA_AMPLITUDE * sin(2 * math.pi * OSCILLATIONS_PER_CYCLE * progress)
    return greatest(
        floor(min_level + (max_level - min_level) * progress + oscillation), lit(1)
    ).cast("int")


def fill_quotas(users: DataFrame, calendar: DataFrame, cycle_start: date) -> DataFrame:
    """Assign each calendar day's slots to its earliest sign-ups. Unfilled slots have a null `user_id`."""
    slots = calendar_days(calendar).withColumn(
        "slot_no", explode(sequence(lit(1), daily_quota(col("date"), cycle_start)))
    )
    signups = distinct_users(
        users.filter(all_not_null("registered_at")), "registered_at"
    )
    signup_window = Window.partitionBy("date").orderBy("registered_at", "user_id")
    # A constant upper bound on the quota lets Spark limit each day's rows within each task before the shuffle.
    max_quota = math.floor(max(QUOTA_LEVELS) + QUOTA_AMPLITUDE)
    earliest_signups = (
        signups.withColumn("date", day_of("registered_at"))
        .select("date", row_number().over(signup_window).alias("slot_no"), "user_id")
        .filter(col("slot_no") <= max_quota)
    )
    return slots.join(earliest_signups, ["date", "slot_no"], "left")
