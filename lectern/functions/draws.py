"""Deterministic, hash-based random draws.

Each draw hashes a row's key with a seed and a salt that names its purpose. Unlike `rand`, it is stable
across partitioning, row order and task retries. Draws with different salts are independent.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

DEFAULT_SEED = 1
_FLOAT_BITS = 53


def uniform(key_col: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed float in [0, 1)."""
    hashed = xxhash64(lit(f"{salt}:{seed}"), key_col)
    return shiftrightunsigned(hashed, 64 - _FLOAT_BITS) / float(2**_FLOAT_BITS)


def uniform_to_int(draw: Column, low: int, high: int | Column) -> Column:
    """Map a uniform draw to an integer from `low` to `high`, inclusive."""
    return (floor(draw * (high - low + 1)) + low).cast("int")


def weighted_choice(draw: Column, weights: Mapping[object, float]) -> Column:
    """Map a uniform draw to a key of `weights`, with probability proportional to its weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    *choices, last_choice = (value for value, weight in weights.items() if weight > 0)
    bounds = accumulate(weights[value] / total for value in choices)
    branches = [when(draw < bound, lit(value)) for value, bound in zip(choices, bounds)]
    return coalesce(*branches, lit(last_choice))
