"""Joins that avoid shuffling a large table, using size-checked broadcasts and a bounded Bloom filter."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lectern.session import shuffle_partitions
from lectern.sources.files import Location

BROADCAST_BYTES = 8 * 1024 * 1024
MAX_BROADCAST_FILES = 256
ROWS_PER_SALT = 1000

# A Bloom filter has at most 2^21 64-bit words. With ten million keys, its false positive rate is 1 in 70.
FILTER_WORDS_LOG2 = 21
BLOOM_BITS_PER_KEY = 3
# When the key count is known, the filter is sized down to about the same load factor.
BLOOM_KEYS_PER_WORD = 5
# Each Spark job rebuilds and broadcasts its filters, so a large one needs this many rows per key to pay off.
BLOOM_ROWS_PER_KEY = 10


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the input files of `df` are within the broadcast limits on file count and size."""
    files = df.inputFiles()
    sizes = (Location(df.sparkSession, unquote(uri)).size() for uri in files)
    return 0 < len(files) <= MAX_BROADCAST_FILES and sum(sizes) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files of `df` are small; otherwise the join shuffles.

    `df` must be a projection, filter or aggregate of its input files, so that their size bounds its own.
    """
    return broadcast(df) if is_broadcastable(df) else df


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join `facts` to `lookup` on `key`, handling skewed join keys.

    `lookup.n_rows` estimates the number of facts per key. Unless `lookup` can be broadcast, the hottest
    keys are salted by `salt_by` and their lookup rows are replicated for each salt. Facts with a null key
    match nothing and are salted across all partitions.
    """
    if is_broadcastable(lookup):
        return facts.join(broadcast(lookup.drop("n_rows")), key, "left")
    num_partitions = shuffle_partitions(facts.sparkSession)
    key_counts = (
        lookup.filter(col("n_rows") > ROWS_PER_SALT)
        .groupBy(key)
        .agg(F.max("n_rows").alias("n_rows"))
    )
    # Any key beyond the top few per partition accounts for only a fraction of an average partition.
    hot_keys = key_counts.orderBy(desc("n_rows"), key).limit(4 * num_partitions)
    salts_needed = least(ceil(col("n_rows") / ROWS_PER_SALT), lit(num_partitions))
    salt_counts = broadcast(hot_keys.select(key, salts_needed.alias("_salts")))
    num_salts = coalesce("_salts", lit(1))
    salt = pmod(
        xxhash64(salt_by), when(isnull(key), num_partitions).otherwise(num_salts)
    )
    salted = facts.join(salt_counts, key, "left").withColumn("_salt", salt)
    replicated = lookup.join(salt_counts, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts", "n_rows"), [key, "_salt"], "left")
        .drop("_salt")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner, left, semi and anti joins."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def _bloom_filter_position(
    history: DataFrame, keys: Sequence[str], size: int
) -> tuple[Column, Column]:
    """Return the word index and bit mask for a row's keys, cast to `history`'s types on both sides."""
    cast_keys = ", ".join(
        f"CAST({name} AS {dtype})" for name, dtype in history.select(*keys).dtypes
    )
    digest = f"xxhash64({cast_keys})"
    bits = [
        f"shiftleft(1L, int(shiftright({digest}, {6 * n}) & 63))"
        for n in range(BLOOM_BITS_PER_KEY)
    ]
    return expr(f"shiftrightunsigned({digest}, {64 - size})"), expr(" | ".join(bits))


def _sieve(
    history: DataFrame, news: DataFrame, keys: Sequence[str], how: str, size: int
) -> DataFrame:
    word_index, mask = _bloom_filter_position(history, keys, size)
    bloom_filter = news.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return history.join(broadcast(bloom_filter), might_contain, how)


def apply_bloom_filter(
    history: DataFrame, news: DataFrame, keys: Sequence[str], size: int | None = None
) -> DataFrame:
    """Return the rows of `history` whose keys occur in `news`, plus some false positives.

    Prefiltering `history` with a Bloom filter of the new keys reduces the shuffle in the exact join or
    aggregation that follows. More keys raise the false positive rate but never enlarge the filter,
    which has 2^`size` words. `size` defaults to the maximum, `FILTER_WORDS_LOG2`.
    """
    return _sieve(history, news, keys, "left_semi", size or FILTER_WORDS_LOG2)


def choose_bloom_filter_size(history: DataFrame, news: DataFrame) -> int | None:
    """Return the Bloom filter `size` for `news`, or None if shuffling all of `history` is cheaper."""
    if is_broadcastable(news) or history.isEmpty():
        return FILTER_WORDS_LOG2
    num_keys = news.count()
    if history.count() < BLOOM_ROWS_PER_KEY * num_keys:
        return None
    return min(FILTER_WORDS_LOG2, (num_keys // BLOOM_KEYS_PER_WORD + 1).bit_length())


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark picks broadcasts by compressed size, which can hide millions of ids."""
    return rows.hint("merge")


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` on all columns of `keys` (null-safe). `keys` must be derived from stored data."""
    if is_broadcastable(keys):
        return join_null_safe(rows, broadcast(keys), keys.columns, "left_semi")
    size = choose_bloom_filter_size(rows, keys)
    candidates = apply_bloom_filter(rows, keys, keys.columns, size) if size else rows
    return join_null_safe(
        candidates, force_shuffle_join(keys), keys.columns, "left_semi"
    )


def not_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `rows` on all columns of `keys` (null-safe). This is the complement of `matching`."""
    if is_broadcastable(keys):
        return join_null_safe(rows, broadcast(keys), keys.columns, "left_anti")
    size = choose_bloom_filter_size(rows, keys)
    if not size:
        return join_null_safe(rows, force_shuffle_join(keys), keys.columns, "left_anti")
    candidates = apply_bloom_filter(rows, keys, keys.columns, size)
    false_positives = join_null_safe(
        candidates, force_shuffle_join(keys), keys.columns, "left_anti"
    )
    return _sieve(rows, keys, keys.columns, "left_anti", size).union(false_positives)
