"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Texts with a common substring of at least `gram + window - 1` bytes are guaranteed to share a hash.
Matches shorter than `gram` bytes are ignored.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    lit,
    size,
    try_divide,
)

from lectern.llm.rolling import window_minima
from lectern.llm.runtime import apply_arrow_udf
from lectern.llm.text import encode_utf8

GRAM, WINDOW = 16, 25
FINGERPRINT_SCHEMA = "hashes array<long>, positions array<long>"


def _winnow(data: bytes, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    if not data:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gram = min(gram, len(data))
    return window_minima(data, gram, min(window, len(data) - gram + 1))[:2]


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Return a struct of the selected k-gram `hashes` and their `positions` as UTF-8 byte offsets.

    Selects the minimum hash in each window of consecutive k-grams, taking the rightmost on a tie. Text
    shorter than a window or k-gram is treated as a single window or k-gram. Null or empty text has no hashes.
    """
    return apply_arrow_udf(
        partial(_winnow, gram=gram, window=window),
        FINGERPRINT_SCHEMA,
        encode_utf8(text),
    )


def fingerprint_documents(
    docs: DataFrame, gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Return `doc_id` and the `hashes` and `positions` from `winnow` for every row, regardless of its id."""
    fingerprint = winnow(col("text"), gram, window).alias("marks")
    return docs.select("doc_id", fingerprint).select("doc_id", "marks.*")


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(first["hashes"], second["hashes"]))
    return coalesce(
        try_divide(
            intersection_size, size(array_union(first["hashes"], second["hashes"]))
        ),
        lit(1.0),
    )


def _shared_positions(first: dict, second: dict) -> np.ndarray:
    return np.array(first["positions"], np.int64)[
        np.isin(first["hashes"], second["hashes"])
    ]


def shared_positions(first: Column, second: Column) -> Column:
    """Return the byte offsets in the first text of the k-grams present in both fingerprints."""
    return apply_arrow_udf(_shared_positions, "array<long>", first, second)
