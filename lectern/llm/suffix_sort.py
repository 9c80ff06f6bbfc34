"""Suffix sorting by mergesort, using prefix hashes to compare two suffixes in O(log depth) time."""

import random
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lectern.llm.arrays import positions_in_sequences

MODULUS = (1 << 31) - 1
VERIFY_BATCH_SIZE = 1 << 15


class PrefixHashes:
    """Polynomial hashes of all prefixes of `data`, for constant-time substring equality checks."""

    def __init__(self, data: np.ndarray, base: int, modulus: int = MODULUS):
        powers = np.ones(1, np.int64)
        while len(powers) < len(data):
            block = powers[: len(data) - len(powers)]
            powers = np.concatenate(
                (powers, block * pow(base, len(powers), modulus) % modulus)
            )
        self._data = data
        self._powers = powers
        self._modulus = modulus
        self._prefixes = np.concatenate(
            ([0], np.cumsum(data * powers % modulus) % modulus)
        )

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Estimate each suffix pair's common prefix length, up to `depth`, by binary search on hashes."""
        left_scale = self._powers[right]
        right_scale = self._powers[left]
        start_diff = (
            self._prefixes[left] * left_scale - self._prefixes[right] * right_scale
        ) % self._modulus
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(depth.bit_length())):
            probe = np.minimum(lcp + (1 << bit), depth)
            end_diff = (
                self._prefixes[left + probe] * left_scale
                - self._prefixes[right + probe] * right_scale
            )
            lcp = np.where(end_diff % self._modulus == start_diff, probe, lcp)
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether left <= right for each suffix pair, based on the first differing byte."""
        mismatch_offset = self.common_extension(left, right, depth - 1)
        return self._data[left + mismatch_offset] <= self._data[right + mismatch_offset]


def _mergesort(
    hashes: PrefixHashes, starts: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Mergesort all buckets at once, bottom-up, binary-searching the left run for each right-run suffix."""
    order = np.arange(len(starts))
    for level in range(int(positions.max(initial=0)).bit_length()):
        width, suffixes = 1 << level, starts[order]
        in_right_run = positions & width > 0
        right = np.flatnonzero(in_right_run)
        left_start = right - positions[right] % (2 * width)
        targets = suffixes[right]
        ranks = np.zeros(len(right), np.int64)
        for step in [1 << bit for bit in reversed(range(level))] + [1]:
            ranks += step * hashes.in_order(
                suffixes[left_start + ranks + step - 1], targets, depth
            )
        # Hash collisions can make ranks decrease within a run. A running maximum ensures a valid permutation.
        ranks = np.maximum.accumulate(left_start + ranks) - left_start
        merged = np.full(len(order), -1)
        merged[right - width + ranks] = order[right]
        merged[merged < 0] = order[~in_right_run]
        order = merged
    return order


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return the exact longest common prefix (LCP) length of each suffix pair, up to `depth`."""
    windows = sliding_window_view(data, depth)
    lcp = np.empty(len(left), np.int64)
    for start in range(0, len(left), VERIFY_BATCH_SIZE):
        batch = slice(start, start + VERIFY_BATCH_SIZE)
        mismatches = windows[left[batch]] != windows[right[batch]]
        lcp[batch] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    return lcp


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each bucket by their first `depth` bytes, which must lie within `data`.

    `starts` holds the suffix offsets, grouped by bucket. Returns the sort order and the LCP array: the
    number of bytes each suffix shares with its predecessor (0 for the first in a bucket). Both are exact:
    adjacent suffixes are verified byte by byte, and the sort is retried with a new base if a hash
    collision left any out of order.
    """
    positions = positions_in_sequences(bucket_sizes)
    successors = np.flatnonzero(positions)
    for attempt in count():
        hashes = PrefixHashes(
            data, random.Random(attempt).randrange(2, modulus - 1), modulus
        )
        order = _mergesort(hashes, starts, positions, depth)
        left = starts[order[successors - 1]]
        right = starts[order[successors]]
        lcp = np.zeros(len(starts), np.int64)
        lcp[successors] = _common_prefix_lengths(data, left, right, depth)
        mismatch_offset = np.minimum(lcp[successors], depth - 1)
        if (data[left + mismatch_offset] <= data[right + mismatch_offset]).all():
            return order, lcp
