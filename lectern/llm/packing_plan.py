"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

This follows Krell et al., "Efficient sequence packing without cross-contamination" (2021). The cost
depends only on the window length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np

DEPTH, LENGTH_CLASSES = 3, 256
MAX_PADDING = 0.01

# Maps a piece length to the lengths of the parts it is split into.
SplitPlan = dict[int, list[int]]


class Pack(NamedTuple):
    """A group of `count` sequences that each contain pieces of the given `lengths`."""

    lengths: tuple[int, ...]
    count: int


def integer_partitions(
    total: int, depth: int, max_part_size: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of `total` into at most `depth` parts, with parts in descending order."""
    if total == 0:
        yield ()
    elif depth:
        for first in range(-(-total // depth), min(total, max_part_size or total) + 1):
            yield from (
                (first, *rest)
                for rest in integer_partitions(total - first, depth - 1, first)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find x >= 0 minimising the norm of `matrix @ x - target`, using the Lawson-Hanson active set method."""
    solution = np.zeros(matrix.shape[1])
    is_free = np.zeros(matrix.shape[1], bool)
    norms = np.linalg.norm(matrix, axis=0)
    residual = target
    while (
        gains := np.where(is_free, 0, residual @ matrix / norms)
    ).max() > 1e-9 * np.linalg.norm(target):
        is_free[gains.argmax()] = True
        while True:
            columns = matrix[:, is_free]
            current = solution[is_free]
            optimum = np.linalg.solve(columns.T @ columns, target @ columns)
            if (optimum > 0).all():
                break
            # Step towards the unconstrained optimum until the first variable reaches zero.
            step_sizes = np.divide(
                current,
                current - optimum,
                out=np.where(optimum > 0, np.inf, 1.0),
                where=optimum < 0,
            )
            solution[is_free] = np.where(
                step_sizes > step_sizes.min(),
                current + step_sizes.min() * (optimum - current),
                0,
            )
            is_free &= solution > 0
        solution[is_free] = optimum
        prev_residual = residual
        residual = target - columns @ optimum
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return solution


def _solve_packs_nnls(
    remaining: Counter, window: int, depth: int, n_classes: int
) -> list[Pack]:
    """Build packs from the NNLS solution, subtracting the packed pieces from `remaining` in place."""
    class_width = -(-window // n_classes)
    capacity = window // class_width
    lengths_by_class = defaultdict(list)
    for length in sorted(remaining):
        lengths_by_class[-(-length // class_width)].append(length)

    combinations = list(integer_partitions(capacity, depth))
    matrix = np.zeros((capacity + 1, len(combinations)))
    for column, combination in enumerate(combinations):
        np.add.at(matrix[:, column], list(combination), 1)
    histogram = np.array(
        [
            sum(remaining[length] for length in lengths_by_class[size])
            for size in range(capacity + 1)
        ]
    )
    # Weight by length because long leftover pieces are harder to pack than short ones.
    weights = np.sqrt(np.arange(capacity + 1))
    repeat_counts = np.rint(
        non_negative_least_squares(matrix * weights[:, None], histogram * weights)
    )

    packs = []
    for column in np.flatnonzero(repeat_counts):
        combination, n_needed = combinations[column], int(repeat_counts[column])
        while n_needed and all(lengths_by_class[size] for size in combination):
            lengths = tuple(lengths_by_class[size][-1] for size in combination)
            count = min(
                n_needed,
                *(remaining[length] // lengths.count(length) for length in lengths),
            )
            packs.append(Pack(lengths, count))
            n_needed -= count
            for size, length in set(zip(combination, lengths)):
                remaining[length] -= count * lengths.count(length)
                if remaining[length] < lengths.count(length):
                    lengths_by_class[size].pop()
    return [pack for pack in packs if pack.count]


def _pack_best_fit_decreasing(
    packs: list[Pack], remaining: Mapping[int, int], window: int
) -> list[Pack]:
    """Pack the remaining pieces using best-fit decreasing, adding new sequences when none has space."""

    def free_space(pack: Pack) -> int:
        return window - sum(pack.lengths)

    packs = sorted(packs, key=free_space)
    for length, n_remaining in sorted(remaining.items(), reverse=True):
        while n_remaining:
            best_fit_idx = bisect_left(packs, length, key=free_space)
            pack = (
                packs.pop(best_fit_idx)
                if best_fit_idx < len(packs)
                else Pack((), n_remaining)
            )
            per_sequence = min(free_space(pack) // length, n_remaining)
            count = min(pack.count, n_remaining // per_sequence)
            insort(
                packs,
                Pack(pack.lengths + (length,) * per_sequence, count),
                key=free_space,
            )
            if pack.lengths and count < pack.count:
                insort(packs, Pack(pack.lengths, pack.count - count), key=free_space)
            n_remaining -= count * per_sequence
    return packs


def plan_packs(
    histogram: Mapping[int, int],
    window: int,
    depth: int = DEPTH,
    n_classes: int = LENGTH_CLASSES,
) -> list[Pack]:
    """Return packs that together contain exactly the pieces counted in the length `histogram`.

    Lengths are rounded up into `n_classes` classes, and all combinations of up to `depth` classes that fill
    the window are enumerated. Their repeat counts are fitted to the histogram and rounded. Remaining pieces
    are packed greedily by exact length, reusing any space left by rounding.
    """
    if any(not 1 <= length <= window for length in histogram):
        raise ValueError(f"pieces must be 1 to {window} tokens long")
    remaining = +Counter(histogram)
    return _pack_best_fit_decreasing(
        _solve_packs_nnls(remaining, window, depth, n_classes), remaining, window
    )


def _select_lengths_to_split(
    packs: list[Pack], window: int, excess_tokens: int
) -> set[int]:
    """Select the longest length from each of the most padded packs until `excess_tokens` is covered."""
    lengths_to_split = set()
    for lengths, count in sorted(
        packs, key=lambda pack: (sum(pack.lengths) - window) * pack.count
    ):
        if excess_tokens > 0 and max(lengths) > 1:
            lengths_to_split.add(max(lengths))
            excess_tokens -= (window - sum(lengths)) * count
    return lengths_to_split


def _split_length(length: int, window: int) -> list[int]:
    """Split `length` at the largest `window // k` below it, so that k leading parts fill a window."""
    head = window // (window // length + 1)
    return [head, length - head]


def plan_packs_with_splits(
    histogram: Mapping[int, int],
    window: int,
    depth: int = DEPTH,
    max_padding: float = MAX_PADDING,
) -> tuple[SplitPlan, list[Pack]]:
    """Return splits and packs that keep padding within the `max_padding` fraction plus one sequence.

    Typical length distributions need no splits, but skewed ones do: many copies of a text just over half a
    window long would each take a full sequence. Lengths that cause excess padding are split and the plan is
    recomputed.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must be at least 0 and below 1")
    n_tokens = sum(length * count for length, count in histogram.items())
    max_sequences = ceil(n_tokens / (window * (1 - max_padding)))
    splits = {length: [length] for length, count in histogram.items() if count}
    while True:
        split_histogram = Counter()
        for length, parts in splits.items():
            for part in parts:
                split_histogram[part] += histogram[length]
        packs = plan_packs(split_histogram, window, depth)
        lengths_to_split = _select_lengths_to_split(
            packs, window, (sum(pack.count for pack in packs) - max_sequences) * window
        )
        if not lengths_to_split:
            return {
                length: parts for length, parts in splits.items() if len(parts) > 1
            }, packs
        new_splits = {
            length: _split_length(length, window) for length in lengths_to_split
        }
        for length, parts in splits.items():
            splits[length] = [
                subpart for part in parts for subpart in new_splits.get(part, [part])
            ]
