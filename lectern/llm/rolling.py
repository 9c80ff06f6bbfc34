"""Content-defined sampling with minimizers: select the minimum rolling hash in each window."""

from typing import NamedTuple

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15
WINDOWS_PER_CHUNK = 1 << 15
POSITION_MASK = np.uint64((1 << 16) - 1)


class Minima(NamedTuple):
    """Minimizers in text order: the hash, byte position and first window that selected each one."""

    hashes: np.ndarray
    positions: np.ndarray
    first_windows: np.ndarray


def hash_kgrams(data: np.ndarray, k: int) -> np.ndarray:
    """Compute the polynomial hash of each byte k-gram by combining shorter hashes, one step per bit of k."""
    byte_hashes = data.astype(np.uint64) + np.uint64(1)
    hashes, length = byte_hashes, 1
    for bit in bin(k)[3:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(HASH_BASE, length, 1 << 64))
            + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + byte_hashes[length:]
            length += 1
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(HASH_BASE)


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of each window's minimum hash. Positions replace the low bits to break ties."""
    minima = (hashes | POSITION_MASK) - np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (~minima & POSITION_MASK).view(np.int64)


def window_minima(text: bytes, k: int, window: int) -> Minima:
    """Select the minimum-hash k-gram from every `window` consecutive k-grams, taking the rightmost on ties.

    `text` must contain at least one full window of `window + k - 1` bytes. Identical substrings of that
    length select the same k-gram regardless of their position.
    """
    if k < 1 or not 1 <= window <= WINDOWS_PER_CHUNK:
        raise ValueError(
            f"k must be positive and the window between 1 and {WINDOWS_PER_CHUNK}"
        )
    data = np.frombuffer(text, np.uint8)
    window_bytes = window + k - 1
    chunks, prev_position = [], -1
    for start in range(0, len(data) - window_bytes + 1, WINDOWS_PER_CHUNK):
        hashes = hash_kgrams(
            data[start : start + WINDOWS_PER_CHUNK + window_bytes - 1], k
        )
        positions = _rightmost_minima(hashes, window)
        changes = np.flatnonzero(
            positions != np.concatenate(([prev_position - start], positions[:-1]))
        )
        selected = positions[changes]
        chunks.append(
            Minima(hashes[selected].view(np.int64), selected + start, changes + start)
        )
        prev_position = positions[-1] + start
    return chunks[0] if len(chunks) == 1 else Minima(*map(np.concatenate, zip(*chunks)))
