"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pyarrow as pa


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence."""
    return np.cumsum(lengths) - lengths


def positions_in_sequences(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its sequence."""
    return np.arange(lengths.sum()) - np.repeat(start_offsets(lengths), lengths)


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal values."""
    run_ends = np.flatnonzero(np.append(values[1:] != values[:-1], len(values) > 0))
    return np.diff(run_ends, prepend=-1)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of an Arrow binary or string array, and the value offsets into it."""
    _, offset_buffer, data_buffer = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
