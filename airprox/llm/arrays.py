"""Vectorized NumPy helpers that process a task's texts as one flat array, avoiding per-row loops."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, filled.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each input value's index into it."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group ID, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs, both in ascending order."""
    sort_indices = np.argsort(keys, kind="stable")
    offsets = find_run_offsets(keys[sort_indices])
    for start, stop in zip(offsets[:-1], offsets[1:]):
        yield int(keys[sort_indices[start]]), sort_indices[start:stop]


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last element, is less than `target_size`."""
    offsets = find_run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def text_chunk_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices of about `target_bytes` bytes each, without splitting any text."""
    return chunk_slices(np.diff(flatten_bytes(texts)[1]), target_bytes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class RollingHash:
    """Computes the polynomial hash of any span of an unsigned integer array in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, GOLDEN_GAMMA))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(self._powers[:-1] * values, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        # Scale every span to the highest power, then cancel that power with its modular inverse.
        inverse = np.uint64(pow(int(self._powers[-1]), -1, 1 << 64))
        return (
            (self._sums[stops] - self._sums[starts])
            * self._powers[::-1][starts]
            * inverse
        )
