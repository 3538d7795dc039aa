"""Task-local suffix array construction over many short strings, using the Itoh-Tanaka two-stage sort.

`text` is a byte array of zero-terminated strings with no embedded zeros. Each suffix ends at its string's terminator,
and the order of equal suffixes is unspecified.
"""

from __future__ import annotations

import numpy as np

from airprox.llm.arrays import sizes_to_offsets

ALPHABET_SIZE = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order. Only S-type suffixes are sorted directly."""
    is_s_type = _s_type_mask(text)
    return _induced_sort(
        text, is_s_type, _radix_sort_suffixes(text, np.flatnonzero(is_s_type))
    )


def lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length, in bytes, of each listed suffix and the previous one (0 if first)."""
    prefix_keys = _prefix_sort_keys(text)
    lengths = suffix_lengths(text)[suffixes]
    lcp = np.zeros(len(suffixes), np.int64)
    active_pairs = np.arange(1, len(suffixes))
    byte_limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    depth = 0
    while len(active_pairs):
        diff_bits = (
            prefix_keys[suffixes[active_pairs] + depth]
            ^ prefix_keys[suffixes[active_pairs - 1] + depth]
        )
        depth += 8
        lcp[active_pairs] = depth - np.searchsorted(byte_limits, diff_bits, "right")
        active_pairs = active_pairs[(diff_bits == 0) & (lengths[active_pairs] > depth)]
    return np.minimum(lcp, lengths)


def suffix_lengths(text: np.ndarray) -> np.ndarray:
    """Return the length of the suffix at each position."""
    terminators = np.flatnonzero(text == 0)
    return np.repeat(terminators, np.diff(terminators, prepend=-1)) - np.arange(
        len(text)
    )


def _prefix_sort_keys(text: np.ndarray) -> np.ndarray:
    """Pack the eight bytes starting at each position into an order-preserving integer key."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag the S-type suffixes, which are those smaller than the suffix at the next position.

    In a run of equal bytes, the first different byte determines the type. An empty suffix is smaller than any other.
    """
    run_ends = np.flatnonzero(np.append(text[:-1] != text[1:], len(text) > 0))
    run_is_s_type = text[run_ends] < np.append(text[1:], 1)[run_ends]
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1))


def _radix_sort_suffixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Stage one: sort by the leading bytes, then break ties with keys that pack a group id and the next bytes."""
    prefix_keys = _prefix_sort_keys(text)
    lengths = suffix_lengths(text)
    tied_indices = np.arange(len(suffixes))
    keys = prefix_keys[suffixes]
    depth = 8
    while len(tied_indices):
        order = np.argsort(keys)
        keys = keys[order]
        sorted_suffixes = suffixes[tied_indices[order]]
        suffixes[tied_indices] = sorted_suffixes
        equals_previous = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        is_tied = (equals_previous[:-1] | equals_previous[1:]) & (
            lengths[sorted_suffixes] >= depth
        )
        tied_indices = tied_indices[is_tied]
        group_ids = np.cumsum(~equals_previous[:-1][is_tied], dtype=np.uint64)
        step = min(7, (64 - len(tied_indices).bit_length()) // 8)
        keys = (
            group_ids << 8 * step
            | prefix_keys[sorted_suffixes[is_tied] + depth] >> 64 - 8 * step
        )
        depth += step
    return suffixes


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Stage two: scan the buckets in order, inserting each L-type predecessor at the head of its own bucket."""
    bucket_offsets = sizes_to_offsets(np.bincount(text, minlength=ALPHABET_SIZE))
    cumulative_l_counts = np.cumsum(
        np.bincount(text[~is_s_type], minlength=ALPHABET_SIZE)
    )
    result = np.empty(len(text), np.int64)
    result[
        np.arange(len(sorted_s_suffixes)) + cumulative_l_counts[text[sorted_s_suffixes]]
    ] = sorted_s_suffixes
    heads = bucket_offsets[:-1].copy()
    for symbol in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[symbol]
        bucket_end = bucket_offsets[symbol + 1]
        while scan_start < bucket_end:
            # A scan may append to its own bucket. Once it reaches the head, continue with the presorted S-type tail.
            scan_end = heads[symbol] if heads[symbol] > scan_start else bucket_end
            predecessors = result[scan_start:scan_end] - 1
            predecessors = predecessors[~is_s_type[predecessors]]
            predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
            counts = np.bincount(text[predecessors], minlength=ALPHABET_SIZE)
            heads += counts
            result[
                np.arange(len(predecessors))
                + (heads - np.cumsum(counts))[text[predecessors]]
            ] = predecessors
            scan_start = scan_end
    return result
