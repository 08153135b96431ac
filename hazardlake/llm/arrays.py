"""NumPy helpers for runs, ragged arrays and 64-bit hashes."""

from __future__ import annotations

from functools import cache

import numpy as np

# An odd hash base (2^64 divided by the golden ratio) and the two SplitMix64 finalizer multipliers.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Spans are hashed in batches of this size so that the prefix sums fit in the CPU cache.
_SPAN_BATCH_SIZE = 1 << 14
_POWER_CACHE_SIZE = 1 << 18


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of each segment, or 0 for an empty segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a stable lexicographic argsort of int64 columns, with the first as the primary key.

    NumPy's sort is many times faster than its argsort. Each pass therefore sorts the row indices
    packed with as many column bits as fit above them, starting with the least significant bits.
    """
    order = np.arange(len(columns[0]))
    if len(order) < 2:
        return order
    index_bits = len(order).bit_length()
    keys = []
    used_bits = 64
    for column in reversed(columns):
        values = (column - column.min()).view(np.uint64)
        remaining_bits = int(values.max()).bit_length()
        while remaining_bits:
            if used_bits == 64:
                keys.append(np.zeros(len(order), np.uint64))
                used_bits = index_bits
            keys[-1] |= values << used_bits
            packed_bits = min(remaining_bits, 64 - used_bits)
            values >>= packed_bits
            remaining_bits = remaining_bits - packed_bits
            used_bits = used_bits + packed_bits
    row_indices = order.view(np.uint64)
    for key in keys:
        sorted_keys = np.sort(key.take(order) | row_indices).view(np.int64)
        order = order.take(sorted_keys & ((1 << index_bits) - 1))
    return order


def find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate hashes, possibly with a few false positives."""
    truncated = hashes.astype(np.uint32)
    sorted_hashes = np.sort(truncated)
    mask = (1 << len(hashes).bit_length()) - 1
    has_duplicate = np.zeros(mask + 1, bool)
    has_duplicate[sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]] & mask] = (
        True
    )
    return np.flatnonzero(has_duplicate.take(truncated & mask))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers bijectively, so that every output bit depends on every input bit."""
    values = values.view(np.uint64)
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def row_hashes(*columns: np.ndarray) -> np.ndarray:
    """Hash each row of the 64-bit columns. The result depends on the column order."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(hashes + column.view(np.uint64) + np.uint64(_HASH_BASE))
    return hashes


def _compute_powers(count: int) -> tuple[np.ndarray, ...]:
    """Return the first ``count`` powers of the hash base and their inverses, modulo 2^64."""
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


@cache
def _get_cached_powers() -> tuple[np.ndarray, ...]:
    return _compute_powers(_POWER_CACHE_SIZE)


def sliding_polynomials(values: np.ndarray, size: int) -> np.ndarray:
    """Compute the polynomial hash of each window of ``size`` unsigned values by recursive doubling."""
    if size == 1:
        return values.astype(np.uint64, copy=False)
    step = 1 if size % 2 else size // 2
    partial_hashes = sliding_polynomials(values, size - step)
    hashes = partial_hashes[step:] * np.uint64(pow(_HASH_BASE, step, 1 << 64))
    hashes += (values if size % 2 else partial_hashes)[: len(hashes)]
    return hashes


def sliding_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` values, with the same result as ``span_hashes``."""
    return mix64(
        sliding_polynomials(values, size) * np.uint64(_HASH_BASE) + np.uint64(size)
    )


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty ``values[start:end]``. Starts and ends must be in ascending order.

    The hash is a polynomial over the unsigned values, computed from prefix sums, so the cost depends
    neither on the length of the spans nor on how much they overlap.
    """
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        offset = starts[batch_start]
        begin = starts[batch] - offset
        end = ends[batch] - offset
        size = int(end[-1])
        powers, inverses = (
            _get_cached_powers() if size <= _POWER_CACHE_SIZE else _compute_powers(size)
        )
        prefix_sums = np.empty(size + 1, np.uint64)
        prefix_sums[0], prefix_sums[1:] = 0, values[offset : offset + size]
        prefix_sums[1:] *= powers[:size]
        np.cumsum(prefix_sums, out=prefix_sums)
        polynomial = (prefix_sums.take(end) - prefix_sums.take(begin)) * inverses.take(
            begin
        )
        hashes[batch] = mix64(
            polynomial * np.uint64(_HASH_BASE) + (end - begin).astype(np.uint64)
        )
    return hashes
