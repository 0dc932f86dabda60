"""Vectorised NumPy helpers for ragged data stored as slices of one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
_ODD, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous slices, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent slice for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, stops: np.ndarray) -> np.ndarray:
    """Concatenate the indices of each ``[start, stop)`` range."""
    lengths = stops - starts
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def range_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of covered positions. Starts and stops must be sorted; ranges may overlap."""
    boundaries = np.concatenate(([0], np.column_stack((starts, stops)).ravel(), [size]))
    lengths = np.diff(np.maximum.accumulate(boundaries))
    return np.repeat((np.arange(len(lengths)) & 1).astype(bool), lengths)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    return np.unique(values, return_inverse=True)[1]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each slice, or 0 for an empty slice."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


def lookup_hashes(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching hashes in ``queries`` and in the sorted ``keys``.

    A prefilter on the leading bits rejects most non-matches before the binary search.
    """
    bits = min(len(keys).bit_length() + 6, 24)
    prefilter = np.zeros(1 << bits, bool)
    prefilter[keys >> (64 - bits)] = True
    candidate_idx = np.flatnonzero(prefilter[(queries >> (64 - bits)).view(np.int64)])
    key_idx = np.minimum(np.searchsorted(keys, queries[candidate_idx]), len(keys) - 1)
    is_match = keys[key_idx] == queries[candidate_idx]
    return candidate_idx[is_match], key_idx[is_match]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * _ODD + second)


def doubling_steps(current: int, target: int) -> Iterator[int]:
    """Yield increments that grow ``current`` to ``target``, at most doubling it at each step."""
    while current < target:
        step = min(current, target - current)
        current += step
        yield step


def window_hashes(hashes: np.ndarray, length: int, width: int = 1) -> np.ndarray:
    """Extend sliding-window hashes from windows of ``width`` symbols to windows of ``length``."""
    for step in doubling_steps(width, length):
        hashes = combine(hashes[:-step], hashes[step:])
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    return np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))


def keep_low_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep up to ``num_bytes`` low-order bytes of each value from :func:`sliding_uint64`."""
    return values & _LOW_BYTE_MASKS.take(num_bytes, mode="clip")


def hash_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice."""
    windows = sliding_uint64(data)
    lengths = stops - starts
    hashes = mix64(keep_low_bytes(windows[starts], lengths))
    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) >> 3
    slice_idx = np.repeat(long_idx, tail_counts)
    offsets = expand_ranges(1, tail_counts + 1) << 3
    blocks = keep_low_bytes(
        windows[starts[slice_idx] + offsets], lengths[slice_idx] - offsets
    )
    hashes[long_idx] += segment_sums(
        combine(offsets.astype(np.uint64), blocks), lengths_to_offsets(tail_counts)
    )
    return combine(lengths.astype(np.uint64), hashes)


def gather_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.BinaryArray:
    """Copy byte slices, which may overlap, into an Arrow array.

    Each slice is encoded as an Arrow binary view: its length and four-byte prefix, followed by the
    remaining bytes inline if they fit in eight, or otherwise by its buffer offset.
    """
    windows = sliding_uint64(data)
    lengths = stops - starts
    head = keep_low_bytes(windows[starts], lengths) << 32 | lengths.astype(np.uint64)
    inline = keep_low_bytes(windows[starts + 4], lengths - 4)
    tail = np.where(lengths > 12, starts.astype(np.uint64) << 32, inline)
    buffers = [None, pa.py_buffer(np.column_stack((head, tail))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers).cast(
        pa.binary()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into a byte array and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0)
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths.to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named columns into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()
