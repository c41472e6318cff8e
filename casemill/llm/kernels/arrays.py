"""Ragged array, hashing and grouping utilities shared by the other kernels."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Fixed per-row overhead, so that a batch of empty texts is still bounded in size.
_ROW_BYTES = 64
_LOW_32_MASK = np.uint64(2**32 - 1)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    bounds = lengths_to_bounds(lengths)
    values = np.repeat(starts - bounds[:-1], lengths)
    values += np.arange(bounds[-1])
    return values


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros(len(lengths), dtype)
    nonempty = lengths > 0
    totals[nonempty] = np.add.reduceat(
        values, lengths_to_bounds(lengths)[:-1][nonempty], dtype=dtype
    )
    return totals


def window_start_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Flag the start positions where a window of ``width`` elements fits within its segment."""
    n_windows = np.maximum(lengths - width + 1, 0)
    run_lengths = np.stack([n_windows, lengths - n_windows], axis=1).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, by upper 32 bits.

    Ties go to the leftmost hash, so identical windows select the same element at any offset.
    """
    keys = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & _LOW_32_MASK).view(np.int64)


def group_ids(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` into ids and distinct values, in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a group id for each pair of 32-bit integers, as in ``group_ids``."""
    return group_ids(first.astype(np.int64) << 32 | second)[0]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the byte length of each text. Nulls count as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a big-endian integer, zero-padded past the end."""
    return np.ndarray(len(data), ">u8", np.pad(data, (0, 8)), strides=(1,))


def as_binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and lengths. The inverse of ``text_bytes``."""
    offsets = pa.array(lengths_to_bounds(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from consecutive segments of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_bounds(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy()


def slice_by_size(sizes: np.ndarray, target_bytes: int) -> list[slice]:
    """Split rows into slices under twice ``target_bytes``. A larger row gets its own slice."""
    is_start = run_start_mask(
        lengths_to_bounds(sizes + _ROW_BYTES)[:-1] // target_bytes
    ) | (sizes > target_bytes)
    starts = np.flatnonzero(is_start).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def rebatch(
    batches: Iterable[pa.RecordBatch], text_col: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that each hold about ``target_bytes`` of ``text_col``."""
    pending, remaining = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            cum_bytes = np.cumsum(
                pc.binary_length(batch[text_col]).fill_null(0).to_numpy() + _ROW_BYTES
            )
            n_rows = min(int(np.searchsorted(cum_bytes, remaining)) + 1, batch.num_rows)
            pending.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - int(cum_bytes[n_rows - 1])
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)
