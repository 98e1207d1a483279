"""Vectorised operations on variable-length sequences concatenated into flat NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = segment_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(change_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def segment_maxima(
    table: np.ndarray, row_indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the column-wise maxima of ``table`` for each consecutive, non-empty segment of ``row_indices``."""
    maxima = np.empty((len(sizes), table.shape[1]), table.dtype)
    starts = segment_offsets(sizes)
    for size in np.flatnonzero(np.bincount(sizes)):
        segment_indices = np.flatnonzero(sizes == size)
        maxima[segment_indices] = table.take(
            row_indices[starts[segment_indices] + np.arange(size)[:, None]], axis=0
        ).max(axis=0)
    return maxima


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, of any length."""
    blocks = sliding_uint64(data)
    hashes = (
        mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(sizes > 8)
    tail_block_counts = (sizes[long_spans] - 1) >> 3
    tail_offsets = concat_ranges(np.ones_like(long_spans), tail_block_counts) << 3
    span_ids = np.repeat(long_spans, tail_block_counts)
    tail_blocks = (
        blocks[starts[span_ids] + tail_offsets]
        & LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - tail_offsets, 8)]
    )
    np.add.at(
        hashes, span_ids, mix64(mix64(tail_blocks) + tail_offsets.astype(np.uint64))
    )
    return mix64(hashes)


def window_hashes(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols, given ``hashes`` that each cover ``current_width`` symbols."""
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_width += step
    return hashes


def byte_gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each byte n-gram of length ``width``."""
    block_width = min(width, 8)
    blocks = sliding_uint64(data)[: max(len(data) - block_width + 1, 0)]
    return window_hashes(
        mix64(blocks & LOW_BYTE_MASKS[block_width]), width, block_width
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum's index in each window of ``width`` hashes, comparing upper 32 bits. Ties pick the leftmost."""
    position_mask = np.uint64(0xFFFFFFFF)
    return (
        window_minima(
            hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64), width
        )
        & position_mask
    ).view("i8")


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the slices of ``data`` between consecutive element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column to values and offsets, inverting :func:`binary_column`. Nulls become empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if len(column) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
