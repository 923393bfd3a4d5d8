"""Vectorised operations on a task's batch of texts, stored as one flat array of UTF-8 bytes.

`offsets` always refers to the n + 1 boundaries that split a flat array into n contiguous segments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices, ending each as soon as its total size reaches `target_size`."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = min(
            len(sizes), int(np.searchsorted(offsets, offsets[start] + target_size))
        )
        yield slice(start, stop)
        start = stop


def flat_values(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array as flat data and offsets, treating nulls as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and offsets; the inverse of `flat_values`."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flat_values`, but append a newline to each text so no word or line spans two texts."""
    data, offsets = flat_values(texts)
    return np.insert(data, offsets[1:], ord("\n")), offsets + np.arange(len(offsets))


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return in_range(data | np.uint8(0x20), "a", "z")


def build_byte_class_table(*classes: bytes) -> np.ndarray:
    """Build a lookup table from byte value to 1-based class id. Unlisted bytes map to 0."""
    table = np.zeros(256, np.uint8)
    for class_id, members in enumerate(classes, 1):
        table[list(members)] = class_id
    return table


def count_byte_classes(
    data: np.ndarray, offsets: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Count each segment's bytes by class, using a table from `build_byte_class_table`."""
    n_classes = int(table.max()) + 1
    n_segments = len(offsets) - 1
    bins = np.repeat(np.arange(n_segments) * n_classes, np.diff(offsets))
    bins += table.take(data)
    return np.bincount(bins, minlength=n_segments * n_classes).reshape(
        n_segments, n_classes
    )[:, 1:]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values in `mask`."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(block_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = (
            uint64_windows[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return mix64(mix64(blocks) + remaining.astype(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_span_ids = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_span_ids] - 1) // 8
    span_ids = np.repeat(long_span_ids, n_extra_blocks)
    positions = 8 * ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(starts[span_ids] + positions, lengths[span_ids] - positions),
    )
    return hashes


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start
