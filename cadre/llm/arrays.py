"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 30x the size of the input text and should fit in the CPU cache.
SLICE_BYTES = 2**20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive elements that are equal on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a column, with 0 for nulls."""
    return pc.list_value_length(column).fill_null(0).to_numpy()


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``values`` into one binary value.

    Spark transfers a binary value in bulk, but a list element by element.
    """
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack_segments(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode a binary column produced by ``pack_segments`` into a flat NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Convert strings to UTF-8 bytes, treating nulls as empty strings."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return combined.cast(pa.large_binary()).fill_null(b"")


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into row slices of about ``target_bytes``, exceeding it by at most one row."""
    row_bytes = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    offsets = find_run_offsets(sizes_to_offsets(row_bytes)[:-1] // target_bytes)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound their ``text`` size, regardless of Spark's batch size."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]
