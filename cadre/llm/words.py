"""Vectorized word splitting and hashing for text batches, without a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cadre.llm.arrays import sizes_to_offsets, mix64, concat_ranges, text_bytes

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: The concatenated bytes of all texts, each padded with eight trailing spaces.
        text_starts, text_ends: Each text's byte range in ``data``.
        starts, ends: Each word's byte range in ``data``.
        bounds: Word offsets. Text ``i`` contains words ``bounds[i] .. bounds[i + 1] - 1``.
        counts: The number of words in each text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower_ascii: bool = False):
        empty, padding = pa.array([b"", b" " * 8], pa.large_binary())
        padded = pc.binary_join_element_wise(text_bytes(texts), empty, padding)
        offsets = np.frombuffer(padded.buffers()[1], np.int64, len(padded) + 1)
        self.data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
        if lower_ascii:
            self.data = self.data | ((self.data - ord("A") < 26).view(np.uint8) * 32)
        self.text_starts = offsets[:-1]
        self.text_ends = offsets[1:] - 8
        self.in_word = (self.data != ord(" ")) & (self.data - ord("\t") > 4)
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        offsets = pa.py_buffer(sizes_to_offsets(self.ends - self.starts))
        buffers = [None, offsets, pa.py_buffer(self.data[self.in_word])]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        sizes = self.ends - self.starts
        hashes = mix64(self._eight_bytes(self.starts, self.ends)) + sizes.view(
            np.uint64
        )
        long_word_indices = np.flatnonzero(sizes > 8)
        extra_chunk_counts = (sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_indices = concat_ranges(1, extra_chunk_counts)
        chunks = self._eight_bytes(
            self.starts[word_indices] + 8 * chunk_indices, self.ends[word_indices]
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(chunks) + chunk_indices.view(np.uint64))
        )
        return mix64(hashes)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``size``-word window within a text, and the count per text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), window_counts

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Read a uint64 at each start offset, discarding bytes at or beyond the end offset."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] << (8 * np.maximum(starts + 8 - ends, 0)).view(
            np.uint64
        )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash of each complete n-gram of ``size`` consecutive words."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngram_hashes = np.full(num_ngrams, size, np.uint64)
    for offset in range(size):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)
