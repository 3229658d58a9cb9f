"""Word shingle sets and their b-bit MinHash sketches.

Uses the estimator from Li and König, "b-Bit Minwise Hashing" (2010), assuming that sets are much
smaller than the hash space.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from cadre.llm.arrays import to_list_array, mix64, find_run_offsets
from cadre.llm.execution import Columns
from cadre.llm.words import WordBatch, hash_ngrams

SKETCH_FIELDS = {
    "n_shingles": pa.int64(),
    "digest": pa.binary(),
    "bands": pa.list_(pa.int64()),
    "signature": pa.list_(pa.int64()),
}

_SHINGLE_BATCH_SIZE = 256
# An estimate this many standard errors below the threshold is still checked on the full sets.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and sketching methods for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle. ASCII
            letters are lowercased, and shingles are identified by 64-bit hashes.
        min_percent: Minimum Jaccard similarity for two sets to match, in percent.
        permutations: Number of MinHash permutations. Must be a multiple of 64.
        bits: Number of low bits of each MinHash value to keep in the signature.
        max_miss_rate: Maximum probability that a pair exactly at the threshold shares no LSH band.
            The largest band size that satisfies this bound is used.
        seed: Random seed for the permutations.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    bits: int = 2
    max_miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if (
            self.permutations % 64
            or not 0 < self.min_percent <= 100
            or self.shingle_words < 1
        ):
            raise ValueError(f"Not a usable setting: {self}")

    @cached_property
    def band_size(self) -> int:
        """The number of MinHash values per LSH band."""
        similarity = self.min_percent / 100
        valid_sizes = (
            size
            for size in range(1, self.permutations + 1)
            if (1 - similarity**size) ** (self.permutations // size)
            <= self.max_miss_rate
        )
        return max(valid_sizes, default=1)

    @cached_property
    def min_estimate(self) -> float:
        """The lower confidence bound on the estimated similarity of a pair at the threshold."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.min_percent / 100
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return self.min_percent / 100 - _STANDARD_ERRORS * std_error

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = WordBatch(texts, lower_ascii=True)
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, self.shingle_words)
        sets = []
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                sets.append(sorted_shingles[find_run_offsets(sorted_shingles)[:-1]])
            else:
                sets.append(hash_ngrams(hashes[start : start + count], max(count, 1)))
        return sets

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the ``SKETCH_FIELDS`` for each text. The digest identifies its shingle set."""
        sets = self.shingle_sets(texts)
        multipliers = (
            mix64(
                np.arange(1, self.permutations + 1, dtype=np.uint64) + (self.seed << 32)
            )
            | 1
        )
        min_hashes = np.full((len(sets), self.permutations), 2**64 - 1, np.uint64)
        for doc_min_hashes, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(doc_min_hashes, permuted.min(axis=0), out=doc_min_hashes)
        # Only the upper 32 bits of a multiplicative hash are well mixed.
        min_hashes >>= 32
        n_bands = self.permutations // self.band_size
        banded = (min_hashes * multipliers)[:, : n_bands * self.band_size].reshape(
            len(sets), n_bands, -1
        )
        bit_planes = [
            np.packbits((min_hashes >> bit) & 1 == 1, axis=1)
            for bit in range(self.bits)
        ]
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "bands": _matrix_to_list_array(mix64(banded.sum(axis=2))),
            "signature": _matrix_to_list_array(np.hstack(bit_planes)),
        }

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity to each of ``others``, corrected for random collisions."""
        bit_planes = (others ^ signature).reshape(
            len(others), self.bits, self.permutations // 64
        )
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(bit_planes, axis=1).view(np.uint64)
        )
        collision_prob = 2.0**-self.bits
        return (1 - mismatches.sum(axis=1) / self.permutations - collision_prob) / (
            1 - collision_prob
        )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    longs = matrix.view(np.int64)
    return to_list_array(longs.ravel(), np.arange(len(longs) + 1) * longs.shape[1])
