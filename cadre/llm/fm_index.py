"""A compressed full-text index of one shard's passages, with vectorized multi-pattern search.

Implements a word-level FM-index (Ferragina and Manzini, 2000), storing the Burrows-Wheeler
transform in a wavelet tree. The suffix array and the text are discarded after construction.
"""

import numpy as np

from cadre.llm.arrays import sizes_to_offsets


class FmIndex:
    """FM-index over passages of non-negative symbols, each belonging to a document.

    Passage ``i`` is ``symbols[offsets[i] : offsets[i + 1]]`` and belongs to ``doc_ids[i]``. Matches
    never cross passage boundaries.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        text = np.insert(symbols + 1, offsets[1:], 0)
        suffix_array = _build_suffix_array(text)
        self._rows = len(text)
        self._transform = _WaveletTree(text[suffix_array - 1])
        self._doc_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        doc_ranks = doc_ranks.astype(np.min_scalar_type(len(self._doc_ids)))
        self._documents = _RangeMinimumTree(
            np.repeat(doc_ranks, np.diff(offsets) + 1)[suffix_array]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the length of each pattern's longest suffix found in a document with a lower id.

        Each pattern is ``symbols[start:end]`` and must use the index's alphabet. Backward search
        narrows its suffix array range by one symbol per step, for as long as the range contains a
        suffix from a document with a lower id than the pattern's.
        """
        match_lengths = np.zeros(len(ends), np.int64)
        doc_ranks = np.searchsorted(self._doc_ids, doc_ids)
        active = np.flatnonzero(ends > starts)
        ranges = np.repeat([[0], [self._rows]], len(active), axis=1)
        while len(active):
            positions = ends[active] - match_lengths[active] - 1
            ranges = self._transform.sorted_positions(symbols[positions] + 1, ranges)
            is_match = self._documents.any_below(
                ranges[0], ranges[1], doc_ranks[active]
            )
            match_lengths[active] += is_match
            remaining = np.flatnonzero(is_match & (positions > starts[active]))
            active = active[remaining]
            ranges = ranges.take(remaining, axis=1)
        return match_lengths


class _WaveletTree:
    """Wavelet tree with one bit vector per symbol bit, concatenating the nodes of each level.

    Uses the layout of Claude et al., "The wavelet matrix" (2015). Levels run from the least to the
    most significant bit, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols >> bit) & 1 == 1
            padded = np.pad(is_set, (0, 64 - len(is_set) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = sizes_to_offsets(np.bitwise_count(words))
            self._levels.append((words, ones_before, len(is_set) - ones_before[-1]))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the LF mapping: count smaller symbols plus equal ones before each position."""
        for bit, (words, ones_before, n_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            low_mask = ~(-1 << (positions & 63))
            n_ones = ones_before[word_idx] + np.bitwise_count(
                words[word_idx] & low_mask.view(np.uint64)
            )
            positions = positions - n_ones
            positions += ((symbols >> bit) & 1) * (n_zeros + n_ones - positions)
        return positions


class _RangeMinimumTree:
    """Segment tree in which each level stores the pairwise minima of the level below."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, starts: np.ndarray, ends: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return whether each range contains a value below its threshold."""
        found = np.zeros(len(thresholds), bool)
        active = np.arange(len(thresholds))
        for level in self._levels:
            remaining = np.flatnonzero((starts < ends) & ~found[active])
            if not len(remaining):
                break
            active = active[remaining]
            starts = starts[remaining]
            ends = ends[remaining]
            found[active] = (
                np.minimum(level[starts], level[ends - 1]) < thresholds[active]
            )
            starts, ends = (starts + 1) >> 1, ends >> 1
        return found


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each 0 terminates a passage and sorts before later 0s."""
    is_end = text == 0
    ranks = np.where(is_end, np.cumsum(is_end), text + np.count_nonzero(is_end)).astype(
        np.int64
    )
    prefix_len = 1
    while True:
        unique_keys, ranks = np.unique(
            (ranks << 32) | np.roll(ranks, -prefix_len), return_inverse=True
        )
        if len(unique_keys) == len(text):
            break
        prefix_len *= 2
    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(text))
    return suffix_array
