"""Wu-Manber multi-pattern search over words instead of characters.

A pattern-length window slides over the text. Its last two-word block is looked up in a shift table,
which gives the distance the window can advance without missing a match. When the shift is 0, the
block selects a bucket of patterns that end with it. A hash of the preceding words filters these
candidates, and a word-by-word comparison verifies each match.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from patronlens.llm.words import GOLDEN_GAMMA, Words, concat_ranges

_BLOCK_SIZE = 2
_LANE_SIZE = 128
_BUCKET_BITS = 24


class Patterns:
    """An index of all ``length``-word n-grams in ``words`` for the text indices in ``texts``."""

    def __init__(self, words: Words, texts: np.ndarray, length: int) -> None:
        self.length = length
        self._words = words
        self._block = min(_BLOCK_SIZE, length)
        self._bits = min(int(words.counts[texts].sum()).bit_length() + 4, _BUCKET_BITS)

        hashes = words.hashes()
        ngram_counts = words.counts[texts] - length + 1
        ends = concat_ranges(words.bounds[texts] + length - 1, ngram_counts)
        self._shifts = np.full(
            1 << self._bits, min(length - self._block + 1, 255), np.uint8
        )
        for shift in reversed(range(length - self._block + 1)):
            self._shifts[self._bucket(hashes, ends - shift)] = min(shift, 255)

        # Deduplicate patterns, keeping the source texts of each one.
        keys = self._key(hashes, ends)
        token_ids = (
            words.spelling(np.arange(len(words))).dictionary_encode().indices.to_numpy()
        )
        order = np.lexsort(
            [*(token_ids[ends - offset] for offset in range(length)), keys]
        )
        ends, self._texts = ends[order], np.repeat(texts, ngram_counts)[order]
        group_starts = np.flatnonzero(
            np.r_[True, ~self._equal(words, ends[1:], ends[:-1])]
        )
        self._keys = keys[order][group_starts]
        self._ends = ends[group_starts]
        self._text_bounds = np.append(group_starts, len(ends))

    def search(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of each match within a single text."""
        ends = self._stops(hashes)
        ends = ends[ends - words.bounds[words.text_of(ends)] >= self.length - 1]
        keys = self._key(hashes, ends)
        first = np.searchsorted(self._keys, keys, "left")
        counts = np.searchsorted(self._keys, keys, "right") - first
        ends = np.repeat(ends, counts)
        pattern_indices = concat_ranges(first, counts)
        is_match = self._equal(words, ends, self._ends[pattern_indices])
        return ends[is_match] - self.length + 1, pattern_indices[is_match]

    def origins(self, pattern_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's count in the source texts and the text index of each occurrence."""
        counts = (
            self._text_bounds[pattern_indices + 1] - self._text_bounds[pattern_indices]
        )
        return (
            counts,
            self._texts[concat_ranges(self._text_bounds[pattern_indices], counts)],
        )

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the last word index of each zero-shift window, scanning lanes in lockstep."""
        cursors = np.arange(self.length - 1, len(hashes), _LANE_SIZE)
        limits = np.minimum(cursors + _LANE_SIZE, len(hashes))
        candidate_ends = [cursors[:0]]
        while cursors.size:
            shifts = self._shifts[self._bucket(hashes, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _bucket(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_ngrams(hashes, ends, self._block) >> (64 - self._bits)

    def _key(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the bucket of each window's last block and the hash of its prefix into one key."""
        prefix = _hash_ngrams(hashes, ends - self._block, self.length - self._block)
        return (
            self._bucket(hashes, ends) << (64 - _BUCKET_BITS) | prefix >> _BUCKET_BITS
        )

    def _equal(
        self, words: Words, ends: np.ndarray, pattern_ends: np.ndarray
    ) -> np.ndarray:
        all_equal = np.ones(len(ends), bool)
        for offset in range(self.length):
            word_equal = pc.equal(
                words.spelling(ends - offset),
                self._words.spelling(pattern_ends - offset),
            )
            all_equal &= word_equal.to_numpy(zero_copy_only=False)
        return all_equal


def _hash_ngrams(hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    combined = np.zeros(len(ends), np.uint64)
    for offset in range(length):
        combined = (combined + hashes[ends - offset]) * GOLDEN_GAMMA
    return combined
