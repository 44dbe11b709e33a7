"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts.

Each shingle seeds a random permutation of the signature slots. Its hash value for a slot is that
slot's rank in the permutation plus a random fraction, and each slot stores the minimum value. As
with MinHash, two sets match in a slot with probability equal to their Jaccard similarity. However,
a shingle assigns rank 0 to only one slot, so the slots are correlated and the estimate has lower
variance. Permutations can also stop early once every slot holds a rank below the next one.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from patronlens.llm.words import GOLDEN_GAMMA, WHITE_SPACE, Words, mix64

_FRACTION_BITS = 40
_CHOICE_BITS = 64 - _FRACTION_BITS
_SHINGLE_BATCH_SIZE = 1 << 16


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit hashes. Set ``i`` is ``shingles[bounds[i]:bounds[i + 1]]``."""

    shingles: np.ndarray
    bounds: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's ``width``-word shingles. A shorter, non-blank text forms one shingle."""
    words = Words(texts, WHITE_SPACE)
    word_hashes = np.append(words.hashes(), np.zeros(width, np.uint64))
    words_remaining = np.repeat(words.bounds[1:], words.counts) - np.arange(len(words))
    shingle_hashes = np.zeros(len(words), np.uint64)
    for offset in range(width):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes += word_hashes[offset : offset + len(words)] * (
            words_remaining > offset
        )
    is_shingle_start = words_remaining >= width
    is_shingle_start[words.bounds[:-1][words.counts > 0]] = True

    shingles, offsets = _filter_shingles(
        ShingleSets(shingle_hashes, words.bounds), is_shingle_start
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    return _filter_shingles(ShingleSets(shingles, offsets), is_run_start[:-1])


def _filter_shingles(sets: ShingleSets, mask: np.ndarray) -> ShingleSets:
    num_dropped = np.searchsorted(np.flatnonzero(~mask), sets.bounds)
    return ShingleSets(sets.shingles[mask], sets.bounds - num_dropped)


def compute_signatures(sets: ShingleSets, num_slots: int) -> np.ndarray:
    """Return one signature row of ``num_slots`` minimum hash values per set."""
    sizes = np.diff(sets.bounds)
    signatures = np.full(
        (len(sizes), num_slots), num_slots << _FRACTION_BITS, np.uint64
    )
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    for start in range(0, len(set_ids), _SHINGLE_BATCH_SIZE):
        chunk = slice(start, start + _SHINGLE_BATCH_SIZE)
        first_set, last_set = set_ids[chunk][[0, -1]]
        _update_slot_minima(
            signatures[first_set : last_set + 1],
            set_ids[chunk] - first_set,
            sets.shingles[chunk],
        )
    return signatures


def _update_slot_minima(
    signatures: np.ndarray, set_ids: np.ndarray, seeds: np.ndarray
) -> None:
    """Run a vectorized Fisher-Yates shuffle, pruning shingles that can no longer lower a slot."""
    num_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(seeds)
    )
    row_offsets = np.arange(len(seeds)) * num_slots
    for rank in range(num_slots):
        is_active = (signatures.max(axis=1) >> _FRACTION_BITS >= rank)[set_ids]
        if not is_active.all():
            set_ids = set_ids[is_active]
            seeds = seeds[is_active]
            row_offsets = row_offsets[is_active]
        if not len(seeds):
            break
        seeds = seeds + GOLDEN_GAMMA
        random_bits = mix64(seeds)
        swap_offset = (random_bits & (1 << _CHOICE_BITS) - 1) * (
            num_slots - rank
        ) >> _CHOICE_BITS
        current_idx = row_offsets + rank
        swap_idx = current_idx + swap_offset.view(np.int64)
        slot = permutations[swap_idx]
        permutations[swap_idx] = permutations[current_idx]
        hash_values = random_bits >> _CHOICE_BITS | rank << _FRACTION_BITS
        np.minimum.at(signatures.reshape(-1), set_ids * num_slots + slot, hash_values)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per band of each signature, salted by position to keep bands distinct."""
    num_signatures, num_slots = signatures.shape
    salted_hashes = mix64(
        signatures + np.arange(num_slots, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return salted_hashes.reshape(num_signatures, num_bands, num_slots // num_bands).sum(
        axis=2
    )
