"""Vectorized word tokenization and hashing for text batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SLICE_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by cumulative ``text`` size to limit memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        starts = np.flatnonzero(
            np.diff(counts_to_offsets(sizes)[:-1] // _SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


class Words:
    """A tokenized batch of texts, with ASCII letters lowercased.

    A word is a run of bytes that are not ``separators``. Null texts have no words. Words are
    indexed from 0 across the batch, and text ``i`` spans indices ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        # Pad so that every word has a space on both sides and 8-byte reads stay in bounds.
        self._data = b" ".join([b"", *raw, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self._data, np.uint8) != ord(" ")
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = self._edges[0::2]
        self.lengths = self._edges[1::2] - self.starts
        self.bounds = np.searchsorted(
            self.starts, counts_to_offsets([len(text) + 1 for text in raw])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spelling(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        # Words and gaps alternate, so their boundaries serve as offsets for a zero-copy array.
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), max(len(self._edges) - 1, 0), buffers
        )
        return segments.take(2 * word_indices)

    def read(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian uint64."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS.take(sizes, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        hashes = mix64(self.read(self.starts, self.lengths))
        hashes += self.lengths.astype(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = mix64(
            self.read(self.starts[indices] + offsets, self.lengths[indices] - offsets)
        )
        np.add.at(hashes, indices, mix64(chunk_hashes + offsets.astype(np.uint64)))
        return mix64(hashes)
