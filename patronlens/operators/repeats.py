"""Detect potential duplicate keys with a Bloom filter, without shuffling full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronlens.operators.frames import derive, project, aggregate_by

MAYBE_DUPLICATE_COLUMN = "_may_repeat"

_FINGERPRINT_BITS = 40

# A Bloom filter of at most 8 MiB. Each key sets one bit in each 64-bit word of one block.
_NUM_BLOCKS = 2**17
_WORDS_PER_BLOCK = 8


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into potential duplicates and rows whose key is guaranteed to be unique.

    Rows with the same key go to the same output. Only a short fingerprint of each key is shuffled,
    and duplicate fingerprints are broadcast as a Bloom filter of bounded size. The false positive
    rate is about 6% at ten million duplicate keys and rises beyond that, which adds work but does
    not affect correctness. The input is scanned several times, so it should be file-backed.
    """
    flagged = flag_duplicate_candidates(rows, keys, among=rows)
    return (
        flagged.filter(MAYBE_DUPLICATE_COLUMN).select(rows.columns),
        flagged.filter(f"NOT {MAYBE_DUPLICATE_COLUMN}").select(rows.columns),
    )


def flag_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], among: DataFrame
) -> DataFrame:
    """Add ``MAYBE_DUPLICATE_COLUMN``, false only if the key occurs at most once in ``among``."""
    fingerprint = (
        f"shiftrightunsigned(xxhash64({', '.join(keys)}), {64 - _FINGERPRINT_BITS})"
    )
    probe_exprs = {
        "_block": f"_fingerprint % {_NUM_BLOCKS}",
        "_probes": "xxhash64(_fingerprint)",
    }
    bit_masks = {
        f"_word{index}": f"shiftleft(1L, int(shiftright(_probes, {6 * index}) & 63))"
        for index in range(_WORDS_PER_BLOCK)
    }
    counts = aggregate_by(
        project(among, _fingerprint=fingerprint), ["_fingerprint"], n="count(*)"
    )
    bloom_filter = aggregate_by(
        derive(counts.filter("n > 1"), **probe_exprs),
        ["_block"],
        **{word: f"bit_or({mask})" for word, mask in bit_masks.items()},
    )
    hashed = derive(derive(rows, _fingerprint=fingerprint), **probe_exprs)
    probed = hashed.join(bloom_filter.hint("broadcast"), "_block", "left")
    might_contain = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
    )
    flagged = derive(
        probed, **{MAYBE_DUPLICATE_COLUMN: f"coalesce({might_contain}, false)"}
    )
    return flagged.select(*rows.columns, MAYBE_DUPLICATE_COLUMN)
