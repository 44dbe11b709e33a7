"""Detect and remove evaluation benchmark contamination in training documents."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronlens.llm.filtering import filter_by_text
from patronlens.llm.frames import pack_record, unpack_record
from patronlens.llm.words import PUNCTUATION, Words, list_array, slice_batches
from patronlens.llm.wu_manber import Patterns
from patronlens.operators.frames import derive, project, aggregate_by, union_all
from patronlens.operators.joins import lookup_join
from patronlens.sources.folders import materialize

WINDOW, MIN_PERCENT = 13, 5
BLOCK_BYTES = 8 << 20

_HITS_SCHEMA = "doc_id long, content long, n_words long, hit_words array<long>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure each document's n-gram overlap with the ``benchmark`` (``item_id``, ``text``).

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. Every
    n-gram of ``ngram_size`` words in an item is a search pattern; shorter items are matched whole.
    Returns one row per document with ``doc_id``, ``n_words``, ``hit_words`` (indices of words
    covered by a match), the matched ``item_ids`` (sorted as strings), and ``contaminated`` (true if
    matches cover at least ``min_percent`` percent of its words).

    Null and blank texts have no words and never match. Null item IDs become empty strings. Rows
    with the same ID and text are treated as one document. An empty benchmark leaves all documents
    clean, and empty ``docs`` produce an empty result.

    Document texts are never shuffled. The benchmark is sized and sent to the executors in blocks of
    about ``block_bytes``, and the documents are scanned once per block.
    """
    return _measure_contamination(
        docs, _split_benchmark(benchmark, block_bytes), ngram_size, min_percent
    ).drop("content")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns.

    Each row is evaluated on its own text, regardless of its ID. A single-block benchmark needs one
    scan and no shuffle. With multiple blocks, the matches are merged first and contaminated rows
    are removed with an anti join.
    """
    blocks = _split_benchmark(benchmark, block_bytes)
    if len(blocks) == 1:
        tables = _build_pattern_tables(
            blocks[0].toArrow()["text"].combine_chunks(), ngram_size
        )
        return filter_by_text(docs, partial(_compute_clean_mask, tables, min_percent))
    contaminated = _measure_contamination(docs, blocks, ngram_size, min_percent).filter(
        "contaminated"
    )
    contaminated_keys = materialize(
        project(contaminated, document="struct(doc_id, content)")
    )
    packed = pack_record(
        docs, document="struct(bigint(doc_id) AS doc_id, xxhash64(text) AS content)"
    )
    return unpack_record(
        lookup_join(packed, contaminated_keys, "document", "left_anti")
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into DataFrames of about ``block_bytes``."""
    items = project(
        benchmark, "text", item_id="coalesce(string(item_id), '')"
    ).distinct()
    total_bytes = (
        aggregate_by(items, [], size="sum(octet_length(text) + octet_length(item_id))")
        .first()
        .size
    )
    num_blocks = max(math.ceil((total_bytes or 0) / block_bytes), 1)
    block_id = f"pmod(xxhash64(item_id, text), {num_blocks})"
    return [
        items.filter(f"text IS NOT NULL AND {block_id} = {i}")
        for i in range(num_blocks)
    ]


def _measure_contamination(
    docs: DataFrame, blocks: Sequence[DataFrame], ngram_size: int, min_percent: int
) -> DataFrame:
    texts = project(docs, "text", doc_id="bigint(doc_id)", content="xxhash64(text)")
    block_results = []
    for block in blocks:
        items = block.toArrow()
        tables = _build_pattern_tables(items["text"].combine_chunks(), ngram_size)
        hits = texts.mapInArrow(
            partial(_search_batches, tables, items["item_id"].combine_chunks()),
            _HITS_SCHEMA,
        )
        block_results.append(
            hits.filter("size(hit_words) > 0") if block_results else hits
        )

    merged = aggregate_by(
        union_all(block_results),
        ["doc_id", "content", "n_words"],
        hit_words="sort_array(array_distinct(flatten(collect_set(hit_words))))",
        item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
    )
    return derive(
        merged,
        contaminated=f"size(hit_words) > 0 AND 100L * size(hit_words) >= {min_percent} * n_words",
    )


def _build_pattern_tables(items: pa.Array, ngram_size: int) -> list[Patterns]:
    """Build a Wu-Manber table per pattern length so short items do not limit every shift."""
    words = Words(items, PUNCTUATION)
    lengths = np.minimum(words.counts, ngram_size)
    return [
        Patterns(words, np.flatnonzero(lengths == length), length)
        for length in np.unique(lengths[lengths > 0]).tolist()
    ]


def _scan_patterns(
    tables: Sequence[Patterns], words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return matched word indices, plus matching (text, item) index pairs as two arrays."""
    hashes = words.hashes()
    hit_mask = np.zeros(len(words), bool)
    packed_pairs = [np.empty(0, np.int64)]
    for table in tables:
        starts, patterns = table.search(words, hashes)
        for offset in range(table.length):
            hit_mask[starts + offset] = True
        rows, patterns = np.divmod(
            np.unique(words.text_of(starts) << 32 | patterns), 1 << 32
        )
        counts, items = table.origins(patterns)
        packed_pairs.append(np.repeat(rows, counts) << 32 | items)
    return np.flatnonzero(hit_mask), *np.divmod(
        np.unique(np.concatenate(packed_pairs)), 1 << 32
    )


def _compute_clean_mask(
    tables: Sequence[Patterns], min_percent: int, texts: pa.Array
) -> np.ndarray:
    words = Words(texts, PUNCTUATION)
    hits, _, _ = _scan_patterns(tables, words)
    hit_counts = np.diff(np.searchsorted(hits, words.bounds))
    return (hit_counts == 0) | (100 * hit_counts < min_percent * words.counts)


def _search_batches(
    tables: Sequence[Patterns], item_ids: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"], PUNCTUATION)
        hits, rows, items = _scan_patterns(tables, words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "content": batch["content"],
                "n_words": words.counts,
                "hit_words": list_array(
                    np.searchsorted(hits, words.bounds),
                    hits - words.bounds[words.text_of(hits)],
                ),
                "item_ids": list_array(
                    np.searchsorted(rows, np.arange(batch.num_rows + 1)),
                    item_ids.take(items),
                ),
            }
        )
