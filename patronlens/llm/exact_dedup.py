"""Exact deduplication using Grace hash partitioning.

Records are spilled to the shared directory and partitioned into buckets by content hash. A bucket
that fits in memory is deduplicated with an open-addressing hash table that compares full contents,
so hash collisions cannot merge different texts. Unresolved records from oversized buckets are
spilled again and repartitioned with a different hash until every bucket fits.

Rehashing cannot split a bucket skewed by copies of one text, so each hash table forwards only one
record per distinct content: first in the input tasks, then in each part of an oversized bucket.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patronlens.functions.expressions import literal
from patronlens.llm.frames import pack_record, unpack_record, exclude_documents
from patronlens.llm.words import WHITE_SPACE
from patronlens.operators.frames import derive, project, aggregate_by
from patronlens.operators.joins import lookup_join
from patronlens.sources.folders import materialize

BUCKET_BYTES = 32 << 20

# Spill file schema. ``winner``, ``keep_id`` and ``group_size`` are partial results from a single
# hash table. ``content`` and ``content_bytes`` are set only on rows that need another pass.
_SPILL_SCHEMA = pa.schema(
    {
        "record": pa.int64(),
        "doc_id": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "winner": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "content": pa.binary(),
        "content_bytes": pa.int64(),
    }
)
_RESULT_COLUMNS = ("winner", "keep_id", "group_size")
_RECORD_OVERHEAD = 400
_BUCKETS_PER_TASK = 8

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT
    doc_id,
    first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept,
    sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Each group keeps the row with the longest original text, breaking ties by smallest id, nulls
    last. Returns one row per input row with ``doc_id``, ``keep_id`` (the id of the kept row),
    ``group_size``, ``kept`` and ``text_sha256`` (the hash of the text without whitespace).

    Null, empty and blank texts form one group. Identical rows count as duplicates, and only one is
    kept. Empty input returns an empty result. Each task holds about ``bucket_bytes`` of content in
    memory at a time, or a few texts if they exceed that size.
    """
    records = project(
        docs, "text", doc_id="bigint(doc_id)", record="monotonically_increasing_id()"
    )
    spills = [
        materialize(records.mapInArrow(_read_records, from_arrow_schema(_SPILL_SCHEMA)))
    ]
    for level in count():
        spill = _partition_spill(spills[-1], level, bucket_bytes)
        if spill is None:
            break
        spills.append(spill)

    resolved = spills.pop()
    for earlier_spill in reversed(spills):
        later_results = project(
            resolved, winner="record", later=f"struct({', '.join(_RESULT_COLUMNS)})"
        )
        resolved = project(
            lookup_join(earlier_spill, later_results, "winner", "left"),
            "record",
            "doc_id",
            "digest",
            **{
                name: f"IF(later IS NULL, {name}, later.{name})"
                for name in _RESULT_COLUMNS
            },
        )
    return project(
        resolved,
        "doc_id",
        "keep_id",
        "group_size",
        kept="record = winner",
        text_sha256="lower(hex(digest))",
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the row that :func:`find_exact_duplicates` keeps for each group, with all columns."""
    groups = materialize(find_exact_duplicates(docs, bucket_bytes))
    dropped = groups.where("NOT kept")
    # If an id has both kept and dropped rows, they can only be distinguished by text.
    ambiguous = groups.where("kept").join(
        project(dropped, dropped_id="doc_id").distinct(),
        F.expr("doc_id <=> dropped_id"),
        "semi",
    )
    if ambiguous.isEmpty():
        return exclude_documents(docs, dropped)
    digest_expr = (
        f"sha2(translate(coalesce(text, ''), {literal(WHITE_SPACE.decode())}, ''), 256)"
    )
    candidates = pack_record(
        docs, key=f"struct(bigint(doc_id) AS doc_id, {digest_expr} AS text_sha256)"
    ).join(project(ambiguous, key="struct(doc_id, text_sha256)"), "key", "semi")
    longest = aggregate_by(
        candidates, ["key"], record="max_by(record, length(coalesce(record.text, '')))"
    )
    return exclude_documents(docs, dropped).unionByName(unpack_record(longest))


def _partition_spill(
    spill: DataFrame, level: int, bucket_bytes: int
) -> DataFrame | None:
    """Deduplicate unresolved records by bucket into a new spill, or return None if none remain."""
    # Cap the estimated size so any bucket fits eight records and copies of a huge text still merge.
    size_expr = f"least(content_bytes + {_RECORD_OVERHEAD}, {bucket_bytes} / 8)"
    records = derive(spill.where("content_bytes IS NOT NULL"), load=size_expr)
    total_bytes = aggregate_by(records, [], load="sum(load)").first().load
    if total_bytes is None:
        return None

    num_partitions = int(spill.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        math.ceil(4 * total_bytes / bucket_bytes), _BUCKETS_PER_TASK * num_partitions
    )
    records = derive(records, bucket=f"pmod(xxhash64({level}, digest), {num_buckets})")
    part_counts = aggregate_by(
        records, ["bucket"], parts=f"ceil(sum(load) / {bucket_bytes})"
    )
    salted = derive(
        lookup_join(
            records, materialize(part_counts.where("parts > 1")), "bucket", "left"
        ),
        part=f"pmod(xxhash64({level}, record), parts)",
    )
    return materialize(
        salted.groupBy("bucket", "part").applyInArrow(
            _deduplicate_bucket, from_arrow_schema(_SPILL_SCHEMA)
        )
    )


def _read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].fill_null("")
        contents = [
            text.as_py().translate(None, WHITE_SPACE)
            for text in texts.cast(pa.large_binary())
        ]
        yield _select_winners(
            {
                "record": batch["record"].to_pylist(),
                "doc_id": batch["doc_id"].to_pylist(),
                "length": pc.utf8_length(texts).to_pylist(),
                "digest": [hashlib.sha256(content).digest() for content in contents],
                "group_size": [1] * len(contents),
                "content": contents,
            },
            complete=False,
        )


def _deduplicate_bucket(bucket: pa.Table) -> pa.Table:
    rows = bucket.select(
        ["record", "doc_id", "length", "digest", "group_size", "content"]
    )
    is_unsplit = bucket["part"].null_count > 0
    return pa.Table.from_batches(
        [_select_winners(rows.to_pydict(), complete=is_unsplit)]
    )


def _select_winners(columns: dict[str, list], complete: bool) -> pa.RecordBatch:
    """Select the row to keep per group; unless ``complete``, forward it to the next pass."""
    doc_ids = columns["doc_id"]
    lengths = columns["length"]
    record_ids = columns["record"]
    sort_order = sorted(
        range(len(doc_ids)),
        key=lambda i: (-lengths[i], doc_ids[i] is None, doc_ids[i] or 0, record_ids[i]),
    )
    columns = {
        name: [values[i] for i in sort_order] for name, values in columns.items()
    }
    winners = find_first_occurrences(
        columns["content"], [int.from_bytes(digest) for digest in columns["digest"]]
    )
    group_sizes = [0] * len(winners)
    for winner, size in zip(winners, columns["group_size"], strict=True):
        group_sizes[winner] += size
    unresolved_contents = [
        None if complete or winners[index] != index else content
        for index, content in enumerate(columns["content"])
    ]
    results = {
        "winner": [columns["record"][winner] for winner in winners],
        "keep_id": [columns["doc_id"][winner] for winner in winners],
        "group_size": [group_sizes[winner] for winner in winners],
        "content": unresolved_contents,
        "content_bytes": [
            None if content is None else len(content) for content in unresolved_contents
        ],
    }
    return pa.RecordBatch.from_pydict(columns | results, _SPILL_SCHEMA)


def find_first_occurrences(
    contents: Sequence[bytes], hashes: Sequence[int]
) -> list[int]:
    """Return the index of each value's first occurrence, using a linear-probing hash table."""
    table: list[int | None] = [None] * (2 * len(contents) + 1)
    first_indices = []
    for index, content in enumerate(contents):
        slot = hashes[index] % len(table)
        while table[slot] is not None and contents[table[slot]] != content:
            slot = (slot + 1) % len(table)
        if table[slot] is None:
            table[slot] = index
        first_indices.append(table[slot])
    return first_indices
