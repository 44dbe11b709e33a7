"""Assign records to shards using weighted rendezvous hashing.

Each (key, shard) pair gets a hash-based score scaled by the shard's weight, and the key goes to the
highest-scoring shard. Shards receive keys in proportion to their weights. Scores are independent
across shards, so adding a shard only moves records into that shard, and setting a shard's weight
to 0 only reassigns that shard's records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.expressions import literal
from patronlens.llm.frames import let, pack_record, unpack_record
from patronlens.operators.frames import derive, project, aggregate_by
from patronlens.sources.folders import materialize

# Sort keys that reproduce the row order of the source files. Spark zero-pads part file numbers to
# only five digits, so longer file names must sort later.
STORED_ORDER = (
    "length(input_file_name())",
    "input_file_name()",
    "input_file_block_start()",
    "monotonically_increasing_id()",
)


def shard_id_expr(key: str, weights: Sequence[float]) -> str:
    """Build SQL for the zero-based shard id of ``key``. Null is hashed like any other key."""
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError("Shard weights must not be negative, and one must be positive")
    weight_literals = ", ".join(literal(float(weight)) for weight in weights)
    uniform = f"(shiftrightunsigned(xxhash64(_key, _shard), 12) + 0.5D) / {2**52}"
    scores = f"transform(array({weight_literals}), (_weight, _shard) -> _weight / -ln({uniform}))"
    best_shard = let(
        "_bids", scores, "int(array_position(_bids, array_max(_bids))) - 1"
    )
    # Hash the key as a string so that widening its column from int to bigint preserves its shard.
    return let("_key", f"xxhash64(string({key}))", best_shard)


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    order: Sequence[str] = ("xxhash64(doc_id)", "doc_id"),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard.

    Slots follow the ``order`` expressions, which default to a deterministic pseudorandom order.
    Rows with the same key, including duplicates and nulls, share a shard, and rows that tie in the
    sort order get adjacent slots. Text is not inspected. Empty input produces an empty result.

    The sort is range-partitioned, so even a large shard is numbered in parallel across tasks.
    """
    sort_keys = {f"rank_{i}": expression for i, expression in enumerate(order)}
    ordered = pack_record(
        records, shard=shard_id_expr(key, weights), **sort_keys
    ).orderBy("shard", *sort_keys)
    numbered = materialize(
        project(
            ordered,
            "record",
            "shard",
            task="spark_partition_id()",
            counter="monotonically_increasing_id()",
        )
    )
    partition_stats = aggregate_by(
        numbered, ["shard", "task"], rows="count(*)", first="min(counter)"
    )
    offsets = project(
        partition_stats,
        "shard",
        "task",
        shift="sum(rows) OVER (PARTITION BY shard ORDER BY task) - rows - first",
    )
    # Safe to broadcast: the rows are sorted, so there are at most (shards + partitions) offsets.
    joined = numbered.join(F.broadcast(offsets), ["shard", "task"])
    return unpack_record(derive(joined, slot="counter + shift"), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
