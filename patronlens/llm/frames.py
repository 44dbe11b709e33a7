"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.operators.frames import derive, project, aggregate_by
from patronlens.operators.joins import lookup_join
from patronlens.sources.folders import materialize

_SAMPLE_HASH_RANGE = 2**62


def lower_ascii(text: str) -> str:
    """Return a SQL expression that lowercases A to Z and leaves other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, evaluating ``value`` once even inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def pack_record(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Nest the input columns in a ``record`` struct so the added columns cannot clash with them."""
    return project(df, record="struct(*)", **expressions)


def unpack_record(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten ``record`` and append ``extra_columns``, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["record"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(df["record"][name].alias(name) for name in names), *extra_columns
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove documents whose id appears in ``rejected``, using a null-safe anti join.

    The ids are materialized first so Spark knows their size and can avoid shuffling the texts when
    the ids are small enough to broadcast.
    """
    rejected_ids = materialize(project(rejected, rejected_id="doc_id").distinct())
    return docs.join(
        rejected_ids,
        docs["doc_id"].eqNullSafe(rejected_ids["rejected_id"]),
        "left_anti",
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows for model fitting, hashing ``key`` for reproducibility."""
    hash_fraction = F.expr(
        f"pmod(xxhash64({key}), {_SAMPLE_HASH_RANGE}) / {_SAMPLE_HASH_RANGE}"
    )
    # Filtering first keeps the final sort small regardless of the number of upstream tasks.
    sample_rate = 2 * max_rows / max(df.count(), 1)
    return df.filter(hash_fraction < sample_rate).orderBy(hash_fraction).limit(max_rows)


def running_total(
    df: DataFrame, group_key: str, order_by: Sequence[str], amount: str
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the preceding rows in each non-null group.

    Rows are range-partitioned into roughly equal sizes, so a skewed group is spread across many
    tasks and only its per-partition totals are combined.
    """
    partitioned = df.repartitionByRange(group_key, *order_by)
    sliced = materialize(
        derive(
            partitioned, slice=f"struct({group_key}, spark_partition_id() AS number)"
        )
    )
    totals = aggregate_by(sliced, ["slice"], total=f"sum({amount})")
    offsets = project(
        totals,
        "slice",
        offset=f"sum(total) OVER (PARTITION BY slice.{group_key} ORDER BY slice.number) - total",
    )
    window_spec = (
        f"PARTITION BY slice ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    local_sums = derive(
        sliced, earlier=f"sum({amount}) OVER ({window_spec}) - ({amount})"
    )
    return project(
        lookup_join(local_sums, offsets, "slice"),
        *df.columns,
        before="offset + earlier",
    )
