"""Filter documents with a Python predicate on their text, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronlens.llm.words import slice_batches

TextPredicate = Callable[[pa.Array], np.ndarray]


def filter_by_text(docs: DataFrame, passes: TextPredicate) -> DataFrame:
    """Return the rows whose ``text`` satisfies ``passes``, with all columns. Runs map-side."""
    # Rename the other columns by position, since Arrow rejects dotted and duplicate names.
    names = (
        "text" if name.lower() == "text" else f"_{i}"
        for i, name in enumerate(docs.columns)
    )
    renamed = docs.toDF(*names)
    return renamed.mapInArrow(partial(_filter_batches, passes), renamed.schema).toDF(
        *docs.columns
    )


def _filter_batches(
    passes: TextPredicate, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield batch.filter(passes(batch["text"]))
