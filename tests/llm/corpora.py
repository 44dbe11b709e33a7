"""Small synthetic corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    _hash before bit block bucket bytes component content document host line lines lot node number
    position rank_0 record rejected_id rule score secrets shard size slice slot task token tokens
    toxic verdict version
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "É é\u00a0İ \U0001f600 \x00 x",
    "a" * 50_000,
]


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))


def has_shuffle(df: DataFrame) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = "ba be di do fa ge hu ka lo mi nu pe ra so ti vu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_clusters(
    texts: Mapping[int, str | None], shingle_size: int, threshold_pct: int
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, by all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, shingle_size)))
        for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        min_size, max_size = sorted((len(left_set), len(right_set)))
        if not min_size or 100 * min_size < threshold_pct * max_size:
            continue
        overlap = len(left_set & right_set)
        if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(cluster) for doc_id, cluster in clusters.items()}


def brute_force_benchmark_hits(
    texts: Mapping[int, str | None], items: Iterable[Sequence], ngram_size: int = 13
) -> dict[int, tuple[int, list[int], list[str]]]:
    """Map each id to its word count, matched positions and matched item ids, by exhaustive search."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram: dict[tuple[str, ...], set[str]] = {}
    for item_id, text in items:
        item_words = tokenize(text)
        for start in range(
            max(len(item_words) - ngram_size + 1, 1) if item_words else 0
        ):
            item_id_str = "" if item_id is None else str(item_id)
            item_ids_by_ngram.setdefault(
                item_words[start : start + ngram_size], set()
            ).add(item_id_str)
    ngram_lengths = set(map(len, item_ids_by_ngram))

    hits = {}
    for doc_id, text in texts.items():
        doc_words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(doc_words) - length + 1):
                if (ngram := doc_words[start : start + length]) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        hits[doc_id] = (len(doc_words), sorted(hit_positions), sorted(item_ids))
    return hits
