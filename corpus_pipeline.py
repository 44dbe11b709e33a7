"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the session, the previous stage's output and the corpus directory. All stages but
the last preserve the input columns, regardless of their names. Null and blank texts pass the three
filters but are excluded from the mix because they contain no words. Deduplication keeps one copy of
duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from patronlens.llm.curriculum import apply_mix
from patronlens.llm.decontamination import drop_contaminated
from patronlens.llm.jobs import (
    SHARD_WEIGHTS,
    build_mix_plan,
    read_table,
    train_toxicity_model,
)
from patronlens.llm.near_dedup import drop_near_duplicates
from patronlens.llm.sharding import STORED_ORDER, assign_shards, write_shards
from patronlens.llm.toxicity import drop_toxic
from patronlens.session import create_session
from patronlens.sources.folders import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one per group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights and sort them into training order."""
    return apply_mix(docs, build_mix_plan(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot. Slots preserve the training order within each shard."""
    return assign_shards(docs, SHARD_WEIGHTS, order=STORED_ORDER)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a corpus folder and write a folder of Parquet files per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args(argv)
    write_shards(run(create_session(), arguments.corpus), arguments.output)


if __name__ == "__main__":
    main()
