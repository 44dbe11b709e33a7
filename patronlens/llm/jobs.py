"""Jobs that run the corpus operators on full tables with production settings.

The data directory contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet. The
jobs report each operator's result for every row, with checksums for comparing runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlens.functions.expressions import literal, is_in
from patronlens.llm.curriculum import plan_mix, assign_schedules_round_robin
from patronlens.llm.decontamination import find_contamination
from patronlens.llm.exact_dedup import find_exact_duplicates
from patronlens.llm.html_extraction import (
    extract_articles,
    fit_weights,
    label_by_markup,
)
from patronlens.llm.line_dedup import drop_recurring_lines
from patronlens.llm.near_dedup import SimilarityConfig, find_near_duplicates
from patronlens.llm.secret_scan import BASE_RULES, find_secrets
from patronlens.llm.sharding import assign_shards, shard_id_expr
from patronlens.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from patronlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListEntry,
    apply_url_list,
    classify_urls,
    mine_rules,
)
from patronlens.operators.frames import derive, project

URL_LIST = (
    ListEntry(ALLOW, "com", "/"),
    ListEntry(BLOCK, "example.com", "/en/"),
    ListEntry(ALLOW, "www.example.com", "/en/"),
    ListEntry(BLOCK, "net", "/es/"),
    ListEntry(BLOCK, "net", "/fr/"),
)

# Source weights at the start, middle and end of training, averaging 3, 1 and 2. The mix shifts
# from high-weight sources toward lower-weight ones as training progresses.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.0, 2.5))
MIX_BUDGET, MIX_EPOCHS = 1.5, 2

SHARD_WEIGHTS = (1.0,) * 24

# Hold out the labels of a third of the documents from training to measure accuracy.
HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Build the production curriculum for the given documents."""
    return plan_mix(
        docs, assign_schedules_round_robin(docs, SCHEDULES), MIX_BUDGET, MIX_EPOCHS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 85% of their three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(words=3, percent=85)).drop(
        "n_rows"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark item, and flag overlap of 5% or more."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return project(
        contamination,
        "doc_id",
        "n_words",
        n_hit="bigint(size(hit_words))",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs by the allow/block list, falling back to rules mined from its matches."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = mine_rules(apply_url_list(pages, URL_LIST))
    return classify_urls(pages, URL_LIST, rules).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a training run of 150% of the corpus and report each document's first position."""
    plan = build_mix_plan(read_table(spark, data_dir, "documents"))
    report = project(
        plan,
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        position="get(positions, 0)",
    )
    return report.orderBy(report["position"].asc_nulls_last(), "doc_id")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article landmark tags."""
    pages = read_table(spark, data_dir, "pages")
    articles = extract_articles(pages, fit_weights(label_by_markup(pages)))
    return derive(articles, n_chars="bigint(length(text))")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document, with counts and a checksum of base rule matches."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    kinds = [rule.kind for rule in BASE_RULES]
    base_spans_expr = f"filter(secrets, s -> {is_in('s.kind', kinds)})"
    return project(
        find_secrets(read_table(spark, data_dir, "documents")),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(secrets, s -> s.kind = '{kind}')))"
            for kind in kinds
        },
        base_sha256=f"sha2({format_spans(base_spans_expr)}, 256)",
        spans=format_spans("secrets"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and select one to keep per group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in three or more distinct texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).drop("dropped_lines")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards by id, and report their assignments if a shard were added."""
    content_expr = "binary(coalesce(text, ''))"
    manifest = project(
        read_table(spark, data_dir, "documents"),
        "doc_id",
        size=f"8L + length({content_expr})",
        text_crc32=f"crc32({content_expr})",
        law="'key'",
    )
    return derive(
        assign_shards(manifest, SHARD_WEIGHTS),
        grown_shard=shard_id_expr("doc_id", (*SHARD_WEIGHTS, 1)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag those whose label was held out."""
    docs = read_table(spark, data_dir, "documents")
    return project(
        score_toxicity(docs, train_toxicity_model(spark, data_dir)),
        "doc_id",
        held_out=HELD_OUT,
        score="score",
        predicted=f"int(score >= {literal(THRESHOLD)})",
    )
