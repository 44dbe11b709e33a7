"""Scan documents for credentials using regular expressions with a trigram index prefilter."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from patronlens.functions.expressions import literal
from patronlens.llm.frames import let
from patronlens.llm.trigram_index import (
    BIT,
    BLOCK,
    query_index,
    build_index,
    trigram_query,
)
from patronlens.operators.frames import project
from patronlens.operators.joins import lookup_join
from patronlens.sources.folders import materialize

_PREFIX_SUM_CHUNK_SIZE = 256


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Matches whose ``group`` is shorter than ``min_length`` are ignored.

    The pattern must have the same semantics in Java, which executes it, and in Python, which
    extracts its trigrams. Every match must be at least one character long.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self) -> None:
        if re.fullmatch(self.pattern, ""):
            raise ValueError(f"The pattern of {self.kind} matches the empty text")


# Generic patterns: credential assignments, access key ids and hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Secrets in the published formats of widely used services and standards.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"),
    Rule("github_token", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer\x20+[A-Za-z0-9+/_.~-]*[0-9][A-Za-z0-9+/_.~=-]{15,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``: spans with ``kind``, ``start`` and ``end``.

    Each rule finds its leftmost non-overlapping matches. Offsets are zero-based code point
    positions with an exclusive end. Spans are sorted by start offset, then by rule order.

    A rule runs only on documents that match its trigram query, or on all documents if it has no
    required trigrams. Null and empty texts have no spans. Rows with duplicate or null ids are
    scanned independently. Empty input produces an empty result.
    """
    queries = {rule: query for rule in rules if (query := trigram_query(rule.pattern))}
    texts = project(docs, "doc_id", "text", block=BLOCK, bit=BIT)
    if queries:
        trigrams = set().union(*(query.trigrams() for query in queries.values()))
        index = build_index(docs.select("doc_id", "text"), trigrams)
        candidates = materialize(query_index(index, list(queries.values())))
        texts = lookup_join(texts, candidates, "block", "left")

    prefilters = {
        rule: f"(candidates[{query_idx}] & bit) != 0"
        for query_idx, rule in enumerate(queries)
    }
    scan_exprs = ", ".join(
        f"IF(text IS NOT NULL AND {prefilters.get(rule, 'true')}, {_spans(rule, rank)}, array())"
        for rank, rule in enumerate(rules)
    )
    secrets_expr = f"""transform(
        sort_array(concat({scan_exprs})), span -> struct(span.kind, span.start, span.end)
    )"""
    # Wrap the scan in a generator so Spark does not re-evaluate it for every use of the column.
    return project(texts, "doc_id", secrets=f"explode(array({secrets_expr}))")


def _spans(rule: Rule, rank: int) -> str:
    """Build SQL for a rule's spans by summing match and gap lengths, as Spark reports no offsets."""
    pattern = literal(rule.pattern)
    segment_lengths = (
        "transform(matches, (found, i) -> length(gaps[i]) + length(found))"
    )
    end_offsets = _prefix_sums(
        let("gaps", f"split(text, {pattern}, -1)", segment_lengths)
    )
    spans = f"""zip_with(matches, {end_offsets}, (found, stop) -> named_struct(
        'start', stop - length(found), 'rank', {rank}, 'end', stop, 'kind', {literal(rule.kind)}
    ))"""
    captures = (
        f"regexp_extract_all(text, {pattern}, {rule.group})"
        if rule.group
        else "matches"
    )
    valid_spans = let(
        "parts",
        captures,
        f"filter({spans}, (span, i) -> length(parts[i]) >= {rule.min_length})",
    )
    matches = f"regexp_extract_all(text, {pattern}, 0)"
    return let("matches", matches, f"IF(size(matches) = 0, array(), {valid_spans})")


def _prefix_sums(array_expr: str) -> str:
    """Build SQL for a non-empty array's prefix sums, in chunks because each append makes a copy."""
    chunk_sums = f"""slice(aggregate(
        slice(numbers, at, {_PREFIX_SUM_CHUNK_SIZE}),
        array(coalesce(try_element_at(try_element_at(pieces, -1), -1), 0)),
        (sums, number) -> array_append(sums, element_at(sums, -1) + number)
    ), 2, {_PREFIX_SUM_CHUNK_SIZE})"""
    chunks = f"""aggregate(
        sequence(1, size(numbers), {_PREFIX_SUM_CHUNK_SIZE}),
        CAST(array() AS ARRAY<ARRAY<INT>>),
        (pieces, at) -> array_append(pieces, {chunk_sums})
    )"""
    return let("numbers", array_expr, f"flatten({chunks})")
