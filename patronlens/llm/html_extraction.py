"""Extract a web page's article as its maximum-scoring contiguous token subsequence.

A page is a sequence of words and tags. The probability that each kind of token is inside the
article is learned from labelled pages. Words are scored by that probability (positive) and tags by
its logarithm (negative). A single linear scan then finds the span with the highest total score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from patronlens.llm.frames import bounded_sample
from patronlens.llm.html_tokens import (
    FURNITURE,
    INSIDE,
    LINK,
    OUTSIDE,
    PLAIN,
    TEXT,
    UNMARKED,
    Context,
    tokenize,
)
from patronlens.operators.frames import aggregate_by

# Prior probabilities of being inside the article, as (word, tag) pairs.
_PRIORS = {
    (INSIDE, PLAIN): (0.99, 0.95),
    (INSIDE, LINK): (0.99, 0.95),
    (INSIDE, FURNITURE): (0.01, 0.99),
    (OUTSIDE, PLAIN): (0.001, 0.01),
    (OUTSIDE, LINK): (0.001, 0.01),
    (OUTSIDE, FURNITURE): (0.001, 0.01),
    (UNMARKED, PLAIN): (0.8, 0.1),
    (UNMARKED, LINK): (0.1, 0.1),
    (UNMARKED, FURNITURE): (0.001, 0.5),
}
_PRIOR_PAGES = 3
_TOKEN_KIND_COLUMNS = ("name", "zone", "holder", "container")
_COUNTS_SCHEMA = "name string, zone string, holder string, container string, inside double, pages long"


class TokenWeights:
    """Scoring model for words and tags, given their context.

    ``counts`` maps a token's name and context to the number of pages where it was inside the
    article and the total number of pages where it appeared. A container of None aggregates all
    containers. Because sites differ, those counts are weighted only as much as the prior, while
    counts for a named container can override it.
    """

    def __init__(self, counts: Mapping[tuple, tuple[float, int]] | None = None) -> None:
        self._counts = dict(counts or {})

    def weight(self, name: str, context: Context) -> float:
        prior = _PRIORS[context.zone, context.holder][name != TEXT]
        probability = (
            prior + self._updated(prior, name, context.zone, context.holder, None)
        ) / 2
        if context.container:
            probability = self._updated(probability, name, *context)
        return probability if name == TEXT else math.log(probability)

    def _updated(self, prior: float, *kind: str | None) -> float:
        inside_count, page_count = self._counts.get(kind, (0, 0))
        return (inside_count + _PRIOR_PAGES * prior) / (page_count + _PRIOR_PAGES)


def label_by_markup(pages: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Automatically label sampled pages that have text in an ``article`` or ``main`` element.

    Samples at most ``max_pages`` pages. The result can be passed to :func:`fit_weights`.
    """
    sample = bounded_sample(pages.select("page_id", "html"), "page_id", max_pages)
    return sample.mapInArrow(
        _find_marked_regions, "html string, content_start long, content_end long"
    )


def fit_weights(labelled_pages: DataFrame, max_kinds: int = 50_000) -> TokenWeights:
    """Fit token weights on pages whose article is ``html[content_start:content_end]``.

    Only the top ``max_kinds`` token kinds by page count are learned. The rest keep their priors, as
    do all kinds if there are no labelled pages. Rows containing nulls are ignored.
    """
    pages = labelled_pages.select("html", "content_start", "content_end").dropna()
    counts = aggregate_by(
        pages.mapInArrow(_count_token_kinds, _COUNTS_SCHEMA),
        _TOKEN_KIND_COLUMNS,
        inside="sum(inside)",
        pages="sum(pages)",
    )
    rows = (
        counts.orderBy(counts["pages"].desc(), *_TOKEN_KIND_COLUMNS)
        .limit(max_kinds)
        .collect()
    )
    return TokenWeights(
        {
            tuple(row[: len(_TOKEN_KIND_COLUMNS)]): (row.inside, row.pages)
            for row in rows
        }
    )


def extract_articles(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted article ``text`` for each row.

    Boilerplate within the best span, such as an ad between paragraphs, is excluded. Character
    references are decoded, and block boundaries and whitespace runs collapse to single spaces. A
    page that is null or has no text yields an empty string. Ties go to the first span. Duplicate
    rows are preserved, empty input returns an empty result, and runtime is linear in page length.
    """
    selected = pages.select("page_id", "url", "html")
    schema = selected.withColumnRenamed("html", "text").schema
    return selected.mapInArrow(partial(_extract_article_batches, weights), schema)


def extract_article_text(html: str, weights: TokenWeights) -> str:
    """Extract the main text of a single page."""
    tokens = tokenize(html)
    scores = {kind: weights.weight(*kind) for kind in {token[:2] for token in tokens}}
    best_span = find_max_subarray(
        scores[name, context] * (len(html[start:end].split()) if name == TEXT else 1)
        for name, context, start, end in tokens
    )
    fragments = []
    for token in tokens[best_span]:
        if token.name == TEXT and token.context.holder != FURNITURE:
            fragments.append(_unescape_html(html[token.start : token.end]))
        elif token.breaks_text:
            fragments.append(" ")
    return " ".join("".join(fragments).split())


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first slice with the largest positive sum, or an empty one (Kadane's algorithm)."""
    best_span, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = running_sum
    return best_span


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are not valid code points anyway.
        return text


def _extract_article_batches(
    weights: TokenWeights, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            extract_article_text(html.as_py() or "", weights) for html in batch["html"]
        ]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(texts, batch["html"].type)
        )


def _find_marked_regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for html in batch["html"].drop_null().to_pylist():
            article_tokens = [
                token
                for token in tokenize(html)
                if token.name == TEXT
                and token.context.zone == INSIDE
                and token.context.holder != FURNITURE
                and not html[token.start : token.end].isspace()
            ]
            if article_tokens:
                start = article_tokens[0].start
                end = article_tokens[-1].end
                rows.append({"html": html, "content_start": start, "content_end": end})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _count_token_kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each token kind, count pages and sum the per-page fraction inside the article."""
    inside_counts, page_counts = Counter(), Counter()
    for page in (page for batch in batches for page in batch.to_pylist()):
        article_token_counts = Counter()
        token_counts = Counter()
        for name, (zone, holder, container), start, end in tokenize(page["html"]):
            count = len(page["html"][start:end].split()) if name == TEXT else 1
            # Pages with landmark tags also serve as training data for pages without them.
            for training_zone in {zone, UNMARKED}:
                for kind in (
                    (name, training_zone, holder, None),
                    (name, training_zone, holder, container),
                ):
                    token_counts[kind] += count
                    article_token_counts[kind] += count * (
                        page["content_start"] <= start < page["content_end"]
                    )
        for kind, count in (+token_counts).items():
            inside_counts[kind] += article_token_counts[kind] / count
            page_counts[kind] += 1
    key_columns = [
        pa.array([kind[i] for kind in page_counts], pa.string())
        for i in range(len(_TOKEN_KIND_COLUMNS))
    ]
    count_columns = [
        pa.array(inside_counts.values(), pa.float64()),
        pa.array(page_counts.values(), pa.int64()),
    ]
    yield pa.record_batch(
        [*key_columns, *count_columns], names=[*_TOKEN_KIND_COLUMNS, "inside", "pages"]
    )
