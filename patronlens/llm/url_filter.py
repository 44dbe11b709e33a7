"""URL filtering with a curated allow/block list, falling back to mined association rules.

Each URL is split into a set of tokens such as ``host:casino`` or ``path:en``. FP-growth finds the
token sets that frequently co-occur with a verdict in labelled URLs. Those that meet the confidence
threshold and have higher confidence than any of their subsets become rules. A URL is classified by
its highest-confidence matching rule, found through an inverted index on each rule's rarest token.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from patronlens.functions.expressions import case_when, literal
from patronlens.llm.frames import lower_ascii, pack_record, unpack_record
from patronlens.operators.frames import derive, project, aggregate_by, union_all
from patronlens.operators.joins import lookup_join
from patronlens.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = literal("://([^/?#]*)([^?#]*)([^#]*)")
_LETTERS_PATTERN = literal(r"\p{L}+")
_HOST, _PATH, _QUERY = (
    f"coalesce(regexp_extract(url, {_URL_PARTS_PATTERN}, {n}), '')" for n in (1, 2, 3)
)


class ListEntry(NamedTuple):
    """A verdict for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def fits(self) -> str:
        return (
            f"endswith(concat('.', host), {literal('.' + self.host)})"
            f" AND startswith(path, {literal(self.path)})"
        )


def apply_url_list(pages: DataFrame, entries: Sequence[ListEntry]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching entry.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path follows it up to a ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``. Ties go to the first entry. If no entry matches, rule and verdict are null.
    """
    entries_by_condition: dict[str, ListEntry] = {}
    for entry in sorted(entries, key=lambda entry: -len(entry.name)):
        entries_by_condition.setdefault(entry.fits, entry)
    names = {condition: entry.name for condition, entry in entries_by_condition.items()}
    verdicts = {
        condition: entry.verdict for condition, entry in entries_by_condition.items()
    }
    annotated = derive(
        pack_record(pages, host=lower_ascii(_HOST), path=_PATH),
        rule=f"string({case_when(names)})",
        verdict=f"string({case_when(verdicts)})",
    )
    return unpack_record(annotated, "host", "path", "rule", "verdict")


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.9,
    max_length: int = 3,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine association rules from URLs labelled with a ``verdict``.

    Returns ``antecedent``, ``verdict``, ``support`` and ``confidence``. A rule has up to
    ``max_length`` tokens. Its support is the number of distinct labelled URLs with all its tokens
    and its verdict, and must reach both ``min_count`` and the fraction ``min_support``.

    FP-growth enumerates every subset of a frequent basket, so URLs with more than ``basket_tokens``
    frequent tokens are mined level-wise instead. This threshold does not affect the result.
    Rows with a null URL or verdict are ignored, a URL with both verdicts counts towards each, and
    the result is empty if there are no labels.
    """
    labels = labelled_urls.select("url", "verdict").dropna().distinct()
    examples = materialize(
        aggregate_by(
            derive(labels, tokens=_url_tokens_expr()),
            ["tokens", "verdict"],
            urls="count(*)",
        )
    )
    url_count = aggregate_by(examples, [], urls="coalesce(sum(urls), 0)").first().urls
    min_support_count = max(min_count, min_support * url_count)
    if url_count < min_support_count:
        empty = examples.limit(0)
        return project(
            empty, antecedent="tokens", verdict="verdict", support="0L", confidence="0D"
        )

    baskets = materialize(_build_baskets(examples, min_support_count))
    short_baskets = baskets.filter(f"size(items) <= {basket_tokens}")
    long_baskets = baskets.filter(f"size(items) > {basket_tokens}")
    candidates = _mine_frequent_itemsets(
        labels, short_baskets, (min_support_count - 0.5) / url_count
    )
    metrics = _compute_rule_metrics(
        examples, candidates.filter(f"size(antecedent) BETWEEN 1 AND {max_length}")
    )
    if not long_baskets.isEmpty():
        combined = union_all(
            [
                metrics,
                *_mine_rules_levelwise(
                    examples, long_baskets, min_support_count, max_length
                ),
            ]
        )
        metrics = aggregate_by(
            pack_record(combined, rule="struct(sort_array(antecedent), verdict)"),
            ["rule"],
            one="min(record)",
        ).select("one.*")

    meets_thresholds = (
        f"support >= {min_support_count} AND confidence >= {min_confidence}"
    )
    rules = materialize(metrics.filter(meets_thresholds).drop("matched"))
    supersets = project(
        rules, tokens="antecedent", own_verdict="verdict", own="confidence"
    )
    redundant = _match_rules(supersets, rules).filter(
        "size(antecedent) < size(tokens) AND verdict = own_verdict AND confidence >= own"
    )
    redundant_keys = project(redundant, "verdict", antecedent="tokens")
    return materialize(rules.join(redundant_keys, ["antecedent", "verdict"], "anti"))


def classify_urls(
    pages: DataFrame, entries: Sequence[ListEntry], rules: DataFrame
) -> DataFrame:
    """Classify URLs with :func:`apply_url_list`, falling back to the mined ``rules``.

    The highest-confidence matching rule sets the verdict and is recorded in ``mined_rule``. Ties
    prefer higher support, then allow over block. Unmatched and null URLs are allowed. All input
    rows and columns are preserved, including duplicate rows, and empty input gives empty output.
    """
    annotated = pack_record(
        apply_url_list(pages, entries),
        listed="verdict",
        tokens=f"IF(rule IS NULL, {_url_tokens_expr()}, NULL)",
    )
    best_rules = aggregate_by(
        _match_rules(annotated.select("tokens").distinct(), rules),
        ["tokens"],
        best="min(struct(-confidence, -support, verdict, sort_array(antecedent) AS antecedent))",
    )
    classified = derive(
        lookup_join(annotated, best_rules, "tokens", "left"),
        verdict=f"coalesce(listed, best.verdict, '{ALLOW}')",
        mined_rule="array_join(best.antecedent, ' ')",
    )
    return unpack_record(classified, "verdict", "mined_rule")


def _url_tokens_expr() -> str:
    """Return SQL for the sorted, distinct alphabetic tokens of ``url``, prefixed by component."""
    token_arrays = ", ".join(
        f"transform(regexp_extract_all(lower({part}), {_LETTERS_PATTERN}, 0), run -> '{name}:' || run)"
        for name, part in {"host": _HOST, "path": _PATH, "query": _QUERY}.items()
    )
    return f"sort_array(array_distinct(concat({token_arrays})))"


def _build_baskets(examples: DataFrame, min_support_count: float) -> DataFrame:
    """Return the frequent ``items`` in each set of ``tokens``, rarest first."""
    occurrences = derive(examples, token="explode(tokens)")
    frequent = aggregate_by(occurrences, ["token"], seen="sum(urls)").filter(
        f"seen >= {min_support_count}"
    )
    return aggregate_by(
        lookup_join(occurrences, frequent, "token"),
        ["tokens"],
        items="sort_array(collect_set(struct(seen, token))).token",
    )


def _mine_frequent_itemsets(
    labels: DataFrame, baskets: DataFrame, min_support: float
) -> DataFrame:
    """Find the ``antecedent`` and ``verdict`` pairs in the baskets that reach ``min_support``."""
    joined = lookup_join(
        derive(labels, tokens=_url_tokens_expr()), baskets, "tokens", "left"
    )
    items = project(joined, items="array_append(coalesce(items, array()), verdict)")
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=min_support)
        .fit(materialize(items))
        .freqItemsets
    )
    # FP-growth lists the rarest item first. Preserve that order for the inverted index.
    return project(
        itemsets,
        antecedent="filter(items, item -> contains(item, ':'))",
        verdict="get(filter(items, item -> NOT contains(item, ':')), 0)",
    ).filter("verdict IS NOT NULL")


def _mine_rules_levelwise(
    examples: DataFrame, baskets: DataFrame, min_support_count: float, max_length: int
) -> Iterator[DataFrame]:
    """Yield candidate rules from the baskets with their metrics, one DataFrame per rule length.

    A rule is not extended if it is infrequent, has 100% confidence, or matches the same URLs
    without its last token. Any superset would be infrequent too, or no better than a subset.
    """
    frontier = project(
        lookup_join(examples, baskets, "tokens"),
        "items",
        rule="struct(CAST(array() AS ARRAY<STRING>) AS antecedent, verdict)",
        matched="bigint(NULL)",
    )
    for _ in range(max_length):
        extended = project(
            frontier.distinct().selectExpr("*", "posexplode(items) AS (place, token)"),
            items="slice(items, place + 2, size(items))",
            rule="struct(array_append(rule.antecedent, token) AS antecedent, rule.verdict)",
            matched_before="matched",
        )
        metrics = materialize(
            _compute_rule_metrics(examples, extended.select("rule.*").distinct())
        )
        yield metrics
        extendable = project(
            metrics.filter(f"support >= {min_support_count} AND support < matched"),
            "matched",
            rule="struct(antecedent, verdict)",
        )
        narrowed = lookup_join(extended, extendable, "rule").filter(
            "NOT matched <=> matched_before"
        )
        frontier = narrowed.drop("matched_before")


def _compute_rule_metrics(examples: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the ``matched`` URL count, ``support`` and ``confidence`` of each candidate rule."""
    counts = aggregate_by(
        _match_rules(
            project(examples, "tokens", "urls", label="verdict"),
            materialize(candidates),
        ),
        ["antecedent", "verdict"],
        matched="sum(urls)",
        support="sum(IF(label = verdict, urls, 0))",
    )
    return derive(counts, confidence="support / matched")


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose antecedent is a subset of the row's ``tokens``."""
    index = derive(rules, token="antecedent[0]")
    candidates = derive(df, token="explode(tokens)").join(index, "token")
    return candidates.filter(
        "forall(antecedent, wanted -> array_contains(tokens, wanted))"
    )
