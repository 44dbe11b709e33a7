"""A trigram index for finding the candidate documents that a regular expression may match.

Any match of ``(secret|token)=`` contains either all of sec, ecr, cre, ret and et=, or all of tok,
oke, ken and en=. This Boolean query is derived from the pattern and evaluated against the posting
lists of its trigrams. Texts and patterns are lowercased, so one index serves both case-sensitive
and case-insensitive searches.

A posting list is a bitmap over document ids, stored as one row per 64 ids. This keeps very common
trigrams from becoming hot keys and makes posting list intersection a bitwise AND.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import DataFrame

from patronlens.functions.expressions import literal
from patronlens.operators.frames import project, aggregate_by

# A document's bitmap block and its bit within that block. A null id shares the bit of id 0.
BLOCK = "shiftright(bigint(coalesce(doc_id, 0)), 6)"
BIT = "shiftleft(1L, int(coalesce(doc_id, 0) & 63))"

_MAX_EXACT_STRINGS = 32
_CHUNK_BYTES = 256


class Query(NamedTuple):
    """A Boolean query that requires all (``&``) or any (``|``) of its trigrams and subqueries."""

    operator: str
    terms: tuple[Query | str, ...]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)

    def bitmap(self) -> str:
        """Return SQL that computes a block's candidate bitmap from its ``postings`` map."""
        operands = (
            (
                f"coalesce(postings[{literal(term)}], 0L)"
                if isinstance(term, str)
                else term.bitmap()
            )
            for term in self.terms
        )
        return "(" + f" {self.operator} ".join(operands) + ")"


def trigram_query(pattern: str) -> Query | None:
    """Return a query that every matching text satisfies, or None if no trigram is required."""
    return _to_required_query(_analyze_sequence(syntax.parse(pattern)))


def build_index(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Build posting lists for the given ASCII trigrams as ``trigram``, ``block`` and ``bits``."""
    # Slicing bytes takes constant time, while slicing a string scans characters from its start.
    texts = project(docs, block=BLOCK, bit=BIT, bytes="binary(lower(text))")
    starts = f"sequence(1, length(bytes) + 1, {_CHUNK_BYTES})"
    chunks = project(
        texts,
        "block",
        "bit",
        chunk=f"explode(transform({starts}, at -> substring(bytes, at, {_CHUNK_BYTES + 2})))",
    )
    positions = chunks.selectExpr(
        "*", "explode(sequence(1, greatest(length(chunk) - 2, 1))) AS at"
    )
    occurrences = project(
        positions, "block", "bit", trigram="string(substring(chunk, at, 3))"
    )
    filtered = occurrences.filter(occurrences["trigram"].isin(sorted(trigrams)))
    return aggregate_by(filtered, ["trigram", "block"], bits="bit_or(bit)")


def query_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with one ``candidates`` bitmap per query."""
    blocks = aggregate_by(
        index,
        ["block"],
        postings="map_from_entries(collect_list(struct(trigram, bits)))",
    )
    bitmaps = ", ".join(query.bitmap() for query in queries)
    candidates = project(blocks, "block", candidates=f"array({bitmaps})")
    return candidates.filter("exists(candidates, bits -> bits != 0)")


# Analysis result for a subpattern: all strings it can match, a required query, or None if unknown.
_MatchInfo = frozenset[str] | Query | None


def _to_required_query(known: _MatchInfo) -> Query | None:
    if not isinstance(known, frozenset):
        return known
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in sorted(known)
    )


def _all_of(terms: Iterable[Query | str | None]) -> Query | None:
    required = tuple(dict.fromkeys(term for term in terms if term))
    return Query("&", required) if required else None


def _any_of(terms: Iterable[Query | None]) -> Query | None:
    alternatives = tuple(dict.fromkeys(terms))
    return None if None in alternatives else Query("|", alternatives)


def _analyze_sequence(elements: Iterable[tuple]) -> _MatchInfo:
    """Analyze a sequence, concatenating adjacent exact string sets up to the size limit."""
    segments: list[_MatchInfo] = []
    exact = frozenset({""})
    for element in elements:
        info = _analyze_element(*element)
        if not isinstance(info, frozenset):
            segments += [exact, info]
            exact = frozenset({""})
        elif len(exact) * len(info) > _MAX_EXACT_STRINGS:
            segments.append(exact)
            exact = info
        else:
            exact = frozenset(prefix + suffix for prefix in exact for suffix in info)
    return _all_of(map(_to_required_query, [*segments, exact])) if segments else exact


def _analyze_element(opcode: object, value: object) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _to_ascii_set([value])
        case syntax.IN if all(op in (syntax.LITERAL, syntax.RANGE) for op, _ in value):
            ranges = [arg if op is syntax.RANGE else (arg, arg) for op, arg in value]
            return _to_ascii_set(
                [code for low, high in ranges for code in range(low, high + 1)]
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return frozenset({""})
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch) for branch in value[1]]
            if all(isinstance(branch, frozenset) for branch in branches):
                return frozenset().union(*branches)
            return _any_of(map(_to_required_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if min_repeats > 0:
                return _to_required_query(
                    _analyze_sequence(list(body) * min(min_repeats, 3))
                )
            info = _analyze_sequence(body)
            return (
                info | {""}
                if max_repeats == 1 and isinstance(info, frozenset)
                else None
            )
    return None


def _to_ascii_set(codes: Sequence[int]) -> frozenset[str] | None:
    return frozenset(chr(code).lower() for code in codes) if max(codes) < 128 else None
