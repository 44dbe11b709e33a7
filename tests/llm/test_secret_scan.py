import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.llm import jobs
from patronlens.llm.secret_scan import BASE_RULES, FORMAT_RULES, Rule, find_secrets
from patronlens.llm.trigram_index import Query, query_index, build_index, trigram_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
)

RULES = BASE_RULES + FORMAT_RULES

# All of these credentials are fake test data.
FAKE_SECRETS = [
    "PassWord = 'made-up-1'",
    'api_key":"0123456789abcdef01234567"',
    "token=token: abcdefg",
    "secret=short",
    "AKIA" + "X" * 16,
    "AKIA" + "X" * 15,
    "f" * 23,
    "-----BEGIN MADE UP PRIVATE KEY-----",
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 12,
    "sk_live_" + "x" * 16,
    "AIza" + "x" * 35,
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "Bearer 0" + "x" * 20,
    "https://nobody:made-up@example.com/",
]


def find_secret_spans(text: str | None, rules=RULES) -> list[tuple[str, int, int]]:
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text
    return {"&": all, "|": any}[query.operator](
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in RULES if rule.kind != "hex"),
        r"ab(cd|e)?fgh",
        r"(abc)+d*(efg|hij[kl]){2,3}",
        r"x.(ab){2}y|z{3,}é",
    ],
)
@given(st.data())
@settings(deadline=None, max_examples=25)
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    query = trigram_query(pattern)
    assert matches_query(query, text.lower()) and not matches_query(
        query, "plain words"
    )


@pytest.mark.parametrize(
    "pattern", [r"[0-9a-f]{24,}", r"abc|d", r"(abc)?d", r"a.b.c", r"\d{9}"]
)
def test_query_is_none_without_required_trigrams(pattern):
    assert trigram_query(pattern) is None


def test_index_finds_trigrams_at_every_offset_without_false_positives(spark):
    rows = [
        (offset, "é" * (offset // 2) + "-" * (offset % 2) + "NEEDLE")
        for offset in range(600)
    ]
    query = trigram_query("needle")
    index = build_index(
        make_df(spark, [*rows, (700, "need"), (701, "edle")]), query.trigrams()
    )
    candidate_ids = [
        64 * row.block + bit
        for row in query_index(index, [query]).collect()
        for bit in range(64)
        if row.candidates[0] >> bit & 1
    ]
    assert sorted(candidate_ids) == list(range(600))


@pytest.mark.parametrize("rules", [RULES, BASE_RULES[2:]])
def test_spans_match_full_scan(spark, rng, rules):
    texts = [
        *EDGE_CASE_TEXTS,
        *FAKE_SECRETS,
        " \U0001f600é ".join(FAKE_SECRETS),
        " ".join(FAKE_SECRETS * 400),
    ]
    rows = [
        *enumerate(texts, -3),
        (0, FAKE_SECRETS[0]),
        (0, FAKE_SECRETS[0]),
        (None, FAKE_SECRETS[4]),
    ]
    rows.append((2**62, f"{generate_text(rng, 100_000)} {FAKE_SECRETS[1]}"))
    scanned_rows = find_secrets(
        with_conflicting_columns(make_df(spark, rows)), rules
    ).collect()

    expected = [(doc_id, find_secret_spans(text, rules)) for doc_id, text in rows]
    assert {kind for _, spans in expected for kind, _, _ in spans} == {
        r.kind for r in rules
    }
    actual = [(row.doc_id, list(map(tuple, row.secrets))) for row in scanned_rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_df(spark, [])).collect() == []


def test_rejects_pattern_matching_empty_string():
    with pytest.raises(ValueError, match="empty"):
        Rule("anything", "x*")


def test_job_matches_full_scan(spark, sample_corpus, sample_texts):
    result_df = jobs.secret_spans(spark, sample_corpus)
    rows = result_df.collect()
    assert not uses_python_worker(result_df)
    assert len(rows) == len(sample_texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_secret_spans(sample_texts[row.doc_id], BASE_RULES)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
