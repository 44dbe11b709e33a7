import re
from collections import Counter
from itertools import combinations

import pytest

from patronlens.llm import jobs
from patronlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListEntry,
    apply_url_list,
    classify_urls,
    mine_rules,
)
from tests.llm.corpora import (
    make_df,
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
)

LABELLED_URL_SCHEMA = "url string, verdict string"

EXPECTED_BY_URL = {
    "https://Shop.COM/x?a=/b": ("shop.com", "/x", "com/", ALLOW),
    "https://shop.com": ("shop.com", "", None, None),
    "https://example.com/en/1#top": ("example.com", "/en/1", "example.com/en/", BLOCK),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "https://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
    "x://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://net/es/": ("net", "/es/", "net/es/", BLOCK),
    "http://É.net?to=http://b.net/fr/": ("É.net", "", None, None),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def generate_labelled_urls(rng, count: int) -> list[tuple[str, str]]:
    """Generate synthetic (url, verdict) rows with 2% label noise.

    A URL is blocked if its host is "casino", or if its host is "free" and its topic is "pills".
    """
    rows = []
    for _ in range(count):
        host = rng.choice(["casino", "free", "news", "shop", "wiki"])
        topic = rng.choice(["pills", "books", "maps"])
        should_block = host == "casino" or (host, topic) == ("free", "pills")
        url = f"https://{host}.{rng.choice(['test', 'example'])}/{topic}/{rng.randrange(10**9)}"
        rows.append((url, BLOCK if should_block != (rng.random() < 0.02) else ALLOW))
    return rows


def brute_force_rule_support(rows, least: int, confidence: float) -> dict[tuple, int]:
    """Return the support of each rule by counting every subset of up to three tokens per URL."""
    antecedent_counts = Counter()
    rule_counts = Counter()
    for url, verdict in set(rows):
        host, path = re.match("https://([^/]*)(.*)", url).groups()
        parts = {"host": host, "path": path}
        tokens = {
            f"{part}:{word}"
            for part in parts
            for word in re.findall("[a-z]+", parts[part])
        }
        for subset in (
            frozenset(s) for size in (1, 2, 3) for s in combinations(tokens, size)
        ):
            antecedent_counts[subset] += 1
            rule_counts[subset, verdict] += 1
    confidence_by_rule = {
        rule: count / antecedent_counts[rule[0]]
        for rule, count in rule_counts.items()
        if count >= least and count / antecedent_counts[rule[0]] >= confidence
    }
    return {
        (tokens, verdict): rule_counts[tokens, verdict]
        for (tokens, verdict), rule_confidence in confidence_by_rule.items()
        if not any(
            t < tokens and v == verdict and c >= rule_confidence
            for (t, v), c in confidence_by_rule.items()
        )
    }


def test_longest_matching_entry_takes_precedence(spark):
    pages_df = make_df(spark, [(url,) for url in EXPECTED_BY_URL], "url string")
    assert {
        row[0]: tuple(row[1:])
        for row in apply_url_list(pages_df, jobs.URL_LIST).collect()
    } == EXPECTED_BY_URL


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark, rng):
    train_rows = generate_labelled_urls(rng, 900)
    test_rows = generate_labelled_urls(rng, 300)
    edge_cases = [
        (None, BLOCK),
        ("https://wiki.test/maps/", None),
        *train_rows[:1] * 300,
    ]
    rules_df = mine_rules(
        with_conflicting_columns(
            make_df(spark, train_rows + edge_cases, LABELLED_URL_SCHEMA)
        )
    )
    support_by_rule = {
        (frozenset(row.antecedent), row.verdict): row.support
        for row in rules_df.collect()
    }
    assert support_by_rule == brute_force_rule_support(
        train_rows, least=5, confidence=0.9
    )
    assert (frozenset({"host:free", "path:pills"}), BLOCK) in support_by_rule

    allowed_rows = [
        ("https://casino.test/help", ALLOW),
        (None, ALLOW),
        (None, ALLOW),
        ("", ALLOW),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, test_rows + allowed_rows, "url string, truth string")
    )
    classified = classify_urls(
        pages_df, [ListEntry(ALLOW, "casino.test", "/help")], rules_df
    ).collect()
    assert len(classified) == len(test_rows + allowed_rows) and {
        row.tokens for row in classified
    } == {"mine"}
    assert sum(row.verdict == row.truth for row in classified) / len(classified) > 0.95
    assert {row.verdict for row in classified if (row.url, ALLOW) in allowed_rows} == {
        ALLOW
    }


@pytest.mark.parametrize("basket_tokens", [0, 10])
def test_mines_all_rules_from_long_urls(spark, rng, basket_tokens):
    rows = []
    for i in range(300):
        topics = rng.sample("abcdefghijkl", rng.randint(4, 12))
        xor_tokens = [word for word in ("x", "y") if rng.random() < 0.5]
        # Synthetic URLs. The verdict depends on x XOR y, so neither token is predictive alone.
        url = f"https://site.test/{'/'.join(topics + xor_tokens)}/{i}"
        rows.append((url, ALLOW if len(xor_tokens) == 1 else BLOCK))
    labelled_df = make_df(spark, rows, LABELLED_URL_SCHEMA)
    rules = mine_rules(
        labelled_df, min_confidence=0.55, basket_tokens=basket_tokens
    ).collect()
    support_by_rule = {
        (frozenset(row.antecedent), row.verdict): row.support for row in rules
    }
    assert support_by_rule == brute_force_rule_support(rows, least=5, confidence=0.55)
    assert (
        len(support_by_rule) == len(rules)
        and (frozenset({"path:x", "path:y"}), BLOCK) in support_by_rule
    )


def test_long_shared_path_does_not_cause_combinatorial_explosion(spark, rng):
    path = generate_text(rng, 300).replace(" ", "/")
    rows = [(f"https://farm.test/{path}/{i}", BLOCK) for i in range(100)]
    rows += [(f"https://wiki.test/{i}", ALLOW) for i in range(200)]
    mislabelled_row = (f"https://farm.test/{path}/100", ALLOW)
    rules_df = mine_rules(make_df(spark, [*rows, mislabelled_row], LABELLED_URL_SCHEMA))
    classified = classify_urls(
        make_df(spark, rows, LABELLED_URL_SCHEMA), [], rules_df
    ).collect()
    assert {row.url: row.verdict for row in classified} == dict(rows)


@pytest.mark.parametrize("urls", [[], ["https://casino.test/"]])
def test_allows_all_urls_without_labels(spark, urls):
    pages_df = make_df(spark, [(url, None) for url in urls], LABELLED_URL_SCHEMA)
    classified = classify_urls(pages_df, [], mine_rules(pages_df)).collect()
    assert [(row.verdict, row.mined_rule) for row in classified] == [
        (ALLOW, None)
    ] * len(urls)


def test_job_classifies_every_page_and_applies_url_list(spark, sample_corpus):
    result_df = jobs.url_verdicts(spark, sample_corpus)
    rows = result_df.collect()
    assert not uses_python_worker(result_df)
    assert len(rows) == jobs.read_table(spark, sample_corpus, "pages").count()
    verdict_by_entry = {entry.name: entry.verdict for entry in jobs.URL_LIST}
    assert all(row.verdict == verdict_by_entry[row.rule] for row in rows if row.rule)
    assert {row.verdict for row in rows if not row.rule} == {ALLOW, BLOCK}
