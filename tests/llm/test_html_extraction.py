import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.llm import jobs
from patronlens.llm.html_extraction import (
    TokenWeights,
    extract_article_text,
    find_max_subarray,
    extract_articles,
    fit_weights,
    label_by_markup,
)
from tests.llm.corpora import make_df, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
LABELLED_PAGE_SCHEMA = "html string, content_start long, content_end long"


def extract_marked_text(html: str) -> str:
    article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    return " ".join(
        unescape(re.sub("<[^>]*>", " ", article_html.replace("<b>", ""))).split()
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([-1, 2, -5, 2]) == slice(1, 2)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("no  markup,\n 1 < 2", "no markup, 1 < 2"),
        ("<article>un<b>bro</b>ken<br>line<P>next</ARTICLE>", "unbroken line next"),
        ("<main>&lt;p&gt; &amp;amp; &#233;&#x1F600;</main>", "<p> &amp; é\U0001f600"),
        ('<main>a<script>x="</p></main>"</script> <!-- <p>no --> b</main>', "a b"),
        ('<main><a title="x > y" href=/a/>a link</a> stays</main>', "a link stays"),
        (
            '<main><p class="ad">buy this<p>one <svg/>two<nav><p>menu</nav>three',
            "one two three",
        ),
        ("<title>only a title</title><nav>and a menu</nav>", ""),
        ("<main>cut <a href='off", "cut"),
    ],
)
def test_html_parsing_matches_browser_behaviour(html, text):
    assert extract_article_text(html, TokenWeights()) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' ap&#;", "<!--", "<script>", "<main>", "</p>", "<li>"]
        )
    )
)
@settings(deadline=None)
def test_handles_malformed_html(fragments):
    text = extract_article_text("".join(fragments), TokenWeights())
    assert text == " ".join(text.split())


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_boilerplate_around_and_within_article(rng, wrapper):
    title = generate_text(rng, 8)
    first_para = generate_text(rng, 60)
    second_para = generate_text(rng, 30)
    links = "".join(f"<li><a href=/x>{generate_text(rng, 2)}</a>" for _ in range(9))
    html = f"""<body class="has-sidebar"><header>{generate_text(rng, 9)}</header><ul>{links}</ul>
        <div id="cookie-notice">{generate_text(rng, 40)}</div>
        <{wrapper}><h1>{title}</h1><p>{first_para}</p><div class="ad"><p>{generate_text(rng, 20)}</p></div>
        <p>{second_para}</p></{wrapper}>
        <section class="comments"><article><p>{generate_text(rng, 500)}</p></article></section>
        <form><label>{generate_text(rng, 5)}</label></form><footer>{generate_text(rng, 30)}</footer>"""
    assert (
        extract_article_text(html, TokenWeights())
        == f"{title} {first_para} {second_para}"
    )


def test_fitted_weights_find_content_with_opaque_class_names(spark, rng):
    def make_labelled_page() -> tuple[str, int, int]:
        prefix = f'<div class="k"><p>{generate_text(rng, 90)}</p></div><div class="q">'
        text = generate_text(rng, 40)
        return f"{prefix}{text}</div>", len(prefix), len(prefix) + len(text)

    weights = fit_weights(
        make_df(
            spark,
            [*(make_labelled_page() for _ in range(200)), (None, 0, 1)],
            LABELLED_PAGE_SCHEMA,
        )
    )
    html, start, end = make_labelled_page()
    assert extract_article_text(html, TokenWeights()) != html[start:end]
    assert extract_article_text(html, weights) == html[start:end]


def test_returns_one_row_per_edge_case_page(spark):
    long_html = "<main>" + "<div><p>word " * 50_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(3, "u", "<p>a</p>")] * 2,
        (4, "", long_html),
    ]
    pages = with_conflicting_columns(
        make_df(spark, [*rows, (None, "u", "&#" + "9" * 5000)], PAGE_SCHEMA)
    )
    articles = extract_articles(pages, fit_weights(label_by_markup(pages))).collect()
    assert len(articles) == 6
    assert [row.text for row in articles[:5]] == [
        "",
        "",
        "a",
        "a",
        " ".join(["word"] * 50_000),
    ]


def test_empty_input_returns_no_rows(spark):
    pages = make_df(spark, [], PAGE_SCHEMA)
    assert extract_articles(pages, fit_weights(label_by_markup(pages))).collect() == []


def test_job_extracts_article_tag_content(spark, sample_corpus):
    pages = jobs.read_table(spark, sample_corpus, "pages").collect()
    rows = jobs.page_articles(spark, sample_corpus).collect()
    expected = {page.page_id: extract_marked_text(page.html) for page in pages}
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_extracts_held_out_pages_without_article_tags(spark, sample_corpus):
    pages = jobs.read_table(spark, sample_corpus, "pages")
    weights = fit_weights(label_by_markup(pages.filter("page_id % 2 = 0")))
    extracted_chars = expected_chars = 0
    for page in pages.filter("page_id % 2 = 1").collect():
        text = extract_article_text(page.html.replace("article>", "div>"), weights)
        assert text in extract_marked_text(page.html)
        extracted_chars = extracted_chars + len(text)
        expected_chars = expected_chars + len(extract_marked_text(page.html))
    assert extracted_chars / expected_chars > 0.99
