import duckdb
import pytest

from patronlens.llm import jobs
from patronlens.llm.exact_dedup import (
    BUCKET_BYTES,
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_first_occurrences,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def assert_agrees_with_sql(result, docs):
    expected = (
        duckdb.connect().register("documents", docs.toArrow()).sql(EXACT_DUPLICATES_SQL)
    )
    assert result.columns == expected.columns
    assert sorted(map(tuple, result.collect()), key=str) == sorted(
        expected.fetchall(), key=str
    )


def test_find_first_occurrences_handles_hash_collisions():
    contents = [b"a", b"b", b"a", b"", b"b", b"ab"]
    assert find_first_occurrences(contents, [12] * 6) == [0, 1, 0, 3, 1, 5]


@pytest.mark.parametrize("bucket_bytes", [BUCKET_BYTES, 3000])
def test_handles_skewed_texts_and_bucket_overflow(spark, configure, rng, bucket_bytes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    hot_text = generate_text(rng, 30)
    long_text = generate_text(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", "\n"),
        long_text + ".",
    ]
    texts += [hot_text + " " * rng.randint(0, 3) for _ in range(300)]
    texts += [generate_text(rng, 1) for _ in range(600)]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *enumerate(texts[:40]),
        (None, hot_text),
        (None, "alone"),
    ]
    docs = make_df(spark, rows)
    assert_agrees_with_sql(
        find_exact_duplicates(with_conflicting_columns(docs), bucket_bytes), docs
    )


def test_keeps_longest_raw_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (4, "a b"),
        (3, "a\tb"),
        (3, "a\tb"),
        (5, "a\u00a0b"),
        (6, None),
        (7, " "),
    ]
    actual = sorted(
        tuple(row[:4]) for row in find_exact_duplicates(make_df(spark, rows)).collect()
    )
    assert actual == [
        (1, 3, 4, False),
        (3, 3, 4, False),
        (3, 3, 4, True),
        (4, 3, 4, False),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]


@pytest.mark.parametrize(
    "repeats", [[], [(2, "ab"), (2, "a b"), (3, None), (None, "c")]]
)
def test_keeps_one_row_per_group_and_preserves_columns(spark, repeats):
    expected = [(2, "a b"), (2, "other"), (3, None), (None, "c")]
    docs = with_conflicting_columns(
        make_df(spark, [(1, "ab"), (4, ""), *expected, *repeats])
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated.collect()), key=str) == expected


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_corpus):
    docs = jobs.read_table(spark, sample_corpus, "documents")
    assert_agrees_with_sql(jobs.exact_duplicates(spark, sample_corpus), docs)
