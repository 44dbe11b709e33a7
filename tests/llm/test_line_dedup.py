import math
import re
from collections import Counter, defaultdict

from patronlens.llm import jobs
from patronlens.llm.line_dedup import drop_recurring_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
)


def shape_of(line: str) -> tuple[str, ...]:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
    masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
    return tuple(masked if 2 * masked.count("<*>") <= len(tokens) else tokens)


def dedup_lines_in_memory(texts) -> dict[str, str]:
    """Map each text to a copy without recurring lines (in-memory reference implementation)."""
    texts_by_pattern = defaultdict(set)
    for text in texts:
        for pattern in filter(None, map(shape_of, text.split("\n"))):
            texts_by_pattern[pattern].add(text)
    token_counts = Counter()
    for pattern, matching_texts in texts_by_pattern.items():
        for position, token in enumerate(pattern):
            token_counts[len(pattern), pattern[:3], position, token] += len(
                matching_texts
            )

    def infer_template(pattern: tuple[str, ...]) -> tuple:
        counts = [
            token_counts[len(pattern), pattern[:3], *indexed_token]
            for indexed_token in enumerate(pattern)
        ]
        suffix_counts = sorted(counts[3:], reverse=True)
        min_count = (
            suffix_counts[math.ceil(len(suffix_counts) / 2) - 1] if suffix_counts else 0
        )
        return tuple(
            token if count >= min_count else None
            for token, count in zip(pattern, counts)
        )

    texts_by_template = defaultdict(set)
    for pattern, matching_texts in texts_by_pattern.items():
        texts_by_template[infer_template(pattern)] |= matching_texts
    return {
        text: "\n".join(
            line
            for line in text.split("\n")
            if len(texts_by_template[infer_template(shape_of(line))]) < 3
        )
        for text in texts
    }


def test_drops_templated_lines_and_keeps_prose(spark, rng):
    tables = ("1 2 3", "4 5 6", "7 8 9")
    bodies = [
        f"{generate_text(rng, 20)}\n\n{table}\nAt the end {generate_text(rng, 6)}"
        for table in tables
    ]
    texts = [
        f"Page {page} of 12\n{body}\nThanks for subscribing to {name}  today\r"
        for page, body, name in zip(
            (1, 2, 10), bodies, ("Maria", "Chen", "Ade"), strict=True
        )
    ]
    rows = drop_recurring_lines(make_df(spark, enumerate(texts))).collect()
    assert sorted(map(tuple, rows)) == [
        (doc_id, body, 6, 2, [0, 5]) for doc_id, body in enumerate(bodies)
    ]


def test_duplicate_texts_and_repeats_within_a_text_count_once(spark, rng):
    shared_line = generate_text(rng, 9)
    repetitive_text = "\n".join([generate_text(rng, 5)] * 20)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        f"{shared_line}\nfirst",
        f"{shared_line}\nsecond",
        repetitive_text,
    ]
    rows = [*enumerate(texts), (None, repetitive_text), (None, repetitive_text)]
    cleaned = drop_recurring_lines(
        with_conflicting_columns(make_df(spark, rows))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in cleaned) == Counter(rows)
    assert {(row.n_dropped, row.lines, row.document) for row in cleaned} == {
        (0, "mine", "mine")
    }
    assert {row.n_lines for row in cleaned if row.text is None} == {0}


def test_drops_all_recurring_lines_from_long_text(spark):
    long_text = "\n".join(["All rights reserved.", "own words"] * 50_000)
    texts = [long_text, "All rights reserved.", "x\nAll rights reserved."]
    rows = sorted(drop_recurring_lines(make_df(spark, enumerate(texts))).collect())
    assert [row.text for row in rows] == ["\n".join(["own words"] * 50_000), "", "x"]


def test_lines_with_shared_prefixes_match_in_memory_reference(spark, rng):
    def generate_line() -> str:
        return " ".join(
            rng.choices("ab", k=3) + rng.choices("abcdefg12", k=rng.randint(0, 7))
        )

    texts = ["\n".join(generate_line() for _ in range(4)) for _ in range(150)]
    expected = dedup_lines_in_memory(texts)
    rows = drop_recurring_lines(make_df(spark, enumerate(texts))).collect()
    assert [row.text for row in sorted(rows)] == [expected[text] for text in texts]


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(make_df(spark, [])).collect() == []


def test_job_matches_in_memory_reference(spark, sample_corpus, sample_texts):
    result = jobs.recurring_lines(spark, sample_corpus)
    expected = dedup_lines_in_memory(sample_texts.values())
    assert {row.doc_id: row.text for row in result.collect()} == {
        doc_id: expected[text] for doc_id, text in sample_texts.items()
    }
    assert not uses_python_worker(result)


def test_shuffles_texts_once(spark, configure, sample_corpus):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )
    result = drop_recurring_lines(jobs.read_table(spark, sample_corpus, "documents"))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert len(re.findall(r"FileScan .*documents\.parquet", plan)) == 1
