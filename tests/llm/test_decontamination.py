import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.llm import jobs
from patronlens.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from patronlens.llm.words import PUNCTUATION, Words
from patronlens.llm.wu_manber import Patterns
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_benchmark_hits,
    make_df,
    generate_text,
    has_shuffle,
    with_conflicting_columns,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"
WORD_STRATEGY = st.sampled_from("abc")


class CollidingWords(Words):
    def hashes(self) -> np.ndarray:
        return np.zeros(len(self), np.uint64)


@given(
    st.integers(1, 6),
    st.lists(st.lists(WORD_STRATEGY, min_size=6, max_size=9), min_size=1, max_size=3),
    st.lists(st.lists(WORD_STRATEGY, max_size=200), max_size=4),
    st.sampled_from([Words, CollidingWords]),
)
@settings(deadline=None)
def test_search_is_exact_despite_shifts_and_hash_collisions(
    ngram_size, items, texts, words_cls
):
    patterns, words = (
        words_cls(pa.array(map(" ".join, word_lists), pa.string()), PUNCTUATION)
        for word_lists in (items, texts)
    )
    starts, _ = Patterns(patterns, np.arange(len(items)), ngram_size).search(
        words, words.hashes()
    )
    ngrams = {
        tuple(item[i : i + ngram_size])
        for item in items
        for i in range(len(item) - ngram_size + 1)
    }
    assert sorted(starts) == [
        offset + i
        for offset, text in zip(words.bounds, texts)
        for i in range(len(text))
        if tuple(text[i : i + ngram_size]) in ngrams
    ]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 400])
def test_hits_match_brute_force(spark, rng, block_bytes):
    long_item = generate_text(rng, 40)
    short_item = generate_text(rng, 13)
    items = [
        (10, long_item),
        (9, long_item),
        (2, short_item),
        (2, short_item),
        (3, "two words"),
        (4, "one"),
    ]
    items += [(5, None), (6, "?!"), (None, "x"), (2, generate_text(rng, 20))]
    words = long_item.split()
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 100_000)} {', '.join(words[5:30]).upper()}.",
        " ".join(words[:12]),
        " ".join(words[12:]),
        f"{short_item} {short_item} two-words {generate_text(rng, 30)} {long_item}",
    ]
    texts_by_id = dict(enumerate(texts)) | {None: long_item}
    docs = make_df(spark, [*texts_by_id.items(), (3, texts[3])])

    rows = find_contamination(
        docs, make_df(spark, items, BENCHMARK_ITEM_SCHEMA), block_bytes=block_bytes
    ).collect()
    assert len(rows) == len(texts_by_id)
    assert {row[0]: tuple(row[1:4]) for row in rows} == brute_force_benchmark_hits(
        texts_by_id, items
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 40])
def test_drops_rows_with_at_least_five_percent_benchmark_overlap(
    spark, rng, block_bytes
):
    item = generate_text(rng, 13)
    clean_rows = [
        (2, f"{item} {generate_text(rng, 248)}"),
        (3, None),
        (1, "a"),
        (1, "a"),
        (None, ""),
    ]
    contaminated_rows = [(1, f"{item} {generate_text(rng, 247)}"), (None, item)]
    docs = with_conflicting_columns(make_df(spark, clean_rows + contaminated_rows))
    benchmark = with_conflicting_columns(
        make_df(spark, [(1, item)], BENCHMARK_ITEM_SCHEMA)
    )
    decontaminated = drop_contaminated(docs, benchmark, block_bytes=block_bytes)
    assert decontaminated.columns == docs.columns
    assert has_shuffle(decontaminated) == (block_bytes != BLOCK_BYTES)
    assert Counter(row[:2] for row in decontaminated.collect()) == Counter(clean_rows)


def test_empty_inputs_report_no_contamination(spark):
    [row] = find_contamination(
        make_df(spark, [(1, "a b")]), make_df(spark, [], BENCHMARK_ITEM_SCHEMA)
    ).collect()
    assert tuple(row) == (1, 2, [], [], False)
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, [(1, "a")], BENCHMARK_ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_df(spark, [(1, "a b")]), make_df(spark, [], BENCHMARK_ITEM_SCHEMA)
        ).count()
        == 1
    )


def test_job_matches_brute_force(spark, sample_corpus, sample_texts):
    items = jobs.read_table(spark, sample_corpus, "benchmark").collect()
    expected = [
        (
            doc_id,
            num_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hit_positions) and 20 * len(hit_positions) >= num_words,
        )
        for doc_id, (num_words, hit_positions, item_ids) in brute_force_benchmark_hits(
            sample_texts, items
        ).items()
    ]
    assert any(row[-1] for row in expected)
    rows = jobs.benchmark_contamination(spark, sample_corpus).collect()
    assert sorted(map(tuple, rows)) == sorted(expected)
