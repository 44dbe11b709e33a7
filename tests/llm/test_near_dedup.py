import numpy as np
import pyarrow as pa
import pytest

from patronlens.llm import jobs
from patronlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from patronlens.llm.superminhash import ShingleSets, shingle_sets, compute_signatures
from patronlens.llm.words import GOLDEN_GAMMA, mix64
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_text,
    make_df,
    generate_text,
    shingles,
    brute_force_clusters,
    with_conflicting_columns,
)


def reference_signature(seeds: np.ndarray, num_slots: int) -> list[int]:
    """Compute a SuperMinHash signature using a full permutation per shingle, with no early exit."""
    signature = [num_slots << 40] * num_slots
    for seed in seeds:
        permutation = list(range(num_slots))
        draws = mix64(
            seed + np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).tolist()
        for rank, draw in enumerate(draws):
            swap_index = rank + (draw % 2**24) * (num_slots - rank) // 2**24
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            slot = permutation[rank]
            signature[slot] = min(signature[slot], (rank << 40) + (draw >> 24))
    return signature


def test_early_exit_does_not_change_signatures(rng):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, num_words) for num_words in (3, 4, 9, 40, 700)),
    ]
    sets = shingle_sets(pa.array(texts), 3)
    assert np.diff(sets.bounds).tolist() == [len(shingles(text, 3)) for text in texts]
    expected = [
        reference_signature(seeds, 48)
        for seeds in np.split(sets.shingles, sets.bounds[1:-1])
    ]
    assert compute_signatures(sets, 48).tolist() == expected


def test_large_set_signature_equals_minimum_of_chunk_signatures():
    shingle_hashes = mix64(np.arange(200_000, dtype=np.uint64))
    full_signature = compute_signatures(
        ShingleSets(shingle_hashes, np.array([0, 200_000])), 64
    )
    chunk_signatures = compute_signatures(
        ShingleSets(shingle_hashes, np.arange(0, 200_001, 1000)), 64
    )
    assert (full_signature == chunk_signatures.min(axis=0)).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_pairs, num_slots, similarity = 2000, 128, 0.5
    shingle_hashes = mix64(np.arange(num_pairs * 40, dtype=np.uint64)).reshape(
        num_pairs, 40
    )
    left_signatures, right_signatures = (
        compute_signatures(
            ShingleSets(subset.ravel(), np.arange(num_pairs + 1) * 30), num_slots
        )
        for subset in (shingle_hashes[:, :30], shingle_hashes[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.var() < 0.65 * similarity * (1 - similarity) / num_slots


@pytest.mark.parametrize("block_shingles", [500_000, 900])
def test_clusters_match_brute_force(spark, rng, block_shingles):
    original, shared_prefix, long_text, mutated_text = (
        generate_text(rng, num_words) for num_words in (150, 120, 30_000, 100)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        mutate_text(rng, long_text, 50),
        *[original.upper()] * 100,
    ]
    texts += [mutate_text(rng, original, rng.randint(1, 7)) for _ in range(60)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(4, 40))}" for _ in range(80)
    ]
    for _ in range(40):
        texts.append(mutated_text := mutate_text(rng, mutated_text, rng.randint(1, 3)))
    rng.shuffle(texts)
    texts_by_id = {3 * i - 20: text for i, text in enumerate(texts)}

    config = SimilarityConfig(words=3, percent=85, block_shingles=block_shingles)
    rows = find_near_duplicates(make_df(spark, texts_by_id.items()), config).collect()
    assert {row.doc_id: row.component_id for row in rows} == brute_force_clusters(
        texts_by_id, 3, 85
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


@pytest.mark.parametrize("block_shingles", [500_000, 400])
def test_finds_edges_between_non_pivot_documents(spark, rng, block_shingles):
    # With a single band, nearly all documents share one LSH bucket, but each matches only one other.
    shared_prefix = generate_text(rng, 300)
    suffixes = [generate_text(rng, 8) for _ in range(12)]
    texts = dict(
        enumerate(
            f"{shared_prefix} {suffix} {last_word}"
            for suffix in suffixes
            for last_word in ("x", "y")
        )
    )
    config = SimilarityConfig(
        3, 99, bands=1, miss_chance=0.011, block_shingles=block_shingles
    )
    rows = find_near_duplicates(make_df(spark, texts.items()), config).collect()
    assert {row.doc_id: row.component_id for row in rows} == {
        doc_id: doc_id - doc_id % 2 for doc_id in texts
    }


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    other_words = [f"v{i}" for i in range(20)]
    texts = [words, words[:17], other_words, other_words[:16]]
    docs = make_df(spark, enumerate(map(" ".join, texts)))
    rows = find_near_duplicates(docs, SimilarityConfig(words=1, percent=85)).collect()
    assert {row.doc_id: row.component_id for row in rows} == {0: 0, 1: 0, 2: 2, 3: 3}


def test_keeps_one_row_per_cluster_and_preserves_columns(spark, rng):
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 50)
    rows = [
        (5, text),
        (5, text),
        (9, mutate_text(rng, text, 1)),
        (None, text),
        (1, None),
        (2, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, (7, other_text), (7, generate_text(rng, 50))])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated.collect()) == [
        "1",
        "2",
        "5",
        "7",
        "None",
    ]


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(make_df(spark, [])).collect() == []


def test_config_rejects_too_few_bands():
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(percent=10, bands=4)


def test_job_matches_brute_force(spark, sample_corpus, sample_texts):
    rows = jobs.near_duplicates(spark, sample_corpus).collect()
    assert {row.doc_id: row.component_id for row in rows} == brute_force_clusters(
        sample_texts, 3, 85
    )
    assert all(
        row.n_shingles == len(shingles(sample_texts[row.doc_id], 3)) for row in rows
    )
