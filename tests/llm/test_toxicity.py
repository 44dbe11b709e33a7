import random

import numpy as np
import pyarrow as pa
import pytest

from patronlens.llm import jobs
from patronlens.llm.recurrent import forward, initial_weights
from patronlens.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    has_shuffle,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic insults used as test data.
INSULTS = ["grumpfish", "grumpfer", "grumpfa", "snarkwit"]


def generate_labelled_texts(count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(1)
    labels = [int(i % 4 == 0) for i in range(count)]
    texts = [
        " ".join(
            [
                generate_text(rng, rng.randint(0, 60)),
                *rng.sample(INSULTS, label),
                generate_text(rng, 5),
            ]
        )
        for label in labels
    ]
    return texts, labels


@pytest.fixture(scope="module")
def model():
    texts, labels = generate_labelled_texts(400)
    return train(pa.array(texts), np.array(labels))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: rng.normal(0, 0.5, v.shape) for k, v in initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    d_outputs = np.array([0.7, -1.3])
    mask = np.arange(5)[:, None] < [5, 3]
    gradients, d_inputs = forward(weights, inputs, mask, training=True)[1](d_outputs)

    for values, gradient in [
        *((weights[k], gradients[k]) for k in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            perturbed_loss = forward(weights, inputs, mask)[0] @ d_outputs
            values[index] -= 1e-6
            numerical_gradient = (
                perturbed_loss - forward(weights, inputs, mask)[0] @ d_outputs
            ) / 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_detects_single_insult_at_any_position(model, rng):
    words = generate_text(rng, 130).split()
    toxic_texts = [" ".join([*words[:i], "Snarkwit!", *words[i:]]) for i in range(131)]
    long_text = generate_text(rng, 200_000)
    assert (
        model.scores(pa.array([*toxic_texts, f"{long_text} snarkwit"])).min()
        >= THRESHOLD
    )
    assert model.scores(pa.array([" ".join(words), long_text])).max() < THRESHOLD


def test_character_features_generalize_to_unseen_insult_variant(model, rng):
    text = generate_text(rng, 40)
    clean_score, variant_score = model.scores(
        pa.array([f"{text} badodi", f"{text} grumpfen"])
    )
    assert variant_score > 10 * clean_score


def test_scores_edge_case_rows_and_keeps_clean_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (20, "snarkwit"),
        (None, "a grumpfish"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    scores = score_toxicity(docs_df, model).collect()
    assert [row.score for row in scores[:3]] == [0, 0, 0]
    assert [row.score >= THRESHOLD for row in scores] == [False] * 8 + [True] * 2
    assert sorted(drop_toxic(docs_df, model).collect()) == sorted(docs_df.collect()[:8])
    assert score_toxicity(make_df(spark, []), model).collect() == []


def test_drop_toxic_keeps_clean_rows_with_same_doc_id(spark, model):
    rows = [(1, "badodi"), (None, "fage"), (1, "snarkwit"), (None, "snarkwit")]
    clean_df = drop_toxic(make_df(spark, rows), model)
    assert not has_shuffle(clean_df)
    assert clean_df.collect() == rows[:2]


def test_fit_caps_training_data_and_ignores_partitioning_and_edge_case_labels(spark):
    texts, labels = generate_labelled_texts(200)
    rows = [*enumerate(texts), (900, None), (901, "")]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (999, 1), (2, 0)]
    first_model, second_model = (
        fit_toxicity(
            with_conflicting_columns(make_df(spark, rows)).repartition(num_partitions),
            make_df(
                spark,
                [*enumerate(labels), (900, 1), (901, 0), *extra_labels],
                LABEL_SCHEMA,
            ),
            max_texts=40,
            max_bytes=6000,
        )
        for num_partitions, extra_labels in ((1, []), (5, edge_case_labels))
    )
    assert (
        first_model.scores(pa.array(texts)) == second_model.scores(pa.array(texts))
    ).all()
    assert len(first_model.vocabulary) < len(
        train(pa.array(texts), np.array(labels)).vocabulary
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_scores_are_zero_when_a_label_class_is_missing(spark, labels):
    docs_df = make_df(spark, [(1, "some words"), (2, None)])
    untrained_model = fit_toxicity(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    assert [
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    ] == [0, 0]


def test_job_meets_precision_and_recall_targets_on_held_out_documents(
    spark, large_corpus
):
    labels_df, docs_df = (
        jobs.read_table(spark, large_corpus, name) for name in ("labels", "documents")
    )
    scores_df = jobs.toxicity_scores(spark, large_corpus)
    scored_pdf = scores_df.join(labels_df, "doc_id").join(docs_df, "doc_id").toPandas()

    # Some texts labelled toxic contain no discriminative word, so no model can detect them.
    words = scored_pdf.text.str.lower().str.findall(r"\w+").map(set)
    labels_by_word = (
        words.explode().to_frame("word").join(scored_pdf.toxic).groupby("word").toxic
    )
    toxic_words = set(
        labels_by_word.sum()[
            (labels_by_word.sum() >= 6) & (labels_by_word.min() == 1)
        ].index
    )
    held_out_pdf = scored_pdf.assign(catchable=~words.map(toxic_words.isdisjoint))[
        scored_pdf.held_out
    ]

    assert held_out_pdf.query("catchable").predicted.mean() >= 0.9
    assert held_out_pdf.query("toxic == 1").predicted.mean() >= 0.85
    assert held_out_pdf.query("predicted == 1").toxic.mean() >= 0.95
