"""Score documents for toxicity with a recurrent network over sliding windows of words.

Each word is represented both as a token and as character n-grams, so that inflected and
out-of-vocabulary forms are recognized. Both representations have a learned embedding and an
evidence value, which measures how much more often the feature occurs in toxic than in clean
training texts. The network scores every window, and a document's score is the maximum over its
windows. Max pooling keeps a short insult in a long text from being diluted, and means that training
only needs document-level labels.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.filtering import filter_by_text
from patronlens.llm.frames import bounded_sample
from patronlens.llm.recurrent import Adam, Weights, forward, initial_weights, sigmoid
from patronlens.llm.words import (
    PUNCTUATION,
    Words,
    counts_to_offsets,
    concat_ranges,
    slice_batches,
)
from patronlens.operators.frames import derive, project, aggregate_by

THRESHOLD = 0.7
WINDOW, STRIDE = 32, 24

_EMBEDDING, _HIDDEN = 5, 12
_FEATURE_DIM = 1 + _EMBEDDING
_MAX_VOCABULARY_SIZE = 200_000
_GRAM_BYTES = 6
_SMOOTHING = 20
_BATCH_TEXTS, _LEAST_BATCHES = 32, 16
_STEPS, _RATE, _EMBEDDING_RATE = 240, 0.03, 0.01
_WINDOWS_AT_ONCE, _TALLIES_AT_ONCE = 512, 8


class _EncodedTexts(NamedTuple):
    """Texts encoded as windows of word ids, with feature keys for each distinct word."""

    word_keys: np.ndarray
    gram_keys: np.ndarray
    gram_bounds: np.ndarray
    windows: np.ndarray
    window_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _EncodedTexts:
        words = Words(texts, PUNCTUATION)
        word_ids, word_keys = pd.factorize(words.hashes())
        occurrence_idx = np.empty(len(word_keys), np.int64)
        occurrence_idx[word_ids] = np.arange(len(words))

        # The surrounding spaces act as boundary markers in a word's first and last n-gram.
        padded_lengths = words.lengths[occurrence_idx] + 2
        gram_sizes = np.minimum(padded_lengths, _GRAM_BYTES)
        gram_counts = padded_lengths - gram_sizes + 1
        gram_keys = words.read(
            concat_ranges(words.starts[occurrence_idx] - 1, gram_counts),
            np.repeat(gram_sizes, gram_counts),
        )

        # Align the last window with the end of the text. Only shorter texts are padded, with id -1.
        excess_words = np.maximum(words.counts - WINDOW, 0)
        window_counts = np.where(words.counts > 0, -(-excess_words // STRIDE) + 1, 0)
        text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        window_starts = words.bounds[text_ids] + np.minimum(
            STRIDE * concat_ranges(0, window_counts), excess_words[text_ids]
        )
        positions = window_starts + np.arange(WINDOW)[:, None]
        windows = np.append(word_ids, -1)[
            np.where(positions < words.bounds[text_ids + 1], positions, -1)
        ]
        return cls(
            word_keys,
            gram_keys,
            counts_to_offsets(gram_counts),
            windows,
            counts_to_offsets(window_counts),
        )


class _Features(NamedTuple):
    """Vocabulary indices of distinct words and their n-grams; -1 means out of vocabulary."""

    words: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray

    @classmethod
    def of(cls, encoded: _EncodedTexts, vocabulary: pd.Index) -> _Features:
        word_indices, gram_indices = map(
            vocabulary.get_indexer, (encoded.word_keys, encoded.gram_keys)
        )
        return cls(
            word_indices.astype(np.int32),
            gram_indices.astype(np.int32),
            encoded.gram_bounds,
        )

    def evidence(self, evidence_table: np.ndarray) -> np.ndarray:
        """Return each word's evidence value and the maximum over its n-grams."""
        max_gram_evidence = np.maximum.reduceat(
            evidence_table[self.grams], self.gram_bounds[:-1]
        )
        return np.stack([evidence_table[self.words], max_gram_evidence], axis=1)

    def vectors(self, evidence: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        """Build the input vector for each word, plus a final row of zeros for padding."""
        vectors = np.zeros((len(self.words) + 1, 2, _FEATURE_DIM), np.float32)
        vectors[:-1, :, 0] = evidence
        vectors[:-1, 0, 1:] = embeddings.take(self.words, axis=0)
        gram_sums = np.add.reduceat(
            embeddings.take(self.grams, axis=0), self.gram_bounds[:-1]
        )
        vectors[:-1, 1, 1:] = (
            gram_sums / np.diff(self.gram_bounds).astype(np.float32)[:, None]
        )
        return vectors.reshape(-1, 2 * _FEATURE_DIM)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, with an evidence value and an embedding for each known word and n-gram."""

    vocabulary: pd.Index
    evidence: np.ndarray
    embeddings: np.ndarray
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window score, from 0 to 1. Texts without words score 0."""
        encoded = _EncodedTexts.of(texts)
        features = _Features.of(encoded, self.vocabulary)
        vectors = features.vectors(features.evidence(self.evidence), self.embeddings)
        logits = _window_logits(self.weights, vectors, encoded.windows)
        has_words = np.diff(encoded.window_bounds) > 0
        max_logits = np.maximum.reduceat(logits, encoded.window_bounds[:-1][has_words])
        scores = np.zeros(len(texts))
        scores[has_words] = sigmoid(max_logits.astype(np.float64))
        return scores


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_texts: int = 2500, max_bytes: int = 8 << 20
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Training runs in a single task, on a sample of whole texts capped at ``max_texts`` and
    ``max_bytes`` per class. Null labels and labels of unknown documents are ignored. Texts are
    deduplicated, and conflicting labels resolve to 1. Training is deterministic.
    """
    valid_labels = aggregate_by(
        labels.where("int(toxic) IN (0, 1)"), ["doc_id"], toxic="max(int(toxic))"
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    clean_labels, toxic_labels = (
        bounded_sample(matched_labels.where(f"toxic = {label}"), "doc_id", max_texts)
        for label in (0, 1)
    )
    eligible_docs = docs.select("doc_id", "text").where(
        f"octet_length(text) <= {max_bytes}"
    )
    sampled_docs = eligible_docs.join(
        F.broadcast(clean_labels.union(toxic_labels)), "doc_id"
    )
    sample = derive(
        aggregate_by(sampled_docs, ["text"], toxic="max(toxic)"),
        bytes="sum(octet_length(text)) OVER (PARTITION BY toxic ORDER BY xxhash64(text))",
    )
    training_data = sample.where(f"bytes <= {max_bytes}").repartition(1)
    model_rows = training_data.mapInArrow(_fit_partition, "model binary").collect()
    if not model_rows:
        return train(pa.array([], pa.string()), np.empty(0, np.int64))
    return ToxicityModel(**pickle.loads(model_rows[0].model))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, computed independently over all of its windows.

    Null and blank texts score 0. Duplicate rows are kept. Empty input produces an empty result.
    """
    texts = project(docs, "text", doc_id="bigint(doc_id)")
    return texts.mapInArrow(partial(_score_batches, model), "doc_id long, score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the full rows that score below ``threshold``, in one scan and without a shuffle.

    Each row is scored on its own text, regardless of its id. Null and blank texts are kept.
    """
    return filter_by_text(docs, lambda texts: model.scores(texts) < threshold)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit a model in memory. If either class has no words, the model scores every text 0."""
    rng = np.random.default_rng(seed)
    weights = initial_weights(2 * _FEATURE_DIM, _HIDDEN, rng)
    valid_indices = np.flatnonzero(Words(texts, PUNCTUATION).counts > 0)
    class_sizes = np.bincount(labels[valid_indices], minlength=2)
    if not class_sizes.all():
        weights["bias"][:] = -np.inf
        zero_embeddings = np.zeros((1, _EMBEDDING), np.float32)
        return ToxicityModel(
            pd.Index([], dtype=np.uint64),
            zero_embeddings[:, 0],
            zero_embeddings,
            weights,
        )

    # Sort by label and assign round-robin so that batches are stratified by class.
    sorted_indices = valid_indices[np.argsort(labels[valid_indices], kind="stable")]
    num_batches = max(
        math.ceil(len(sorted_indices) / _BATCH_TEXTS),
        min(_LEAST_BATCHES, class_sizes.min()),
    )
    batch_indices = [sorted_indices[start::num_batches] for start in range(num_batches)]
    total_counts = _select_vocabulary(
        _count_features_by_class(_EncodedTexts.of(texts.take(indices)), labels[indices])
        for indices in batch_indices
    )
    batches = [
        _TrainingBatch.of(texts.take(indices), labels[indices], total_counts)
        for indices in batch_indices
    ]

    embeddings = np.zeros((len(total_counts) + 1, _EMBEDDING), np.float32)
    model = ToxicityModel(
        total_counts.index,
        _compute_evidence(total_counts.to_numpy()),
        embeddings,
        weights,
    )
    # Only partially upweight the minority class. Full balancing would cause many false positives.
    class_weights = np.sqrt(len(sorted_indices) / 2 / class_sizes).astype(np.float32)
    optimizer = Adam(weights)
    epochs = [
        rng.permutation(num_batches) for _ in range(math.ceil(_STEPS / num_batches))
    ]
    batch_order = np.concatenate(epochs)
    for step, batch_id in enumerate(batch_order):
        lr_scale = min(1.0, 2 * (1 - step / len(batch_order)))
        batches[batch_id].teach(model, optimizer, class_weights, lr_scale)
    return model


def _count_features_by_class(
    encoded: _EncodedTexts, labels: np.ndarray
) -> pd.DataFrame:
    """Count word and n-gram occurrences per class, counting each word once per text."""
    window_text_ids = np.repeat(np.arange(len(labels)), np.diff(encoded.window_bounds))
    text_word_pairs = pd.unique(
        (window_text_ids << 32 | encoded.windows)[encoded.windows >= 0]
    )
    text_ids, word_ids = np.divmod(text_word_pairs, 1 << 32)
    word_counts = np.bincount(
        2 * word_ids + labels[text_ids], minlength=2 * len(encoded.word_keys)
    )
    word_counts = word_counts.reshape(-1, 2).astype(np.int32)
    gram_counts = np.repeat(word_counts, np.diff(encoded.gram_bounds), axis=0)
    feature_keys = np.concatenate([encoded.word_keys, encoded.gram_keys])
    return (
        pd.DataFrame(np.concatenate([word_counts, gram_counts]))
        .groupby(feature_keys, sort=False)
        .sum()
    )


def _select_vocabulary(batch_counts: Iterator[pd.DataFrame]) -> pd.DataFrame:
    total_counts = next(batch_counts)
    while chunk := list(islice(batch_counts, _TALLIES_AT_ONCE)):
        total_counts = (
            pd.concat([total_counts, *chunk]).groupby(level=0, sort=False).sum()
        )
    frequencies = total_counts.sum(axis=1)
    return total_counts.loc[
        frequencies[frequencies > 1].nlargest(_MAX_VOCABULARY_SIZE).index
    ]


def _compute_evidence(counts: np.ndarray) -> np.ndarray:
    """Return each feature's toxicity log odds ratio in excess of log(2), plus a 0 for unknowns."""
    class_priors = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    log_clean, log_toxic = np.log1p(counts / (_SMOOTHING * class_priors)).T
    return np.append(np.maximum(log_toxic - log_clean - math.log(2), 0), 0).astype(
        np.float32
    )


class _TrainingBatch(NamedTuple):
    """Training texts with out-of-fold evidence from all other batches, to avoid target leakage."""

    windows: np.ndarray
    window_bounds: np.ndarray
    features: _Features
    evidence: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, labels: np.ndarray, total_counts: pd.DataFrame
    ) -> _TrainingBatch:
        encoded = _EncodedTexts.of(texts)
        features = _Features.of(encoded, total_counts.index)
        batch_counts = _count_features_by_class(encoded, labels).reindex(
            total_counts.index, fill_value=0
        )
        evidence = features.evidence(
            _compute_evidence(total_counts.to_numpy() - batch_counts.to_numpy())
        )
        windows = encoded.windows.astype(np.int32)
        return cls(windows, encoded.window_bounds, features, evidence, labels)

    def teach(
        self,
        model: ToxicityModel,
        optimizer: Adam,
        class_weights: np.ndarray,
        lr_scale: float,
    ) -> None:
        """Run one step on the weighted log loss, backpropagating through each text's top window."""
        vectors = self.features.vectors(self.evidence, model.embeddings)
        logits = _window_logits(model.weights, vectors, self.windows)
        top_window_idx = [
            text_logits.argmax()
            for text_logits in np.split(logits, self.window_bounds[1:-1])
        ]
        windows = self.windows[:, self.window_bounds[:-1] + top_window_idx]
        mask = windows >= 0

        logits, backward = forward(model.weights, vectors[windows], mask, training=True)
        d_logits = (
            (sigmoid(logits) - self.labels)
            * class_weights[self.labels]
            / len(self.labels)
        )
        gradients, d_inputs = backward(d_logits.astype(np.float32))
        optimizer.step(gradients, _RATE * lr_scale)

        word_ids = windows[mask]
        gram_offsets = self.features.gram_bounds
        updates = (
            -_EMBEDDING_RATE
            * lr_scale
            * d_inputs[mask].reshape(-1, 2, _FEATURE_DIM)[:, :, 1:]
        )
        gram_counts = gram_offsets[word_ids + 1] - gram_offsets[word_ids]
        np.add.at(model.embeddings, self.features.words[word_ids], updates[:, 0])
        np.add.at(
            model.embeddings,
            self.features.grams[concat_ranges(gram_offsets[word_ids], gram_counts)],
            np.repeat(
                updates[:, 1] / gram_counts[:, None].astype(np.float32),
                gram_counts,
                axis=0,
            ),
        )


def _window_logits(
    weights: Weights, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    logits = np.empty(windows.shape[1], np.float32)
    for start in range(0, len(logits), _WINDOWS_AT_ONCE):
        chunk = slice(start, start + _WINDOWS_AT_ONCE)
        inputs = vectors.take(windows[:, chunk], axis=0)
        logits[chunk], _ = forward(weights, inputs, windows[:, chunk] >= 0)
    return logits


def _fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    rows.sort(key=lambda row: (row["toxic"], row["bytes"]))
    texts = pa.array([row.pop("text") for row in rows], pa.string())
    model = train(texts, np.array([row["toxic"] for row in rows], np.int64))
    yield pa.record_batch({"model": [pickle.dumps(vars(model))]})


def _score_batches(
    model: ToxicityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
        )
