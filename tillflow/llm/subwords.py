"""A text classifier on bags of character n-grams: averaged embeddings and a linear softmax.

Each word and its n-grams are hashed into rows of a shared embedding table, as in fastText (Joulin
et al. and Bojanowski et al., 2017). An unseen misspelling therefore shares most of its rows with
the known word. The model assumes label 1 is indicated by the presence of features, not absence.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.batches import (
    hash_strings,
    split_normalized_words,
    concat_ranges,
    splitmix64,
    lengths_to_offsets,
    utf8_bytes,
)

_NGRAM_SIZES = (3, 4, 5)
_HASH_BUCKET_BITS = 22
_EMBEDDING_DIM = 8

# Longer texts are averaged per passage so that one positive passage is not diluted by the rest.
_PASSAGE_WORDS = 256

# Shorter texts are zero-padded so that one ambiguous word cannot determine the prediction.
_MIN_WORDS = 64

_EMBEDDING_RATE = 1.0
_WEIGHT_RATE = 0.02
_BIAS_RATE = 0.05
_PRIOR_COUNT = 50

# Process words and n-grams in slices of this size to keep temporary arrays small.
_SLICE_SIZE = 1 << 14


class SubwordModel(NamedTuple):
    """The trained ``rows`` of the embedding table, their ``embeddings``, and the softmax layer."""

    rows: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that predicts the probability of label 1 for a batch of texts.

        Averaging and the output layer are both linear, so each row's logit is precomputed once.
        """
        row_logits = np.zeros(1 << _HASH_BUCKET_BITS, np.float32)
        row_logits[self.rows] = self.embeddings @ (self.weights[1] - self.weights[0])
        bias = self.biases[1] - self.biases[0]

        def score(texts: pa.Array) -> pa.Array:
            bags = _EmbeddingBags(texts)
            return pa.array(_sigmoid(bags.log_odds(row_logits[bags.rows])[0] + bias))

        return score


def train(
    texts: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    epochs: int,
    seed: int,
) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer with Adam on the weighted cross-entropy loss.

    If either class has no examples, the model predicts the smoothed prior of label 1 for all texts.
    """
    bags = _EmbeddingBags(texts)
    learning_rates = bags.pace(labels)
    rows = np.flatnonzero(learning_rates)
    bags.keep_only(rows)
    embeddings = np.zeros((len(rows), _EMBEDDING_DIM), np.float32)
    weights = np.random.default_rng(seed).normal(
        0, _EMBEDDING_DIM**-0.5, (2, _EMBEDDING_DIM)
    )
    biases = np.log(
        [sample_weights[~labels].sum() + 0.9, sample_weights[labels].sum() + 0.1]
    )
    optimizers = (
        _Adam(embeddings, _EMBEDDING_RATE * learning_rates[rows, None]),
        _Adam(weights, _WEIGHT_RATE),
        _Adam(biases, _BIAS_RATE),
    )
    class_signs = np.array([-1.0, 1.0])
    for _ in range(epochs if len(rows) else 0):
        weight_diff = (class_signs @ weights).astype(np.float32)
        log_odds, passage_weights = bags.log_odds((embeddings @ weight_diff)[bags.rows])
        logit_grads = (
            _sigmoid(log_odds + class_signs @ biases) - labels
        ) * sample_weights
        row_grads = np.bincount(
            bags.rows, bags.spread_back(logit_grads, passage_weights)
        ).astype(np.float32)
        gradients = (
            np.outer(row_grads, weight_diff),
            np.outer(class_signs, row_grads @ embeddings),
            class_signs * logit_grads.sum(),
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient)
    return SubwordModel(rows, embeddings, weights, biases)


class _EmbeddingBags:
    """A batch of texts split into passages, with the embedding ``rows`` of each distinct word."""

    def __init__(self, texts: pa.Array):
        self._words = split_normalized_words(texts)
        self.rows, self._spelling_of = _hash_subwords(self._words.spellings)
        lengths = np.diff(self._words.starts)
        self._passages = np.maximum(1, -(-lengths // _PASSAGE_WORDS))
        self._text_of = np.repeat(np.arange(len(lengths)), self._passages)
        passage_indices = concat_ranges(np.zeros_like(lengths), self._passages)
        self._sizes = (lengths[self._text_of] + passage_indices) // self._passages[
            self._text_of
        ]
        self._passage_of = np.repeat(np.arange(len(self._sizes)), self._sizes)
        self._divisors = np.maximum(self._sizes, _MIN_WORDS)

    def log_odds(self, row_logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-mean-exp of passage logits, and each passage's softmax weight."""
        vocab_logits = np.bincount(
            self._spelling_of, row_logits, len(self._words.spellings)
        )
        sums = np.bincount(
            self._passage_of, vocab_logits[self._words.codes], len(self._sizes)
        )
        passage_logits = sums / self._divisors
        max_logits = np.maximum.reduceat(
            passage_logits, lengths_to_offsets(self._passages)[:-1]
        )
        odds = np.exp(passage_logits - max_logits[self._text_of])
        totals = np.bincount(self._text_of, odds)
        return (
            max_logits + np.log(totals / self._passages),
            odds / totals[self._text_of],
        )

    def spread_back(
        self, logit_grads: np.ndarray, passage_weights: np.ndarray
    ) -> np.ndarray:
        """Backpropagate each text's logit gradient to the entries of ``rows``."""
        word_grads = (logit_grads[self._text_of] * passage_weights / self._divisors)[
            self._passage_of
        ]
        vocab_grads = np.bincount(
            self._words.codes, word_grads, len(self._words.spellings)
        )
        return vocab_grads[self._spelling_of]

    def pace(self, labels: np.ndarray) -> np.ndarray:
        """Return per-row learning rates that grow steeply with the positive/negative frequency ratio.

        With a uniform learning rate, the many rare n-grams would overfit the training set before
        the few discriminative ones were learned.
        """
        unique_words = list(
            map(np.unique, np.split(self._words.codes, self._words.starts[1:]))
        )
        word_ids = np.concatenate(unique_words)
        is_positive = np.repeat(labels, list(map(len, unique_words[:-1])))
        frequencies = []
        for class_mask in (is_positive, ~is_positive):
            if not class_mask.any():
                return np.zeros(1 << _HASH_BUCKET_BITS, np.float32)
            counts = np.bincount(
                word_ids[class_mask], minlength=len(self._words.spellings)
            )
            row_counts = np.zeros(1 << _HASH_BUCKET_BITS, np.float32)
            counts = counts.astype(np.float32)
            for chunk in _slices(len(self.rows)):
                np.add.at(
                    row_counts, self.rows[chunk], counts[self._spelling_of[chunk]]
                )
            frequencies.append(row_counts / float(class_mask.mean()) + _PRIOR_COUNT)
        return np.log(frequencies[0] / frequencies[1]).clip(0, 3) ** 4

    def keep_only(self, rows: np.ndarray) -> None:
        """Keep only the given embedding rows and reindex them from 0."""
        new_ids = np.full(1 << _HASH_BUCKET_BITS, -1, np.int32)
        new_ids[rows] = np.arange(len(rows))
        new_ids = new_ids[self.rows]
        self.rows, self._spelling_of = (
            new_ids[new_ids >= 0],
            self._spelling_of[new_ids >= 0],
        )


class _Adam:
    """Adam optimizer that updates ``params`` in place using running gradient moment estimates."""

    def __init__(self, params: np.ndarray, learning_rate: float | np.ndarray):
        self._values, self._rate = params, learning_rate
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (gradient - self._mean) * max(0.2, 1 / self._steps)
        self._square += (gradient**2 - self._square) * max(0.1, 1 / self._steps)
        self._values -= self._rate * self._mean / (np.sqrt(self._square) + 1e-9)


def _hash_subwords(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row and word id for each word and each n-gram of ``<word>``."""
    results = [
        _hash_subword_slice(vocab[chunk], chunk.start) for chunk in _slices(len(vocab))
    ]
    return tuple(map(np.concatenate, zip(*results)))


def _hash_subword_slice(
    vocab: pa.Array, start_id: int
) -> tuple[np.ndarray, np.ndarray]:
    delimited = pc.binary_join_element_wise("<", vocab, ">", "")
    code_points = np.frombuffer(
        utf8_bytes(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_ids = start_id + np.arange(len(vocab), dtype=np.int32)
    char_word_ids = np.repeat(word_ids, pc.utf8_length(delimited).to_numpy())
    rows = [_row(hash_strings(vocab))]
    row_word_ids = [word_ids]
    ngram_hashes = code_points.astype(np.uint64)
    for size in range(2, max(_NGRAM_SIZES) + 1):
        ngram_hashes = ngram_hashes[:-1] * 0x9E3779B97F4A7C15 + code_points[size - 1 :]
        if size in _NGRAM_SIZES:
            within_word = (
                char_word_ids[: len(ngram_hashes)] == char_word_ids[size - 1 :]
            )
            rows.append(_row(splitmix64(ngram_hashes[within_word])))
            row_word_ids.append(char_word_ids[size - 1 :][within_word])
    return np.concatenate(rows), np.concatenate(row_word_ids)


def _slices(count: int) -> list[slice]:
    return [
        slice(start, start + _SLICE_SIZE)
        for start in range(0, max(count, 1), _SLICE_SIZE)
    ]


def _row(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _HASH_BUCKET_BITS).astype(np.int32)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
