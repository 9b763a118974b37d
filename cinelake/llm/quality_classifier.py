"""Score text quality with random-indexing word vectors and a two-layer neural network.

Random indexing (Kanerva, Kristofersson and Holst, 2000) assigns each word a sparse random index
vector and embeds the word as the sum of its neighbours' index vectors across the corpus.
Words are hashed into a fixed number of slots, so the model size does not grow with the corpus.
Each word also has a word-shape vector, which provides a signal for rare words.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.steps import Batches, select_and_repartition, count_over_texts
from cinelake.llm.words import Words, chunk_batches, lists, mix64

_DIMENSIONS = 32
_WORD_SLOTS = 1 << 15
_SHAPE_SLOTS = 1 << 12
_N_FEATURES = 4 * _DIMENSIONS + 2
_POOLING_BATCH_WORDS = 4096

# Byte classes for word-shape features. All other bytes are treated as symbols.
_BYTE_KINDS = (
    bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()-",
    b" ",
)

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 1200
_BATCH_SIZE = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001
# Every nth example is held out from training for temperature scaling.
_CALIBRATION_PERIOD = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
        """Train the network and calibrate it on a holdout set. Examples must be pre-shuffled."""
        rng = np.random.default_rng(seed)
        holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_PERIOD == 0
        hidden_weights = rng.normal(0, _N_FEATURES**-0.5, (_N_FEATURES, _HIDDEN_UNITS))
        weights = (
            hidden_weights,
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        )
        if not len(labels):
            return cls(np.zeros(_N_FEATURES), np.ones(_N_FEATURES), weights)
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
        network._descend(features[~holdout], labels[~holdout], rng)
        return (
            network._calibrated(features[holdout], labels[holdout])
            if holdout.any()
            else network
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self._layers(features)[-1] / self.temperature)

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def _descend(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ):
        """Minimise cross-entropy with Adam, updating the weights in place."""
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in self.weights
        ]
        for step in range(1, _TRAINING_STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            inputs, hidden, logits = self._layers(features[batch_indices])
            errors = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
            d_hidden = np.outer(errors, self.weights[2]) * (hidden > 0)
            gradients = (
                inputs.T @ d_hidden,
                d_hidden.sum(axis=0),
                errors @ hidden,
                errors.sum(),
            )
            step_size = _LEARNING_RATE * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for weight, gradient, (exp_avg, exp_avg_sq) in zip(
                self.weights, gradients, moments
            ):
                gradient = gradient + _WEIGHT_DECAY * weight
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)

    def _calibrated(self, features: np.ndarray, labels: np.ndarray) -> Network:
        """Fit the temperature by log loss. Label smoothing keeps it above 0 at perfect accuracy."""
        smoothed = (labels * len(labels) + 1) / (len(labels) + 2)
        logits = self._layers(features)[-1] / _TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - smoothed * logits).sum(axis=1)
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size word vector table (about 9 MB) and a network that scores the pooled vectors."""

    vectors: Broadcast
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        seed: int = 0,
    ) -> QualityClassifier:
        """Learn word vectors from all `docs` (doc_id, text) and train the network on `labels`.

        `labels` has `doc_id` and `label` (0 or 1). The network is fitted on a seeded sample of at
        most `max_examples` labelled documents. Null labels and ids are ignored, duplicate rows
        count once, and conflicting labels are averaged. With no labels, every score is 0.5.
        """
        texts = select_and_repartition(docs, "doc_id", "text")
        vectors = docs.sparkSession.sparkContext.broadcast(build_word_vectors(texts))
        sample_key = F.xxhash64("doc_id", F.lit(seed)).alias("draw")
        sample = (
            labels.filter(F.col("label").isNotNull())
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(sample_key)
            .limit(max_examples)
        )

        def extract_features(batches: Batches) -> Batches:
            for chunk in chunk_batches(batches):
                pooled = _pool_features(chunk["text"], vectors.value)
                features = lists(pooled.ravel(), np.full(len(chunk), _N_FEATURES))
                yield chunk.select(["draw", "label"]).append_column(
                    "features", features
                )

        examples = (
            texts.join(F.broadcast(sample), "doc_id")
            .select(sample_key, "label", "text")
            .mapInArrow(
                extract_features, "draw bigint, label double, features array<float>"
            )
            .groupBy("draw", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("draw")
        )
        features = examples["features"].combine_chunks().flatten().to_numpy()
        targets = examples["label"].to_numpy()
        return cls(
            vectors, Network.fit(features.reshape(-1, _N_FEATURES), targets, seed)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its full text has label 1.

        The score depends only on the text, and null text is treated as empty. Rows with null or
        duplicate ids are scored normally, and extra columns are ignored.
        """
        vectors, network = self.vectors, self.network

        def score_batches(batches: Batches) -> Batches:
            for chunk in chunk_batches(batches):
                scores = network.probabilities(
                    _pool_features(chunk["text"], vectors.value)
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        texts = select_and_repartition(docs, F.col("doc_id").cast("bigint"), "text")
        return texts.mapInArrow(score_batches, "doc_id bigint, score double")


def build_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return each slot's L2-normalised corpus context vector, concatenated with its squares."""
    sums = count_over_texts(
        docs, (_WORD_SLOTS + _SHAPE_SLOTS) * _DIMENSIONS, _add_contexts
    )
    contexts = sums.reshape(-1, _DIMENSIONS).astype(np.float64)
    unit_vectors = contexts / np.maximum(
        np.linalg.norm(contexts, axis=1, keepdims=True), 1
    )
    return np.hstack([unit_vectors, unit_vectors**2]).astype(np.float32)


def _add_contexts(sums: np.ndarray, texts: pa.Array) -> None:
    """Add the index vectors (one +1, one -1) of its left and right neighbours to each slot."""
    words = Words(texts)
    slots = _hash_to_slots(words)
    has_next = np.ones(len(words), bool)
    has_next[words.first[1:][words.counts > 0] - 1] = False
    positions = np.flatnonzero(has_next)
    left = slots.take(positions, axis=0).ravel()
    right = slots.take(positions + 1, axis=0).ravel()
    seeds = mix64(np.arange(1, _WORD_SLOTS + _SHAPE_SLOTS + 1, dtype=np.uint64))
    nonzero_dims = iter(seeds.view(np.uint8).reshape(-1, 8).T.copy() % _DIMENSIONS)
    for target, neighbour in ((left, right), (right, left)):
        row_offsets = target * _DIMENSIONS
        for sign in (1, -1):
            np.add.at(
                sums,
                row_offsets + next(nonzero_dims).take(neighbour),
                sums.dtype.type(sign),
            )


def _hash_to_slots(words: Words) -> np.ndarray:
    """Return each word's hash slot and shape slot (length, classes of first and last two bytes)."""
    byte_classes = np.zeros(256, np.int64)
    for class_id, members in enumerate(_BYTE_KINDS, start=1):
        byte_classes[list(members)] = class_id
    shapes = np.minimum((words.ends - words.starts) >> 1, 7)
    for positions in (words.starts, words.ends - 2, words.ends - 1):
        shapes = 8 * shapes + byte_classes.take(words.data.take(positions))
    word_slots = words.hashes().view(np.int64) & (_WORD_SLOTS - 1)
    return np.column_stack([word_slots, _WORD_SLOTS + shapes])


def _pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's word vector mean, standard deviation and volatility, and its log length.

    Volatility is the mean squared distance between consecutive word vectors over twice their
    variance. It is about 1 for prose and near 0 for text that repeats words consecutively.
    """
    words = Words(texts)
    slots = _hash_to_slots(words)
    offsets = words.first.tolist()
    sums = np.zeros((len(texts), 2, 2 * _DIMENSIONS))
    squared_diffs = np.zeros(len(texts))
    for text_index, (start, stop) in enumerate(pairwise(offsets)):
        for pos in range(start, stop, _POOLING_BATCH_WORDS):
            batch = vectors.take(
                slots[pos : min(pos + _POOLING_BATCH_WORDS, stop)], axis=0
            )
            sums[text_index] += batch.sum(axis=0)
            diffs = batch[1:, 0, :_DIMENSIONS] - batch[:-1, 0, :_DIMENSIONS]
            squared_diffs[text_index] += np.vdot(diffs, diffs)
    counts = np.maximum(words.counts, 1)
    means, mean_squares = np.split(sums / counts[:, None, None], 2, axis=2)
    variances = np.maximum(mean_squares - means**2, 0)
    volatility = squared_diffs / (2 * counts * variances[:, 0].sum(axis=1) + 1e-3)
    moments = np.hstack([means, np.sqrt(variances)]).reshape(len(texts), -1)
    return np.column_stack([moments, volatility, np.log1p(words.counts)]).astype(
        np.float32
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
