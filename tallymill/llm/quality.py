"""Score document quality with a fastText-style classifier over subword embeddings.

Each word and character n-gram is hashed to a learned embedding. A text is represented by its mean
embedding, which a softmax layer maps to class probabilities (Joulin et al., 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.classifiers import TrainingExamples, fit_on_sample, score_column
from tallymill.llm.hashing import (
    GOLDEN_GAMMA,
    concat_utf8_bytes,
    mix64,
    slices,
    hash_spans,
    is_group_start,
    find_word_spans,
)

_BUCKET_BITS = 17
_MAX_NGRAM_LENGTH = 4
_PADDING = " " * (_MAX_NGRAM_LENGTH - 1)
# Extract n-grams in chunks of this size to bound memory usage on very long texts.
_SECTION_CHARS = 2**19
# The 32-bit Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Mean pooling cannot capture repetition, so each repeat of a word bigram adds a dedicated token.
_REPEAT_BUCKET = 2**_BUCKET_BITS


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters. ``max_rows`` and ``max_bytes`` limit the training sample size."""

    max_rows: int = 6000
    max_bytes: int = 16 * 1024 * 1024
    dimensions: int = 8
    steps: int = 8000
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier stored as per-class bucket logits (output weights times embeddings).

    Mean pooling and the output layer are both linear, so precomputing the product gives the same
    scores with far less data to send to executors.
    """

    bucket_logits: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        logit_sums = np.zeros((2, len(texts)))
        feature_counts = np.zeros(len(texts))
        for buckets, offsets in _extract_features(texts):
            sizes = np.diff(offsets)
            logits = self.bucket_logits.take(buckets, axis=1)
            logit_sums[:, sizes > 0] += np.add.reduceat(
                logits, offsets[:-1][sizes > 0], axis=1
            )
            feature_counts += sizes
        return _softmax(logit_sums / feature_counts)[1]


def train(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> QualityModel:
    """Train a model with ``fit_on_sample``; ``labels`` has ``doc_id`` and ``label`` (1 = good).

    Both classes are weighted equally regardless of class imbalance. With no labeled examples,
    every score is 0.5.
    """
    sampling_args = (settings.max_rows, settings.max_bytes, settings.seed)
    model_fields = fit_on_sample(
        docs, labels, lambda sample: fit(sample, settings), *sampling_args
    )
    return QualityModel(*model_fields)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for every row, including duplicates and null ids.

    The score depends only on the text. Null and empty texts are scored on their padding alone.
    """
    return docs.select("doc_id", score_column(model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(score_column(model) >= threshold)


def fit(examples: TrainingExamples, settings: Settings) -> QualityModel:
    """Minimize cross-entropy using per-example SGD with linear learning rate decay."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((_REPEAT_BUCKET + 1, settings.dimensions), np.float32)
    output_weights = rng.normal(0, 1, (2, settings.dimensions)).astype(np.float32)
    feature_bags = [
        bag
        for rows in slices(examples.texts)
        for bag in _iter_feature_bags(examples.texts[rows])
    ]
    sampled_rows = examples.balanced_draws(rng, settings.steps) if feature_bags else []
    for step, row in enumerate(sampled_rows):
        buckets, frequencies = feature_bags[row]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        logit_grads = _softmax(output_weights @ mean_embedding)
        logit_grads[examples.labels[row]] -= 1
        logit_grads *= settings.learning_rate * (1 - step / settings.steps)
        embeddings[buckets] = vectors - np.outer(
            frequencies, logit_grads @ output_weights
        )
        output_weights -= np.outer(logit_grads, mean_embedding)
    return QualityModel(output_weights @ embeddings.T)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of hashed features as (bucket indices, per-text offsets)."""
    data, offsets = concat_utf8_bytes(texts)
    starts, lengths = find_word_spans(data)
    word_hashes = hash_spans(data, starts, lengths)
    offsets = np.searchsorted(starts, offsets)
    yield (word_hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.uint32), offsets
    yield _extract_repetition_features(word_hashes, offsets)

    padded = [_PADDING + text for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join([*padded, _PADDING]).encode("utf-32-le"), np.uint32
    )
    offsets = np.cumsum([0, *map(len, padded)])
    for start in range(0, offsets[-1], _SECTION_CHARS):
        stop = min(start + _SECTION_CHARS, offsets[-1])
        hashes = code_points[start:stop] * _HASH_MULTIPLIER
        for shift in range(1, _MAX_NGRAM_LENGTH):
            hashes = (
                hashes + code_points[start + shift : stop + shift]
            ) * _HASH_MULTIPLIER
            yield hashes >> np.uint32(32 - _BUCKET_BITS), offsets.clip(
                start, stop
            ) - start


def _extract_repetition_features(
    word_hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    bigram_hashes = (
        mix64(word_hashes[:-1] * GOLDEN_GAMMA + word_hashes[1:]) >> np.uint64(24)
    ).astype(np.int64)
    keys = np.sort((rows[1:] << 40 | bigram_hashes)[rows[1:] == rows[:-1]])
    repeat_rows = keys[~is_group_start(keys)] >> 40
    buckets = np.full(len(repeat_rows), _REPEAT_BUCKET, np.uint32)
    return buckets, np.searchsorted(repeat_rows, np.arange(len(offsets)))


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    feature_batches = [
        np.split(buckets, offsets[1:-1])
        for buckets, offsets in _extract_features(texts)
    ]
    for text_features in zip(*feature_batches):
        buckets, counts = np.unique(np.concatenate(text_features), return_counts=True)
        yield buckets, (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(np.maximum(logits - logits.max(axis=0), -30))
    return exp_logits / exp_logits.sum(axis=0)
