"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent factor vector, and every pair of terms in a text adds
the dot product of their vectors (Rendle, 2010). Unlike a linear model, this captures interactions,
such as an insult and a group mention that are toxic together although each is harmless alone.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.llm.classifiers import (
    TrainingExamples,
    fit_on_sample,
    score_column,
    sigmoid,
)
from tallymill.llm.hashing import (
    concat_utf8_bytes,
    slices,
    hash_spans,
    is_group_start,
    find_word_spans,
)

_BUCKET_BITS = 22
# Word prefixes are also used as terms, so the model generalizes across inflected forms.
_STEM_BYTES = 5
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
# Each term's weight is initialized to its strength times this multiplier.
_INITIAL_WEIGHT = 5


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters. ``max_rows`` and ``max_bytes`` cap the training sample size."""

    max_rows: int = 16_000
    max_bytes: int = 48 * 1024 * 1024
    terms: int = 1024
    factors: int = 8
    steps: int = 1000
    batch_rows: int = 128
    learning_rate: float = 0.5
    weight_penalty: float = 0.1
    factor_penalty: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Hash buckets selected as features, and the strength of each one's label association."""

    buckets: np.ndarray
    strengths: np.ndarray

    def inputs(self, texts: pa.Array) -> np.ndarray:
        """Build the document-term feature matrix, with zeros for absent terms.

        Strongly predictive terms keep their full strength regardless of text length. The rest are
        length-normalized, as their many pairwise interactions would otherwise dominate long texts.
        """
        rows, buckets = _extract_terms(texts)
        length_norms = 1 / np.sqrt(np.bincount(rows, minlength=len(texts)).clip(1))
        in_vocabulary = np.isin(buckets, self.buckets, kind="table")
        rows = rows[in_vocabulary]
        columns = np.searchsorted(self.buckets, buckets[in_vocabulary])
        features = np.zeros((len(texts), len(self.buckets)), np.float32)
        features[rows, columns] = np.maximum(
            self.strengths[columns], length_norms[rows]
        )
        return features


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.log_odds(self.vocabulary.inputs(texts)).astype(np.float64))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Compute logits, using (square of sum - sum of squares) / 2 for pairwise interactions."""
        sum_of_squares = features**2 @ (self.factors**2).sum(axis=1)
        interactions = (
            ((features @ self.factors) ** 2).sum(axis=1) - sum_of_squares
        ) / 2
        return self.bias + features @ self.weights + interactions


def train(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> ToxicityModel:
    """Train a model with ``fit_on_sample``; ``labels`` has ``doc_id`` and ``label`` (1 = toxic).

    Classes are weighted equally regardless of imbalance. With no labels, every score is 0.5.
    """
    sampling_args = (settings.max_rows, settings.max_bytes, settings.seed)
    fields = fit_on_sample(
        docs, labels, lambda sample: fit(sample, settings), *sampling_args
    )
    return ToxicityModel(Vocabulary(*fields[0]), *fields[1:])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for every row, including duplicates and null ids.

    The score depends only on the text. Null or empty text is scored from the model's bias alone.
    """
    return docs.select("doc_id", score_column(model).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(score_column(model) < threshold)


def fit(examples: TrainingExamples, settings: Settings) -> ToxicityModel:
    """Minimize the logistic loss with mini-batch AdaGrad.

    L1 regularization on the weights sets terms that occur in toxic texts only by chance to
    exactly zero. The factors use L2 regularization.
    """
    rng = np.random.default_rng(settings.seed)
    vocabulary = _select_vocabulary(examples, settings.terms)
    n_terms = len(vocabulary.buckets)
    bias, weights = np.zeros(1, np.float32), _INITIAL_WEIGHT * vocabulary.strengths
    factors = rng.normal(0, 0.05, (n_terms, settings.factors)).astype(np.float32)
    model = ToxicityModel(vocabulary, bias, weights, factors)
    n_examples = len(examples.labels)
    if not n_examples:
        return model
    features = np.empty((n_examples, n_terms), np.float32)
    for rows in slices(examples.texts):
        features[rows] = vocabulary.inputs(examples.texts[rows])
    labels = examples.labels.astype(np.float32)
    grad_sq_sums = [np.full_like(param, 1e-4) for param in (bias, weights, factors)]
    for rows in examples.balanced_draws(rng, (settings.steps, settings.batch_rows)):
        batch = features[rows]
        errors = (sigmoid(model.log_odds(batch)) - labels[rows]) / len(rows)
        shrinkage = settings.factor_penalty / n_examples - errors @ batch**2
        factor_grads = batch.T @ (errors[:, None] * (batch @ factors))
        grads = (
            errors.sum(),
            errors @ batch,
            factor_grads + shrinkage[:, None] * factors,
        )
        for param, grad, grad_sq_sum in zip(
            (bias, weights, factors), grads, grad_sq_sums
        ):
            grad_sq_sum += grad**2
            param -= settings.learning_rate * grad / np.sqrt(grad_sq_sum)
        l1_step = (
            settings.learning_rate
            * settings.weight_penalty
            / n_examples
            / np.sqrt(grad_sq_sums[1])
        )
        weights -= weights.clip(-l1_step, l1_step)
        # Keep unused factors from decaying into denormal floats, which are very slow to multiply.
        np.copysign(np.maximum(np.abs(factors), 1e-6), factors, out=factors)
    return model


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each text's distinct lowercased words and stems."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    data, offsets = concat_utf8_bytes(normalized)
    starts, lengths = find_word_spans(data, _IS_WORD_BYTE)
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    is_long = lengths > _STEM_BYTES
    lengths = np.concatenate([lengths, np.full(is_long.sum(), _STEM_BYTES)])
    hashes = hash_spans(data, np.concatenate([starts, starts[is_long]]), lengths)
    buckets = (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    keys = np.sort(np.concatenate([rows, rows[is_long]]) << _BUCKET_BITS | buckets)
    keys = keys[is_group_start(keys)]
    return keys >> _BUCKET_BITS, keys & (2**_BUCKET_BITS - 1)


def _select_vocabulary(examples: TrainingExamples, size: int) -> Vocabulary:
    """Select the most discriminative terms and an equal number of the most frequent terms.

    Frequent terms are included because they may matter only through interactions with other terms.
    """
    counts = np.zeros((2, 2**_BUCKET_BITS), np.int32)
    for chunk in slices(examples.texts):
        rows, buckets = _extract_terms(examples.texts[chunk])
        flat_indices = examples.labels[chunk][rows] << _BUCKET_BITS | buckets
        np.add.at(counts.ravel(), flat_indices, np.int32(1))
    candidates = np.flatnonzero(counts[0] + counts[1] > 1)
    clean, toxic = counts[:, candidates].astype(np.float64)
    total = clean + toxic
    toxic_rate = (toxic.sum() + 1) / (clean.sum() + toxic.sum() + 2)
    likelihood_ratio = toxic * np.log(toxic.clip(1) / (total * toxic_rate))
    likelihood_ratio += clean * np.log(clean.clip(1) / (total * (1 - toxic_rate)))
    top_terms = (
        np.argsort(-scores, kind="stable")[: size // 2]
        for scores in (likelihood_ratio, total)
    )
    selected = np.union1d(*top_terms)
    # Excess toxic rate among texts containing the term, smoothed toward zero for rare terms.
    strengths = (toxic - total * toxic_rate) / ((total + 4) * (1 - toxic_rate))
    return Vocabulary(
        candidates[selected], strengths[selected].clip(0).astype(np.float32) ** 2
    )
