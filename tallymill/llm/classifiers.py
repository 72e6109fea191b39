"""Shared text classifier utilities: training on a bounded sample and scoring in Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tallymill.llm.corpus import text_or_empty
from tallymill.llm.hashing import slices


class TextClassifier(Protocol):
    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


@dataclass(frozen=True)
class TrainingExamples:
    """Untruncated texts and their binary (0 or 1) labels."""

    texts: pa.Array
    labels: np.ndarray

    def balanced_draws(
        self, rng: np.random.Generator, shape: int | tuple
    ) -> np.ndarray:
        """Sample row indices with replacement, weighted so that both labels are equally likely."""
        weights = 1 / np.bincount(self.labels)[self.labels]
        return rng.choice(len(self.labels), shape, p=weights / weights.sum())


def fit_on_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    fit_fn: Callable[[TrainingExamples], object],
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> tuple:
    """Run ``fit_fn`` on a sample and return the fields of the resulting dataclass.

    Training runs on an executor, so no text is collected to the driver. The sample holds at most
    ``max_rows`` untruncated texts and ``max_bytes`` in total. Each label gets half of both limits,
    so that the minority class is still represented. Documents are sampled in a seeded order that
    does not depend on partitioning.

    ``labels_df`` has ``doc_id`` and ``label``. Labels other than 0 and 1, and labels with no
    matching document, are ignored. Examples are deduplicated by text and label.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit_fn(_collect_examples(batches, max_rows // 2, max_bytes // 2))
        yield pa.record_batch({"fields": [pickle.dumps(astuple(model))]})

    candidates_df = (
        labels_df.select("doc_id", col("label").cast("int"))
        .dropna()
        .distinct()
        .withColumn("draw", xxhash64("doc_id", lit(seed)))
    )
    negatives_df, positives_df = (
        candidates_df.filter(col("label") == label).orderBy("draw").limit(max_rows // 2)
        for label in (0, 1)
    )
    model_rows = (
        docs_df.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
        .join(broadcast(negatives_df.union(positives_df)), "doc_id")
        .repartition(1)
        .sortWithinPartitions("draw", "label", "text")
        .mapInArrow(fit_partition, "fields binary")
        .collect()
    )
    # Spark does not call the function on an empty partition.
    return (
        pickle.loads(model_rows[0].fields)
        if model_rows
        else astuple(fit_fn(_collect_examples([], 0, 0)))
    )


def _collect_examples(
    batches: Iterable[pa.RecordBatch], rows_per_label: int, bytes_per_label: int
) -> TrainingExamples:
    examples = {}
    row_counts = [0, 0]
    byte_counts = [0, 0]
    for batch in batches:
        for text, label in zip(
            batch["text"].cast(pa.binary()), batch["label"].to_pylist()
        ):
            content = text.as_py()
            within_limits = (
                row_counts[label] < rows_per_label
                and byte_counts[label] + len(content) <= bytes_per_label
            )
            if within_limits and (content, label) not in examples:
                examples[content, label] = label
                row_counts[label] += 1
                byte_counts[label] += len(content)
    texts = pa.array([content for content, _ in examples], pa.large_string())
    return TrainingExamples(texts, np.array(list(examples.values()), np.int64))


def score_column(model: TextClassifier) -> Column:
    """Return the model's predicted probability for each row's ``text``, without a shuffle."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            predictions = (
                model.predict(texts[row_slice]) for row_slice in slices(texts)
            )
            yield pa.array(np.concatenate([np.empty(0), *predictions]))

    return score(make_valid_utf8(text_or_empty()))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds of any magnitude to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
