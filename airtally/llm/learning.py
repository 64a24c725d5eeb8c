"""Shared text classifier utilities: holdout folds, bounded sampling, optimization, scoring and persistence."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.llm import arrays
from airtally.llm.documents import text_or_empty

# Model parameters keyed by name. Array sizes are either fixed or bounded by the size of the training sample.
Model = dict[str, np.ndarray]

_PORTION_BYTES = 2 << 20

# Maximum fraction of a sample's byte budget that a single example may use.
_MAX_TEXT_BYTES_FRACTION = 1 / 256


@dataclass(frozen=True)
class TrainingSample:
    """Texts with binary labels, and the prior log odds of the positive class before sampling."""

    texts: pa.Array
    labels: np.ndarray
    prior: float

    def batches(
        self, steps: int, batch_size: int, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Yield class-balanced batches of random row indices. Yields nothing if either class is missing."""
        indices_by_label = [np.flatnonzero(self.labels == label) for label in (0, 1)]
        for _ in range(steps if all(map(len, indices_by_label)) else 0):
            yield np.concatenate(
                [rng.choice(indices, batch_size // 2) for indices in indices_by_label]
            )


@dataclass(frozen=True)
class Holdout:
    """A holdout fold: the documents where the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``."""

    fold: int
    n_folds: int

    def contains(self) -> Column:
        """Return whether a row's ``doc_id`` is in the holdout fold. Null ids are never held out."""
        return (
            F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.n_folds
        ).eqNullSafe(self.fold)


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Collect distinct labeled texts to the driver, using up to half of ``max_rows`` and ``max_bytes`` per class.

    Sampling uses a hash of the id, so it is independent of row order and partitioning. Labels are ignored if they
    are null, are not 0 or 1, have a null id, or conflict with another label for the same id. Texts are never
    truncated: those larger than 1/256 of ``max_bytes`` are skipped, so increase it for a corpus of long texts.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    doc_labels = doc_labels.filter("label = most").select(
        "doc_id", "label", F.xxhash64("doc_id").alias("draw")
    )
    class_counts = dict(doc_labels.groupBy("label").count().collect())

    negatives, positives = (
        doc_labels.filter(F.col("label") == value).orderBy("draw").limit(max_rows // 2)
        for value in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    texts = texts.filter(F.octet_length("text") <= max_bytes * _MAX_TEXT_BYTES_FRACTION)
    texts = (
        texts.groupBy("text", "label")
        .agg(F.min("draw").alias("draw"))
        .orderBy("draw", "text")
        .limit(max_rows)
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    table = (
        texts.withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes // 2)
        .toArrow()
    )

    table = table.sort_by([("draw", "ascending"), ("text", "ascending")])
    prior = math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
    return TrainingSample(
        table["text"].combine_chunks(), table["label"].to_numpy(), prior
    )


def predict_proba(
    spark: SparkSession,
    model: Model,
    logits_fn: Callable[[Model, pa.Array], np.ndarray],
) -> Column:
    """Return the predicted probability of the positive class for each row's text.

    Models are trained on balanced batches, so the ``prior`` log odds are added to restore the original class balance.
    """
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = np.concatenate(
            [
                logits_fn(broadcast_model.value, texts[chunk])
                for chunk in arrays.slice_by_bytes(texts, _PORTION_BYTES)
            ]
        )
        return pa.array(
            sigmoid(logits.astype(np.float64) + broadcast_model.value["prior"])
        )

    # Mark as nondeterministic so Spark does not evaluate the UDF twice, for a filter and again for the projection.
    return score.asNondeterministic()(text_or_empty())


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a new directory on any file system that Spark can write to."""

    def serialize(array: np.ndarray) -> bytes:
        np.save(buffer := io.BytesIO(), array)
        return buffer.getvalue()

    table = pa.table(
        {"name": list(model), "array": [serialize(array) for array in model.values()]}
    )
    spark.createDataFrame(table).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``."""
    return {
        name: np.load(io.BytesIO(array))
        for name, array in spark.read.parquet(path).collect()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(rng: np.random.Generator, fan_in: int, *shape: int) -> np.ndarray:
    """Initialize weights with variance ``1 / fan_in`` (LeCun normal), which preserves the variance of the inputs."""
    return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015), with the learning rate decaying linearly to zero over ``steps``."""

    def __init__(self, model: Model, learning_rate: float, steps: int) -> None:
        self._model = model
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._moments: dict[str, tuple] = {}

    def step(self, gradients: Model) -> None:
        """Update the model parameters named in ``gradients`` in place."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        learning_rate *= math.sqrt(1 - 0.99**self._taken) / (1 - 0.9**self._taken)
        for name, gradient in gradients.items():
            mean, mean_sq = self._moments.get(name, (0, 0))
            mean, mean_sq = self._moments[name] = (
                0.9 * mean + 0.1 * gradient,
                0.99 * mean_sq + 0.01 * gradient**2,
            )
            self._model[name] -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-7)
