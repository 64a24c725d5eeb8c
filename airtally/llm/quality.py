"""Text quality classifier based on a byte-level convolutional neural network.

Each text is split into overlapping chunks that cover it fully. A chunk passes through a byte embedding, a 1D
convolution, global max pooling and a dense layer. Logits are averaged over all chunks before computing the
probability, so a single outlier passage does not dominate the score of a long document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from airtally.llm import arrays
from airtally.llm.learning import (
    Adam,
    Model,
    TrainingSample,
    collect_training_sample,
    init_weights,
    predict_proba,
    sigmoid,
)

CHUNK_BYTES, CHUNK_STRIDE = 256, 240

_PAD_TOKEN_ID = 256
_EMBEDDING = 8
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 16

_BATCH_TEXTS = 32
_BATCH_CHUNKS_PER_TEXT = 4
_RATE = 0.01
_CHUNKS_PER_BATCH = 32


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 6000,
    max_bytes: int = 24 << 20,
    steps: int = 600,
    seed: int = 0,
) -> Model:
    """Train the classifier on documents with a 0 or 1 label in ``labels``, joined on ``doc_id``.

    The training sample is capped at ``max_rows`` texts and ``max_bytes``; see ``learning.collect_training_sample``.
    Unless both classes are present, the model predicts a constant: the smoothed positive rate, or 0.5 with no labels.
    """
    return fit(
        collect_training_sample(docs, labels, label, max_rows, max_bytes), steps, seed
    )


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability of label 1 given the whole text.

    A null or empty text is scored as a single chunk of padding.
    Null ids, duplicate rows, other columns and empty tables follow the rules in ``airtally.llm``.
    """
    return docs.withColumn("score", predict_proba(docs.sparkSession, model, logits))


def drop_low_quality(
    docs: DataFrame, model: Model, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    return docs.filter(predict_proba(docs.sparkSession, model, logits) >= threshold)


def fit(sample: TrainingSample, steps: int, seed: int) -> Model:
    """Train on mini-batches containing a few randomly sampled chunks per text."""
    rng = np.random.default_rng(seed)
    model = {
        "embedding": init_weights(rng, 1, _PAD_TOKEN_ID + 1, _EMBEDDING),
        "filters": init_weights(rng, _WIDTH * _EMBEDDING, _WIDTH, _EMBEDDING, _FILTERS),
        "filter_bias": np.full(_FILTERS, -2, np.float32),
        "dense": init_weights(rng, _FILTERS, _FILTERS, _HIDDEN),
        "dense_bias": np.zeros(_HIDDEN, np.float32),
        "output": np.zeros(_HIDDEN, np.float32),
        "output_bias": np.zeros(1, np.float32),
        "prior": np.array(sample.prior),
    }
    optimizer = Adam(model, _RATE, steps)
    chunks = _TextChunks(sample.texts)
    for rows in sample.batches(steps, _BATCH_TEXTS, rng):
        sampled_chunks = rng.integers(
            chunks.counts[rows], size=(_BATCH_CHUNKS_PER_TEXT, len(rows))
        )
        optimizer.step(
            compute_gradients(
                model,
                chunks.symbols((chunks.firsts[rows] + sampled_chunks).T.ravel()),
                sample.labels[rows],
            )
        )
    return model


def logits(model: Model, texts: pa.Array) -> np.ndarray:
    """Return the logit of each text, averaged over all of its chunks."""
    chunks = _TextChunks(texts)
    batch_slices = (
        slice(start, start + _CHUNKS_PER_BATCH)
        for start in range(0, chunks.counts.sum(), _CHUNKS_PER_BATCH)
    )
    chunk_logits = np.concatenate(
        [
            _forward(model, chunks.symbols(batch_slice))[0]
            for batch_slice in batch_slices
        ]
    )
    return (
        np.add.reduceat(chunk_logits.astype(np.float64), chunks.firsts) / chunks.counts
    )


def compute_gradients(model: Model, token_ids: np.ndarray, labels: np.ndarray) -> Model:
    """Compute the gradients of the mean log loss. Each text must have the same number of rows in ``token_ids``."""
    chunk_logits, backward = _forward(model, token_ids)
    errors = sigmoid(chunk_logits.reshape(len(labels), -1).mean(axis=1)) - labels
    return backward(np.repeat(errors / len(token_ids), len(token_ids) // len(labels)))


class _TextChunks:
    """Overlapping fixed-size chunks of a batch of texts.

    The last chunk is aligned to the end of its text, so only texts shorter than one chunk are padded.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = arrays.flatten_bytes(texts)
        self._data = np.append(data, np.int16(_PAD_TOKEN_ID))
        max_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        self.counts = -(-max_start // CHUNK_STRIDE) + 1
        self.firsts = arrays.lengths_to_offsets(self.counts)[:-1]
        text_idx = arrays.parent_indices(self.counts)
        self._starts = offsets[text_idx] + np.minimum(
            arrays.concat_ranges(0, self.counts) * CHUNK_STRIDE, max_start[text_idx]
        )
        self._limits = offsets[text_idx + 1]

    def symbols(self, chunk_idx: np.ndarray | slice) -> np.ndarray:
        positions = self._starts[chunk_idx, None] + np.arange(CHUNK_BYTES)
        return self._data[
            np.where(positions < self._limits[chunk_idx, None], positions, -1)
        ]


def _forward(
    model: Model, token_ids: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], Model]]:
    """Return the logit of each chunk and a backward function that maps logit gradients to weight gradients."""
    embedded = model["embedding"].take(token_ids, axis=0).reshape(len(token_ids), -1)
    patches = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[
        :, ::_EMBEDDING
    ].transpose(1, 0, 2)
    activations = patches.reshape(-1, _WIDTH * _EMBEDDING) @ model["filters"].reshape(
        -1, _FILTERS
    )
    activations = activations.reshape(-1, len(token_ids), _FILTERS)
    pooled = activations.max(axis=0) + model["filter_bias"]
    hidden = np.tanh(pooled @ model["dense"] + model["dense_bias"])

    def backward(d_output: np.ndarray) -> Model:
        d_dense = np.outer(d_output, model["output"]) * (1 - hidden**2)
        d_pooled = d_dense @ model["dense"].T
        # Max pooling only passes gradient to each filter's argmax window. Accumulate it by byte, position and filter.
        positions = np.arange(_WIDTH)[:, None]
        argmax_tokens = token_ids[
            np.arange(len(token_ids))[:, None, None],
            activations.argmax(axis=0)[:, None] + positions,
        ]
        token_grads = np.zeros((_PAD_TOKEN_ID + 1, _WIDTH, _FILTERS))
        np.add.at(
            token_grads,
            (argmax_tokens, positions, np.arange(_FILTERS)),
            d_pooled[:, None],
        )
        return {
            "embedding": np.einsum("bpf,pef->be", token_grads, model["filters"]),
            "filters": np.einsum("bpf,be->pef", token_grads, model["embedding"]),
            "filter_bias": d_pooled.sum(axis=0),
            "dense": pooled.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
            "output": d_output @ hidden,
            "output_bias": d_output.sum(keepdims=True),
        }

    return hidden @ model["output"] + model["output_bias"], backward
