"""A toxicity classifier: a bidirectional GRU with attention, over word and character n-gram embeddings.

Each word's embedding is concatenated with the pooled embeddings of its character n-grams, so unseen inflections
are recognised. The network scores sliding windows of a text; each word falls in two. Window scores are summed over
the highest-scoring passage and adjusted for its length, so an isolated word does not flag a long text and a long
clean text does not dilute an abusive passage.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airtally.llm import arrays
from airtally.llm.learning import (
    Adam,
    Model,
    TrainingSample,
    collect_training_sample,
    predict_proba,
    sigmoid,
)
from airtally.llm.recurrent import init_gru, bigru_forward

WINDOW_WORDS, WINDOW_STRIDE = 16, 8
WINDOWS_PER_PASSAGE = 96

# Maximum vocabulary size (for words and n-grams separately), and minimum document frequency for an embedding.
MAX_EMBEDDINGS, _MIN_TEXTS = 1 << 16, 3

_NGRAM_BYTE_LENGTHS = (4, 6, 8)
_EMBEDDING, _HIDDEN = 8, 8

_BATCH_TEXTS = 16
_RATE = 0.03
_EMBEDDING_RATE = 0.1
_WINDOWS_PER_BATCH = 2048
_PORTION_BYTES = 2 << 20

# Avoids log(0) when a passage's total score is zero.
_LOG_SMOOTHING = 0.1


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 6000,
    max_bytes: int = 16 << 20,
    steps: int = 300,
    seed: int = 0,
) -> Model:
    """Train the classifier on the documents that have a 0 or 1 label in ``labels``, joined on ``doc_id``.

    The training sample is capped at ``max_rows`` texts and ``max_bytes``; see ``learning.collect_training_sample``.
    Unless both classes are present, the model predicts a constant: the smoothed positive rate, or 0.5 with no labels.
    """
    return fit(
        collect_training_sample(docs, labels, label, max_rows, max_bytes), steps, seed
    )


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability of label 1 given the whole text.

    A text that is null or has no words is scored as a single window of padding.
    Null ids, duplicate rows, extra columns and empty tables follow the rules in ``airtally.llm``.
    """
    return docs.withColumn("score", predict_proba(docs.sparkSession, model, logits))


def fit(sample: TrainingSample, steps: int, seed: int) -> Model:
    """Train on mini-batches of whole texts. Embeddings use plain SGD, so those of rare words change little."""
    rng = np.random.default_rng(seed)
    model = init_gru(rng, 2 * _EMBEDDING, _HIDDEN) | _init_embeddings(sample)
    model["output_bias"] -= 3
    model["weighing"] = np.array([3, -1, 0], np.float32) * (
        0 < sample.labels.sum() < len(sample.labels)
    )
    model["prior"] = np.array(sample.prior)

    optimiser = Adam(model, _RATE, steps)
    for batch_indices in sample.batches(steps, _BATCH_TEXTS, rng):
        dense_grads, sparse_grads = gradients(
            model, sample.texts.take(batch_indices), sample.labels[batch_indices]
        )
        optimiser.step(dense_grads)
        for name, (indices, gradient) in sparse_grads.items():
            model[name][indices] -= _EMBEDDING_RATE * gradient
    return model


def logits(model: Model, texts: pa.Array) -> np.ndarray:
    """Return the logit for each text, computed from all of its windows."""
    windows = _TextWindows(model, texts)
    passage_scores, _ = windows.worst_passages(windows.rate_all())
    return model["weighing"] @ _passage_features(
        passage_scores, windows.passage_lengths
    )


def gradients(
    model: Model, texts: pa.Array, labels: np.ndarray
) -> tuple[Model, dict[str, tuple]]:
    """Return gradients of the mean log loss: dense for the network weights, sparse for the embedding rows used."""
    windows = _TextWindows(model, texts)
    lengths = windows.passage_lengths
    starts = windows.firsts
    if (lengths < windows.counts).any():
        _, starts = windows.worst_passages(windows.rate_all())
    token_ids = windows.entries(arrays.concat_ranges(starts, lengths))
    outputs, backward = bigru_forward(model, windows.vectors.take(token_ids, axis=0))
    scores = sigmoid(outputs)
    passage_scores = np.add.reduceat(scores, arrays.lengths_to_offsets(lengths)[:-1])
    features = _passage_features(passage_scores, lengths)

    d_logits = (sigmoid(model["weighing"] @ features) - labels) / len(labels)
    d_scores = np.repeat(
        d_logits * model["weighing"][0] / (passage_scores + _LOG_SMOOTHING), lengths
    )
    dense_grads, d_inputs = backward(d_scores * scores * (1 - scores))
    d_vectors = _sum_rows_by_group(
        d_inputs.reshape(token_ids.size, -1), token_ids.ravel(), len(windows.vectors)
    )
    return dense_grads | {"weighing": features @ d_logits}, windows.embedding_gradients(
        d_vectors[:-1]
    )


def _passage_features(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            np.log(scores + _LOG_SMOOTHING),
            np.log(lengths / WINDOWS_PER_PASSAGE),
            np.ones(len(scores)),
        ]
    )


class _TextWindows:
    """Sliding windows over texts padded at both ends. ``vectors`` has a row per distinct word, then a padding row."""

    def __init__(self, model: Model, texts: pa.Array) -> None:
        tokens = arrays.TokenizedTexts(texts)
        vectors, self.embedding_gradients = _embed(model, tokens.vocabulary)
        self._model = model
        self.vectors = np.pad(vectors, [(0, 1), (0, 0)])

        left_pad = WINDOW_WORDS - WINDOW_STRIDE
        self.counts = -(-(tokens.counts + left_pad) // WINDOW_STRIDE)
        self.firsts = arrays.lengths_to_offsets(self.counts)[:-1]
        self.passage_lengths = np.minimum(self.counts, WINDOWS_PER_PASSAGE)
        self._stream = np.full(
            self.counts.sum() * WINDOW_STRIDE + left_pad, len(vectors)
        )
        self._stream[
            arrays.concat_ranges(self.firsts * WINDOW_STRIDE + left_pad, tokens.counts)
        ] = tokens.ids

    def entries(self, window_indices: np.ndarray) -> np.ndarray:
        """Return the row indices into ``vectors`` for the given windows, with shape (time step, window)."""
        return self._stream[
            np.arange(WINDOW_WORDS)[:, None] + window_indices * WINDOW_STRIDE
        ]

    def rate_all(self) -> np.ndarray:
        """Return a score from 0 to 1 for every window."""
        n_windows = self.counts.sum()
        batches = np.split(
            np.arange(n_windows),
            range(_WINDOWS_PER_BATCH, n_windows, _WINDOWS_PER_BATCH),
        )
        inputs = (self.vectors.take(self.entries(batch), axis=0) for batch in batches)
        return sigmoid(
            np.concatenate([bigru_forward(self._model, batch)[0] for batch in inputs])
        )

    def worst_passages(
        self, window_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the total score and the starting window of each text's highest-scoring passage."""
        prefix_sums = np.append(0, np.cumsum(window_scores, dtype=np.float64))
        n_passages = self.counts - self.passage_lengths + 1
        starts = arrays.concat_ranges(self.firsts, n_passages)
        text_ids = arrays.parent_indices(n_passages)
        passage_scores = (
            prefix_sums[starts + self.passage_lengths[text_ids]] - prefix_sums[starts]
        )
        top_indices = np.lexsort([passage_scores, text_ids])[np.cumsum(n_passages) - 1]
        return passage_scores[top_indices], starts[top_indices]


def _embed(
    model: Model, words: pa.Array
) -> tuple[np.ndarray, Callable[[np.ndarray], dict[str, tuple]]]:
    """Return each distinct word's input vector, and the backward pass. Unknown words share the last word embedding."""
    vocabulary = arrays.to_binary_array(model["word_bytes"], model["word_offsets"])
    word_rows = _lookup_indices(vocabulary, words)
    ngrams, word_ids = _extract_ngrams(words)
    ngrams = pa.array(ngrams).dictionary_encode()
    ngram_rows = _lookup_indices(pa.array(model["grams"]), ngrams.dictionary)[
        ngrams.indices.to_numpy()
    ]
    in_vocabulary = ngram_rows < len(model["grams"])
    ngram_rows, word_ids = ngram_rows[in_vocabulary], word_ids[in_vocabulary]
    pooled = np.tanh(
        _sum_rows_by_group(
            model["gram_embedding"].take(ngram_rows, axis=0), word_ids, len(words)
        )
    )

    def backward(d_vectors: np.ndarray) -> dict[str, tuple]:
        d_words, d_pooled = np.split(d_vectors, 2, axis=1)
        return {
            "word_embedding": _sum_rows_by_index(word_rows, d_words),
            "gram_embedding": _sum_rows_by_index(
                ngram_rows, (d_pooled * (1 - pooled**2))[word_ids]
            ),
        }

    return np.hstack([model["word_embedding"][word_rows], pooled]), backward


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of the space-padded words, packed into integers, and each n-gram's word index."""
    data, offsets = arrays.flatten_bytes(words)
    padded = np.append(np.insert(data, offsets, ord(" ")), np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    ngrams, word_ids = [], []
    for size in _NGRAM_BYTE_LENGTHS:
        counts = np.maximum(np.diff(offsets) + 3 - size, 0)
        ngrams.append(
            uint64_view[
                arrays.concat_ranges(offsets[:-1] + np.arange(len(words)), counts)
            ]
            & np.uint64(256**size - 1)
        )
        word_ids.append(arrays.parent_indices(counts))
    return np.concatenate(ngrams), np.concatenate(word_ids)


def _init_embeddings(sample: TrainingSample) -> Model:
    """Initialise embeddings for the frequent words and n-grams of a sample.

    Document-level labels do not say which words are toxic, and the network would be slow to learn that. The
    first dimension of each embedding is therefore initialised to the word's or n-gram's log odds ratio for label 1.
    """
    word_freqs = _DocumentFrequencies(pa.large_binary())
    ngram_freqs = _DocumentFrequencies(pa.uint64())
    for chunk in arrays.slice_by_bytes(sample.texts, _PORTION_BYTES):
        tokens = arrays.TokenizedTexts(sample.texts[chunk])
        text_word_pairs = np.sort(
            arrays.parent_indices(tokens.counts) << 32 | tokens.ids
        )
        text_word_pairs = text_word_pairs[arrays.run_start_mask(text_word_pairs)]
        n_texts = np.bincount(text_word_pairs & 0xFFFFFFFF)
        n_positive = np.bincount(
            text_word_pairs & 0xFFFFFFFF, sample.labels[chunk][text_word_pairs >> 32]
        )
        word_freqs.add(tokens.vocabulary, n_texts, n_positive)
        ngrams, word_ids = _extract_ngrams(tokens.vocabulary)
        ngram_freqs.add(ngrams, n_texts[word_ids], n_positive[word_ids])

    (word_vocab, word_embedding), (ngram_vocab, ngram_embedding) = (
        word_freqs.embedding(),
        ngram_freqs.embedding(),
    )
    word_bytes, word_offsets = arrays.flatten_bytes(word_vocab)
    return {
        "word_bytes": word_bytes,
        "word_offsets": word_offsets,
        "word_embedding": np.pad(word_embedding, [(0, 1), (0, 0)]),
        "grams": ngram_vocab.to_numpy(),
        "gram_embedding": ngram_embedding / (2 * len(_NGRAM_BYTE_LENGTHS)),
    }


class _DocumentFrequencies:
    """Per-key counts of the texts that contain the key, in total and with label 1."""

    def __init__(self, key_type: pa.DataType) -> None:
        self._table = pa.schema(
            {"key": key_type, "texts": pa.float64(), "ones": pa.float64()}
        ).empty_table()

    def add(self, *columns: np.ndarray | pa.Array) -> None:
        combined = pa.concat_tables(
            [self._table, pa.table(list(columns), schema=self._table.schema)]
        )
        sums = combined.group_by("key", use_threads=False).aggregate(
            [("texts", "sum"), ("ones", "sum")]
        )
        self._table = sums.rename_columns(self._table.column_names)

    def embedding(self, z: float = 3.0) -> tuple[pa.Array, np.ndarray]:
        """Return the vocabulary and its vectors, seeded with the log odds ratio at the lower Wilson bound, or 0."""
        n_texts = self._table["texts"].to_numpy()
        n_pos = self._table["ones"].to_numpy()
        base_rate = (n_pos.sum() + 1) / (n_texts.sum() + 2)
        lower_bound = (
            n_pos
            + z**2 / 2
            - z * np.sqrt(n_pos * (n_texts - n_pos) / n_texts + z**2 / 4)
        ) / (n_texts + z**2)
        lower_bound = np.maximum(lower_bound, base_rate)
        log_odds_ratio = np.log(lower_bound / (1 - lower_bound)) - np.log(
            base_rate / (1 - base_rate)
        )

        top_indices = np.lexsort([-n_texts, -log_odds_ratio])
        top_indices = top_indices[n_texts[top_indices] >= _MIN_TEXTS][:MAX_EMBEDDINGS]
        vectors = np.zeros((len(top_indices), _EMBEDDING), np.float32)
        vectors[:, 0] = log_odds_ratio[top_indices]
        return self._table["key"].combine_chunks().take(top_indices), vectors


def _lookup_indices(vocabulary: pa.Array, distinct_values: pa.Array) -> np.ndarray:
    """Return the index of each distinct value in ``vocabulary``, or ``len(vocabulary)`` if it is not found."""
    indices = np.full(len(distinct_values) + 1, len(vocabulary))
    indices[pc.index_in(vocabulary, distinct_values).fill_null(-1).to_numpy()] = (
        np.arange(len(vocabulary))
    )
    return indices[:-1]


def _sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T]
    ).astype(rows.dtype)


def _sum_rows_by_index(
    indices: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_indices, group_ids = np.unique(indices, return_inverse=True)
    return unique_indices, _sum_rows_by_group(rows, group_ids, len(unique_indices))
