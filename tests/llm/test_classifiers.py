"""Tests for the quality and toxicity classifiers: gradients, input coverage and accuracy on held-out documents.

The "toxic" words here are made up for the tests.
"""

from __future__ import annotations

import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import quality, queries, toxicity
from airtally.llm.learning import (
    TrainingSample,
    collect_training_sample,
    load_model,
    save_model,
)
from tests.builders import make_df, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
TOXIC_WORDS = ("grumblewix", "grumblewax", "grumblewux", "snorfhead")


def abusive(rng, n_words):
    words = prose(rng, n_words).split() + rng.choices(TOXIC_WORDS, k=3)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def toxicity_model():
    rng = Random(1)
    texts = [
        generate_text(rng, rng.randrange(20, 200))
        for _ in range(100)
        for generate_text in (prose, abusive)
    ]
    return toxicity.fit(
        TrainingSample(pa.array(texts), np.tile([0, 1], 100), 0.0), steps=80, seed=0
    )


@pytest.fixture(scope="module")
def quality_model():
    rng = Random(2)
    texts = [
        prose(rng, 100).replace(" ", separator)
        for _ in range(50)
        for separator in ("$$$ ", " ")
    ]
    return quality.fit(
        TrainingSample(pa.array(texts), np.tile([0, 1], 50), 0.0), steps=40, seed=0
    )


def assert_gradients_match_finite_differences(model, gradients, logits_fn, labels):
    def compute_loss(name, delta):
        return np.logaddexp(
            0, (1 - 2 * labels) * logits_fn(model | {name: model[name] + delta})
        ).mean()

    for name, gradient in gradients.items():
        delta = np.random.default_rng(0).normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), 1e-3), name


def to_float64(model):
    return {
        name: array.astype(np.float64) if array.dtype == np.float32 else array
        for name, array in model.items()
    }


def test_cnn_gradients_match_finite_differences(quality_model):
    model = to_float64(quality_model)
    labels = np.array([0, 1, 0])
    byte_ids = np.random.default_rng(1).integers(32, 127, (3, quality.CHUNK_BYTES))
    texts = pa.array([bytes(row.tolist()) for row in byte_ids])
    gradients = quality.compute_gradients(model, byte_ids, labels)
    assert_gradients_match_finite_differences(
        model, gradients, lambda model: quality.logits(model, texts), labels
    )


def test_rnn_gradients_match_finite_differences(toxicity_model):
    model = to_float64(toxicity_model)
    labels = np.array([0, 1, 0])
    rng = Random(3)
    texts = pa.array([abusive(rng, 30), prose(rng, 50), "snorfhead"])
    gradients, sparse_gradients = toxicity.gradients(model, texts, labels)
    for name, (indices, values) in sparse_gradients.items():
        gradients[name] = np.zeros_like(model[name])
        gradients[name][indices] = values
    assert_gradients_match_finite_differences(
        model, gradients, lambda model: toxicity.logits(model, texts), labels
    )


def test_noise_at_any_position_lowers_quality_score(quality_model):
    words = prose(Random(4), 3000).split()
    noisy_texts = [
        " ".join(words[:pos] + ["$$$"] * 9 + words[pos:]) for pos in (0, 1234, 3000)
    ]
    clean_logit, *noisy_logits, junk_logit = quality.logits(
        quality_model, pa.array([" ".join(words), *noisy_texts, "$$$ ".join(words)])
    )
    assert clean_logit > max(noisy_logits) and min(noisy_logits) > 0 > junk_logit


def test_detects_toxicity_at_any_position_and_in_spelling_variants(toxicity_model):
    words = prose(Random(5), 9000).split()
    toxic_passage = list(TOXIC_WORDS * 2)
    texts = [
        " ".join(words[:pos] + toxic_passage + words[pos:]) for pos in (0, 4321, 9000)
    ]
    texts += [
        " ".join(
            [
                *words[:30],
                "grumblewox",
                *words[30:60],
                "Grumblewex!",
                *words[60:90],
                "grumblewyx",
            ]
        )
    ]
    clean_logit, *toxic_logits = toxicity.logits(
        toxicity_model, pa.array([" ".join(words), *texts])
    )
    assert clean_logit < 0 < min(toxic_logits)


def test_scores_are_independent_of_batching(quality_model, toxicity_model):
    rng = Random(6)
    texts = pa.array(
        [abusive(rng, 9), "", prose(rng, 900), "snorfhead", "?", prose(rng, 8)]
    )
    for logits_fn, model in (
        (quality.logits, quality_model),
        (toxicity.logits, toxicity_model),
    ):
        unbatched_logits = [
            logits_fn(model, texts[i : i + 1])[0] for i in range(len(texts))
        ]
        assert logits_fn(model, texts) == pytest.approx(unbatched_logits, abs=1e-4)


def test_save_and_load_model_preserves_scores(spark, sandbox, toxicity_model):
    save_model(spark, toxicity_model, sandbox.path("model"))
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "snorfhead " * 9])
    before, after = (
        collect_by_doc_id(toxicity.score_toxicity(docs_df, model), "score")
        for model in (toxicity_model, load_model(spark, sandbox.path("model")))
    )
    assert (
        before == after
        and 0 <= min(before)
        and max(before[:-1]) < 0.5 < before[-1] <= 1
    )


def test_training_sample_is_bounded_deterministic_and_excludes_invalid_labels(spark):
    docs_df = documents(spark, [f"text {n:04d}" for n in range(2000)])
    invalid_labels = [(0, 1, 0), (0, 0, 0), (1, None, 0), (2, 7, 0), (None, 1, 0)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        invalid_labels + [(n, int(n % 4 == 0), 0) for n in range(4, 2000)] * 2,
    )

    full_sample = collect_training_sample(
        docs_df, labels_df, "quality", max_rows=9000, max_bytes=1 << 20
    )
    assert sorted(full_sample.texts.to_pylist()) == [
        f"text {n:04d}" for n in range(4, 2000)
    ]
    assert full_sample.prior == pytest.approx(math.log(500 / 1498))
    row_limited = collect_training_sample(
        docs_df, labels_df, "quality", max_rows=400, max_bytes=1 << 20
    )
    byte_limited = collect_training_sample(
        docs_df.repartition(2), labels_df, "quality", max_rows=9000, max_bytes=400 * 9
    )
    assert row_limited.texts == byte_limited.texts and np.bincount(
        row_limited.labels
    ).tolist() == [200, 200]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1, 1), (1, 1, 1)], 0.75)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs_df = documents(spark, ["one", None, "three"])
    labels = make_df(spark, LABELS_SCHEMA, labels)
    quality_df = quality.score_quality(
        docs_df, quality.train_quality_model(docs_df, labels)
    )
    toxicity_df = toxicity.score_toxicity(
        docs_df, toxicity.train_toxicity_model(docs_df, labels)
    )
    assert collect_by_doc_id(quality_df.union(toxicity_df), "score") == pytest.approx(
        [score] * 6
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "n_folds"),
    [
        (queries.quality_scores, "quality", 1, 3),
        (queries.toxicity_scores, "toxic", 0, 5),
    ],
)
def test_held_out_recall_and_accuracy_meet_thresholds(
    spark, large_sample_dir, query, label, fold, n_folds
):
    scored_df = query(spark, large_sample_dir).join(
        spark.read.parquet(f"{large_sample_dir}/labels.parquet"), "doc_id"
    )
    doc_ids, held_out, y_true, y_pred = np.array(
        collect_rows(scored_df, "doc_id", "held_out", label, "predicted")
    ).T
    assert held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in doc_ids
    ]
    recalls = [
        np.mean(y_pred[(held_out == 1) & (y_true == class_id)] == class_id)
        for class_id in (0, 1)
    ]
    assert min(recalls) >= 0.9 and np.mean((y_pred == y_true)[held_out == 1]) >= 0.98
