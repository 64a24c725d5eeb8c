"""Test source mixing against hand-computed targets and a reference that sorts documents by random draw."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from airtally.llm.mixing import (
    find_sampling_thresholds,
    mix_sources,
    explode_copies,
    word_count,
)
from airtally.llm.queries import source_mix
from tests.builders import make_df, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def make_single_word_docs(spark, counts):
    return make_df(
        spark,
        SOURCE_DOCS_SCHEMA,
        [(n, "word", source) for n, source in enumerate(Counter(counts).elements())],
    )


def summarize_by_source(mixed_df):
    return collect_rows(
        mixed_df.groupBy("source", "target").agg(
            F.sum(F.col("size") * F.col("copies")), F.max("copies")
        )
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [*EDGE_CASE_TEXTS, "a\vb\fc\rd\te"]
    sizes = collect_by_doc_id(
        documents(spark, texts).withColumn("size", word_count()), "size"
    )
    assert sizes == [len((text or "").encode().split()) for text in texts]


def test_redistributes_unused_budget_of_capped_sources(spark):
    # Of 600 words, "Z" would get 200 but is capped at 20. That raises "é" from 133 to 193, above its cap of 160.
    docs = make_single_word_docs(spark, {"Z": 10, "a": 110, "é": 80, None: 200})
    mixed_df = mix_sources(docs, (3, 1, 2), budget_share=1.5, max_epochs=2)
    assert summarize_by_source(mixed_df) == [
        (None, 315, 315, 2),
        ("Z", 20, 20, 2),
        ("a", 105, 105, 1),
        ("é", 160, 160, 2),
    ]
    assert collect_rows(explode_copies(mixed_df).groupBy("epoch").count()) == [
        (1, 395),
        (2, 205),
    ]


def test_named_weights_with_empty_source_and_oversized_budget(spark, nothing_is_small):
    docs = make_single_word_docs(spark, {"a": 5, None: 3, "unnamed": 4}).union(
        make_df(spark, SOURCE_DOCS_SCHEMA, [(99, None, "empty")])
    )
    mixed_df = mix_sources(
        docs, {"a": 1, None: 2, "empty": 9}, budget_share=10, max_epochs=3
    )
    assert summarize_by_source(mixed_df) == [
        (None, 9, 9, 3),
        ("a", 15, 15, 3),
        ("empty", 0, 0, 0),
        ("unnamed", 0, 0, 0),
    ]


def test_sampling_thresholds_are_optimal_and_monotonic(spark):
    rng = Random(1)
    draws = [rng.getrandbits(rng.choice([4, 20, 40, 60])) for _ in range(3000)]
    doc_rows = [("a", rng.choice([0, 1, 50, 900]), draw) for draw in draws]
    total = sum(size for _, size, _ in doc_rows)
    targets = [
        ("a", total, float(target))
        for target in [0, 1, *range(7, 2 * total, total // 9), total, 2 * total]
    ]
    thresholds_df = find_sampling_thresholds(
        make_df(spark, "source string, size bigint, draw bigint", doc_rows),
        make_df(spark, "source string, source_size bigint, target double", targets),
    )

    prefix_sums = [
        0,
        *accumulate(
            sum(size for _, size, draw in doc_rows if draw == value)
            for value in sorted(set(draws))
        ),
    ]
    plans = collect_rows(thresholds_df, "target", "epochs", "threshold")
    for target, epochs, threshold in plans:
        sampled_size = epochs * total + sum(
            size for _, size, draw in doc_rows if draw < threshold
        )
        assert abs(sampled_size - target) == min(
            abs(prefix_sum - target % total) for prefix_sum in prefix_sums
        )
    assert len(plans) == len(targets) and plans == sorted(
        plans, key=lambda plan: plan[1:]
    )


def test_source_mix_meets_targets_and_is_deterministic(spark, sample_dir):
    first_df, second_df = (source_mix(spark, sample_dir) for _ in range(2))
    assert collect_rows(first_df) == collect_rows(second_df)
    assert first_df.filter("taken not in (0, size, 2 * size)").isEmpty()

    by_source = first_df.join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    ).groupBy("source", "target")
    stats = collect_rows(
        by_source.agg(F.sum("size"), F.sum("taken"), F.max("size")).drop("source")
    )
    assert sum(target for target, *_ in stats) == pytest.approx(
        1.5 * sum(size for _, size, *_ in stats)
    )
    assert all(
        target <= 2 * size and abs(sampled_size - target) <= (max_size + 1) / 2
        for target, size, sampled_size, max_size in stats
    )
