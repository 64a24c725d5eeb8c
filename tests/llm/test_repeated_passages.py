"""Test passage deduplication against a brute-force reference that tracks every byte window seen."""

from __future__ import annotations

import hashlib
import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtally.llm import repeated_passages
from airtally.llm.queries import repeated_passage_report
from airtally.llm.repeated_passages import (
    remove_repeated_passages,
    strip_repeated_passages,
)
from tests.builders import make_df, collect_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_texts,
)


def brute_force_passage_dedup(texts, width):
    """Yield the retained bytes and the removed spans for each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                removed_mask[start : start + width] = b"x" * width
            seen.add(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removed_mask)
        ]
        yield bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        ), spans


def assert_matches_brute_force(spark, texts, width, **options):
    result_df = remove_repeated_passages(documents(spark, texts), width, **options)
    assert [
        row[1:] for row in collect_rows(result_df, "doc_id", "kept", "removed_spans")
    ] == list(brute_force_passage_dedup(texts, width))


@pytest.mark.parametrize("width", [1, 7, 100])
def test_handles_unaligned_passages_periodic_text_and_edge_cases(spark, width):
    rng = Random(width)
    source = prose(rng, 120)

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([60, 90, 99, 100, 101, 300])]

    texts = [
        "".join(prose(rng, rng.randrange(9)) + sample_substring() for _ in range(3))
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "a" * 5000,
            "b" * 101,
            "ab" * 400,
            source,
            source,
            *EDGE_CASE_TEXTS,
        ],
        width,
    )


def test_ignores_partial_matches_and_matches_spanning_documents(spark):
    passage = "".join(Random(1).choices("abcdefgh", k=100))
    texts = [
        passage[:50],
        passage[50:],
        passage[:99] + "!",
        passage,
        "?" + passage + "?",
    ]
    assert [
        len(kept_bytes) for kept_bytes, _ in brute_force_passage_dedup(texts, 100)
    ] == [50, 50, 100, 100, 2]
    assert_matches_brute_force(spark, texts, 100)


def test_handles_boilerplate_that_overflows_a_small_shard(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_PORTION_BYTES", 150)
    rng = Random(2)
    boilerplate = prose(rng, 14)
    endings = [prose(rng, 20) for _ in range(40)]
    assert_matches_brute_force(
        spark,
        [prose(rng, 20) + boilerplate + rng.choice(endings) for _ in range(200)],
        100,
        shard_bytes=2000,
    )


@pytest.mark.parametrize("remembered", [4, 1000])
def test_deduplicates_passage_shared_by_all_documents_across_chunks(
    spark, monkeypatch, remembered
):
    monkeypatch.setattr(repeated_passages, "_PORTION_BYTES", 2000)
    monkeypatch.setattr(repeated_passages, "_REMEMBERED_ANCHORS", remembered)
    rng = Random(4)
    boilerplate = prose(rng, 40)
    assert_matches_brute_force(
        spark,
        [prose(rng, 30) + boilerplate[: rng.randrange(90, 250)] for _ in range(300)],
        100,
    )


def test_hot_anchor_is_emitted_once_per_task(monkeypatch):
    monkeypatch.setattr(repeated_passages, "_PORTION_BYTES", 2000)
    duplicate_batch = pa.record_batch(
        {"id": range(500), "version": [7] * 500, "text": [prose(Random(5), 60)] * 500}
    )
    runs = pa.Table.from_batches(
        repeated_passages._iter_anchor_runs(iter([duplicate_batch]), 100)
    ).to_pydict()
    real_anchors = [anchor for anchor in runs["anchor"] if anchor >= 0]
    assert all(runs["repeated"]) and len(real_anchors) == len(set(real_anchors)) > 0
    assert len(set(runs["anchor"])) >= 500


def test_orders_by_id_and_treats_duplicate_rows_as_one_document(spark):
    text = prose(Random(3), 40)
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(None, text), (7, text), (-2, text), (-2, text)]
    )
    actual = collect_rows(remove_repeated_passages(docs), "doc_id", "kept")
    assert actual == [(None, b""), (-2, text.encode()), (-2, text.encode()), (7, b"")]


def test_strip_preserves_partially_matched_multibyte_characters(spark):
    # In UTF-8, é shares its last byte with © and its first byte with è.
    rows = [
        (1, "é a shared passage é"),
        (2, "© a shared passage è"),
        (3, None),
        (4, "é a shared passage é"),
        (5, ""),
    ]
    deduped_df = strip_repeated_passages(
        make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn("kept", F.lit(7)),
        min_bytes=10,
    )
    assert collect_rows(deduped_df) == [
        (*rows[0], 7),
        (2, "©è", 7),
        (3, None, 7),
        (4, "", 7),
        (5, "", 7),
    ]


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = load_texts(sample_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, spans) in zip(
            texts.items(), brute_force_passage_dedup(texts.values(), 100)
        )
    ]
    assert collect_rows(repeated_passage_report(spark, sample_dir)) == expected
