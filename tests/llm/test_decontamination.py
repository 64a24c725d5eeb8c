"""Tests for benchmark decontamination, checked against a brute-force n-gram scan."""

from __future__ import annotations

import re
from random import Random

import pytest

from airtally.llm import decontamination, queries
from airtally.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    strip_contaminated_spans,
)
from tests.builders import make_df, collect_rows
from tests.comparing import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text, items, window):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text))
        for item_id, item_text in items
        if split_words(item_text)
    ):
        ngram_size = min(window, len(item_words))
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("window", "block_bytes", "shard_bytes"), [(10, 1 << 20, 1 << 20), (4, 300, 500)]
)
def test_matches_brute_force_for_overlapping_short_and_duplicate_items(
    spark, monkeypatch, window, block_bytes, shard_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = Random(window)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é", "É", "7", "ab"]) + rng.choice(" ,\n_")
            for _ in range(n_words)
        )

    items = [
        (rng.randrange(5, 15), generate_text(rng.choice([3, 4, 9, 10, 25])))
        for _ in range(16)
    ]
    items += [
        (None, generate_text(12)),
        (1, None),
        (2, ""),
        (3, "?!"),
        items[0],
        (4, items[0][1]),
    ]
    texts = [
        generate_text(rng.randrange(30))
        + (rng.choice(items)[1] or "")[rng.randrange(4) :]
        for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, items[16][1]]

    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, items),
        window,
        block_bytes,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, window))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_adjacent_matches_merge_into_one_span_that_can_be_stripped(spark):
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "one two three"), (2, "fünf")])
    docs_df = documents(
        spark, ["Über: One, two; THREE fünf. Six one two", "three", None]
    ).coalesce(1)
    result_df = find_contamination(docs_df, benchmark_df).withColumn(
        "rest", strip_contaminated_spans()
    )
    assert collect_rows(result_df, "doc_id", "hit_spans", "rest") == [
        (
            0,
            [{"first_word": 1, "n_words": 4, "start": 7, "end": 28}],
            "Über: . Six one two",
        ),
        (1, [], "three"),
        (2, [], ""),
    ]
    assert collect_rows(drop_contaminated(docs_df, benchmark_df)) == [
        (1, "three"),
        (2, None),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, ["one two"]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_rows(result_df, "n_words", "n_hit", "item_ids") == [(2, 0, [])]


def test_plan_evaluates_udf_once_without_shuffle(spark, sample_dir, capsys):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{sample_dir}/{table}.parquet")
        for table in ("documents", "benchmark")
    )
    drop_contaminated(docs_df, benchmark_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_contamination_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.contamination_report(spark, sample_dir),
        sample_dir,
        queries.CONTAMINATION_REPORT_SQL,
    )
