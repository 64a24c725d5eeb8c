"""Test cross-document line deduplication against a brute-force counting reference."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from airtally.llm import queries, repeated_lines
from airtally.llm.repeated_lines import (
    remove_repeated_lines,
    find_candidate_lines,
    strip_repeated_lines,
)
from tests.builders import make_df, collect_rows, collect_values
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
)


@pytest.fixture(params=["broadcast", "joined"])
def either_filter(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(repeated_lines, "BROADCAST_WORDS", 0)


def key_of(line):
    return line.encode().strip().lower().decode()


def brute_force_line_dedup(texts, min_documents, min_chars, keep_first):
    doc_lines = [(text or "").split("\n") for text in texts]
    doc_counts = Counter(key for lines in doc_lines for key in set(map(key_of, lines)))
    repeated_keys = {
        key
        for key, count in doc_counts.items()
        if count >= min_documents and len(key) >= min_chars
    }
    seen = set() if keep_first else set(repeated_keys)
    for doc_id, lines in enumerate(doc_lines):
        dropped = []
        for line_number, key in enumerate(map(key_of, lines)):
            dropped += [line_number] * (key in repeated_keys and key in seen)
            seen.add(key)
        yield doc_id, len(lines), dropped, "\n".join(
            line for n, line in enumerate(lines) if n not in dropped
        )


@pytest.mark.parametrize(
    ("rules", "bits_per_line"), [((10, 1, False), 16), ((2, 2, True), 0)]
)
def test_normalizes_ascii_case_and_surrounding_whitespace(
    spark, either_filter, rules, bits_per_line
):
    rng = Random(1)
    shared_lines = [
        "Home",
        " home\r",
        "\vHOME\t",
        "\xa0home",
        "É",
        "é",
        "",
        " ",
        *(prose(rng, 2) for _ in range(25)),
    ]
    texts = [
        "\n".join(
            rng.choice([*shared_lines, prose(rng, 5)]) for _ in range(rng.randrange(9))
        )
        for _ in range(90)
    ]
    texts += EDGE_CASE_TEXTS
    result_df = remove_repeated_lines(documents(spark, texts), *rules, bits_per_line)
    assert collect_rows(
        result_df, "doc_id", "n_lines", "dropped_lines", "kept"
    ) == list(brute_force_line_dedup(texts, *rules))


@pytest.mark.parametrize(
    ("n_words", "most_others"),
    [(1 << 23, 300), (1500, 600), (100, 300)],
    ids=["broadcast", "folded 5 times", "joined"],
)
def test_filters_have_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, n_words, most_others
):
    monkeypatch.setattr(repeated_lines, "BROADCAST_WORDS", n_words)
    texts = [
        "\n".join([f"shared {n // 2}", *(f"line {n} {m}" for m in range(100))])
        for n in range(300)
    ]
    candidate_counts = Counter(
        key.split()[0]
        for key in collect_values(find_candidate_lines(documents(spark, texts)), "key")
    )
    assert (
        candidate_counts[b"shared"] == 300 and candidate_counts[b"line"] < most_others
    )


def test_keeps_first_occurrence_of_line_shared_by_all_documents(spark, either_filter):
    texts = [f"menu\nstory {n}\nMenu" for n in range(2000)]
    deduped_texts = collect_by_doc_id(
        strip_repeated_lines(documents(spark, texts), keep_first=True), "text"
    )
    assert deduped_texts == ["menu\nstory 0", *(f"story {n}" for n in range(1, 2000))]


def test_within_document_repeats_and_duplicate_rows_count_once(spark):
    rows = [(1, "a\na\nb"), (1, "a\na\nb"), (2, "c\nb"), (3, None)]
    deduped_df = strip_repeated_lines(
        make_df(spark, DOCUMENTS_SCHEMA, rows), min_documents=2
    )
    assert collect_rows(deduped_df) == [(1, "a\na"), (1, "a\na"), (2, "c"), (3, None)]


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_line_report(spark, sample_dir),
        sample_dir,
        queries.REPEATED_LINE_REPORT_SQL,
    )
