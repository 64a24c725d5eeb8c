"""Test winnowing against a reference that hashes each k-gram from scratch and scans every window."""

from __future__ import annotations

import re
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from airtally.llm.winnowing import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)
from tests.builders import make_df, collect_values
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose


def brute_force_winnowing(text, k, window_size, token_pattern):
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), 42)
        for token in re.findall(token_pattern, (text or "").lower(), re.ASCII)
    ]
    token_hashes += [0] * (k - len(token_hashes)) if token_hashes else []

    def hash_kgram(kgram):
        value = 0
        for token_hash in kgram:
            value = (value << 1 | value >> 63) % 2**64 ^ token_hash
        return value - (value >> 63 << 64)

    hashes = [
        hash_kgram(token_hashes[start : start + k])
        for start in range(len(token_hashes) - k + 1)
    ]
    windows = (
        range(len(hashes))[start : start + window_size]
        for start in range(max(len(hashes) - window_size + 1, 1))
    )
    selected_positions = {
        min(reversed(positions), key=hashes.__getitem__)
        for positions in windows
        if positions
    }
    return [
        {"position": position, "hash": hashes[position]}
        for position in sorted(selected_positions)
    ]


@pytest.mark.parametrize(
    "settings", [(5, 8, WORD_PATTERN), (1, 1, WORD_PATTERN), (3, 5, CHARACTER_PATTERN)]
)
def test_matches_brute_force_across_text_lengths_and_hash_ties(spark, settings):
    rng = Random(1)
    texts = [
        *(prose(rng, n_words) for n_words in range(70)),
        "same " * 40,
        "Tick tock " * 20,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_doc_id(
        fingerprint_documents(documents(spark, texts), *settings), "fingerprint"
    )
    assert actual == [brute_force_winnowing(text, *settings) for text in texts]


def test_shared_twelve_word_passage_always_contains_a_matching_hash(spark):
    rng = Random(2)
    passages = [prose(rng, 12) for _ in range(150)]
    texts = [
        f"{prose(rng, prefix_length)} {passage} {prose(rng, 20)}"
        for passage in passages
        for prefix_length in (20, 33)
    ]
    fingerprints = collect_by_doc_id(
        fingerprint_documents(documents(spark, texts)), "fingerprint"
    )
    for first, second in zip(fingerprints[::2], fingerprints[1::2]):
        passage_entries = {
            (entry["position"] + 13, entry["hash"])
            for entry in first
            if 20 <= entry["position"] <= 27
        }
        assert passage_entries & {
            (entry["position"], entry["hash"]) for entry in second
        }


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c = (prose(Random(seed), 2000) for seed in range(3))
    pairs = [(a, ""), (a, b), (f"{a} {b}", f"{a} {c}"), (a, a.upper()), (None, "")]
    similarity = jaccard_similarity(winnow(F.col("one")), winnow(F.col("other"))).alias(
        "alike"
    )
    actual = collect_values(
        make_df(spark, "one string, other string", pairs).select(similarity), "alike"
    )
    assert actual == [0, 0, pytest.approx(1 / 3, abs=0.03), 1, 1]
