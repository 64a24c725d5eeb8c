"""Test SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
import xxhash

from airtally.llm import simhash
from airtally.llm.documents import stored
from airtally.llm.queries import near_duplicate_groups
from airtally.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_pairs,
)
from tests.builders import make_df, collect_rows, collect_values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_texts,
)


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_simhash_groups(texts):
    """Return each document's ID, its fingerprint and the minimum ID in its connected component."""
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and groups[
            a
        ] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (doc_id, fingerprints[doc_id], min(groups[doc_id])) for doc_id in fingerprints
    ]


@pytest.mark.parametrize("max_distance", range(simhash.MAX_DISTANCE + 1))
def test_finds_each_near_duplicate_pair_exactly_once(spark, max_distance):
    rng = Random(max_distance)
    fingerprints = [0, 2**64 - 1, 0x5555555555555555, rng.getrandbits(64)]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ 1 << rng.choice([0, 1, 2, 3, 62, 63, rng.randrange(64)])
        )
    fingerprints = sorted(set(map(signed, fingerprints)))
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert (
        collect_rows(
            find_near_duplicate_pairs(
                make_df(spark, "fingerprint bigint", zip(fingerprints)), max_distance
            )
        )
        == expected
    )


def test_pair_search_does_not_broadcast_small_fingerprint_table(spark, capsys):
    find_near_duplicate_pairs(
        stored(spark.range(1000).toDF("fingerprint")), 2
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_groups_near_duplicates_transitively(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_LINKS_PER_TASK", 20)
    rng = Random(1)
    words = prose(rng, 900).split()
    texts = ["a b", "A\tB ", "a b c", *EDGE_CASE_TEXTS]
    for _ in range(60):
        words[rng.randrange(900)] = prose(rng, 1)
        texts.insert(rng.randrange(len(texts)), " ".join(words))
    expected = [
        (doc_id, signed(fingerprint), component_id)
        for doc_id, fingerprint, component_id in brute_force_simhash_groups(
            dict(enumerate(texts))
        )
    ]
    assert any(
        ((fingerprint ^ expected[component_id][1]) % 2**64).bit_count() > 2
        for _, fingerprint, component_id in expected
    )

    docs = documents(spark, texts)
    assert (
        collect_rows(
            group_near_duplicates(docs), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    assert collect_values(drop_near_duplicates(docs), "doc_id") == sorted(
        {component_id for *_, component_id in expected}
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(4, "a"), (4, "a"), (None, "a"), (4, "b"), (None, "c"), (None, "c")],
    )
    assert collect_rows(drop_near_duplicates(docs)) == [(None, "c"), (4, "a"), (4, "b")]
    assert set(collect_rows(group_near_duplicates(docs), "text", "component_id")) == {
        ("a", 4),
        ("b", 4),
        ("c", None),
    }


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_simhash_groups(
            load_texts(sample_dir)
        )
    ]
    assert collect_rows(near_duplicate_groups(spark, sample_dir)) == expected
