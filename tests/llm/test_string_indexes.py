"""Test suffix arrays, LCP arrays and the FM-index against naive sorting and linear scans."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import arrays
from airtally.llm.fm_index import UNKNOWN_SYMBOL, FMIndex, WaveletTree
from airtally.llm.suffix_arrays import build_plcp_array, build_suffix_array

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
string_strategy = st.builds(
    lambda pattern, repeats: pattern * repeats,
    st.lists(st.integers(0, 3), max_size=60),
    st.integers(1, 12),
)


def fibonacci_word(size):
    previous, current = [0], [0, 1]
    while len(current) < size:
        previous, current = current, current + previous
    return np.array(current)


@deterministic_settings
@given(string_strategy | st.lists(st.integers(0, 255), max_size=400))
def test_suffix_and_plcp_arrays_match_brute_force(symbols):
    text = bytes(symbols)
    data = np.array(symbols, np.uint8)
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(data).tolist() == suffix_array
    if text:
        expected_lcp = [
            len(commonprefix([text[a:], text[b:]]))
            for a, b in zip(suffix_array, [len(text), *suffix_array])
        ]
        assert (
            build_plcp_array(data, build_suffix_array(data))[suffix_array].tolist()
            == expected_lcp
        )


@pytest.mark.parametrize(
    "symbols",
    [
        np.zeros(30_000, np.uint8),
        np.arange(70_000)[::-1],
        fibonacci_word(40_000),
        np.random.default_rng(1).integers(0, 2, 100_000),
        np.tile(np.random.default_rng(2).integers(0, 256, 250_000), 2),
    ],
    ids=["one symbol", "falling", "fibonacci", "binary", "over 65,536 names"],
)
def test_suffix_array_is_sorted_for_long_strings(symbols):
    suffix_array = build_suffix_array(symbols)
    rank = np.full(len(symbols) + 1, -1)
    rank[suffix_array] = np.arange(len(symbols))
    assert rank[:-1].min() == 0
    assert (
        np.diff(
            symbols[suffix_array].astype(np.int64) * (len(symbols) + 1)
            + rank[suffix_array + 1]
        )
        > 0
    ).all()


@deterministic_settings
@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_tree_access_and_rank(symbols):
    tree = WaveletTree(np.array(symbols))
    positions = np.arange(len(symbols))
    ranks = [
        symbols[:position].count(symbol) for position, symbol in enumerate(symbols)
    ]
    assert [actual.tolist() for actual in tree.symbol_and_rank(positions)] == [
        symbols,
        ranks,
    ]
    assert tree.rank(np.array(symbols), positions).tolist() == ranks


@deterministic_settings
@given(
    string_strategy,
    st.lists(
        st.lists(st.integers(UNKNOWN_SYMBOL, 5), min_size=1, max_size=4),
        min_size=1,
        max_size=20,
    ),
)
def test_fm_index_locates_all_phrase_occurrences(symbols, phrases):
    index = FMIndex(np.array(symbols, np.int32))
    lengths = np.array([len(phrase) for phrase in phrases])
    matches = index.locate(
        *index.find(np.concatenate(phrases), np.cumsum(lengths), lengths)
    )
    starts = range(len(symbols))
    expected = [
        (n, start)
        for n, phrase in enumerate(phrases)
        for start in starts
        if symbols[start:][: len(phrase)] == phrase
    ]
    assert sorted(zip(*matches)) == expected


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 9))))
def test_spans_to_mask_handles_unsorted_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [
        any(start <= position < start + length for start, length in spans)
        for position in range(30)
    ]
    assert arrays.spans_to_mask(starts, starts + lengths, 30).tolist() == expected
