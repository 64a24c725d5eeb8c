"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and longest common prefix (LCP) arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from airtally.llm.arrays import lengths_to_offsets, run_start_mask

_EMPTY_SLOT = -1

# With fewer ready suffixes than this, a scalar loop over the next slots is faster than a vectorized step.
_MIN_VECTORIZED_SIZE = 48


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order, for a string of small non-negative integers."""
    if not len(symbols):
        return np.zeros(0, np.intp)
    text = np.zeros(
        len(symbols) + 1, np.uint16 if symbols.max() < 2**16 - 1 else np.int32
    )
    text[:-1] = symbols
    text[:-1] += 1
    return _sort_suffixes(text)[1:].astype(np.intp)


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the permuted LCP array: each suffix's LCP with its predecessor in ``suffix_array``, in text order.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous position. Only the
    remaining (irreducible) positions are compared, eight bytes at a time (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    prev_suffix = np.full(size, size)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    prev_byte = np.concatenate(
        [[-1], data[:-1], [-2]], dtype=np.int16, casting="unsafe"
    )
    pending = np.flatnonzero(prev_byte[:size] != prev_byte[prev_suffix])

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(size + 1, "<u8", padded, strides=1)
    match_ends = np.zeros(size, np.int64)
    pos, prev_pos = pending, prev_suffix[pending]
    while len(pending):
        diff_bits = uint64_view[pos] ^ uint64_view[prev_pos]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(pos, prev_pos))
        match_ends[pending] = pos + step
        still_matching = np.flatnonzero(step == 8)
        pending = pending[still_matching]
        pos = pos[still_matching] + 8
        prev_pos = prev_pos[still_matching] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a string terminated by a unique zero sentinel."""
    is_s_type = _classify_suffix_types(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_index = np.full(len(text), _EMPTY_SLOT)
    lms_index[lms_positions] = np.arange(len(lms_positions))

    induced_sort = _make_induced_sorter(text, is_s_type)
    lms_order = lms_index.take(
        induced_sort(lms_positions[_radix_argsort(text[lms_positions])])
    )
    lms_order = lms_order.compress(lms_order != _EMPTY_SLOT)
    return induced_sort(
        lms_positions[
            _sort_reduced_string(
                _name_lms_substrings(text, lms_positions, lms_order), lms_order
            )
        ]
    )


def _sort_reduced_string(names: np.ndarray, name_order: np.ndarray) -> np.ndarray:
    """Recursively sort the suffixes of the reduced string of LMS substring names.

    A unique name resolves any comparison, so the recursion only needs duplicate names and the name following each.
    """
    is_duplicate = np.bincount(names)[names] > 1
    if not is_duplicate.any():
        return name_order
    recurse_mask = is_duplicate | np.roll(is_duplicate, 1)
    recurse_mask[-1] = True
    dense_ranks = np.cumsum(np.bincount(names[recurse_mask]) > 0) - 1
    reduced = dense_ranks.astype(np.uint16 if dense_ranks[-1] < 2**16 else np.int32)[
        names[recurse_mask]
    ]
    suffix_array = name_order.copy()
    suffix_array[recurse_mask[name_order]] = np.flatnonzero(recurse_mask)[
        _sort_suffixes(reduced)
    ]
    return suffix_array


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). Suffixes in a run of one symbol share a type."""
    run_starts = np.flatnonzero(run_start_mask(text))
    symbols = text[run_starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True),
        np.diff(run_starts, append=len(text)),
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS (leftmost S-type) substring by its dense rank, so equal substrings share a name."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    differs_from_prev = run_start_mask(lengths) | run_start_mask(text[starts])
    tied = np.flatnonzero(~differs_from_prev)
    n_compared = 1
    while len(tied):
        offsets = np.minimum(
            np.arange(n_compared, 2 * n_compared)[:, None], lengths[tied] - 1
        )
        has_mismatch = (
            text[starts[tied] + offsets] != text[starts[tied - 1] + offsets]
        ).any(axis=0)
        differs_from_prev[tied] = has_mismatch
        n_compared *= 2
        tied = tied.compress(~has_mismatch & (lengths[tied] > n_compared))
    names = np.empty(len(starts), np.intp)
    names[lms_order] = np.cumsum(differs_from_prev) - 1
    return names


def _make_induced_sorter(
    text: np.ndarray, is_s_type: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that induces the order of all suffixes from the order of the LMS suffixes.

    A left-to-right pass places L-type suffixes at the bucket heads, then a right-to-left pass places S-type
    suffixes at the bucket tails. Suffix 0 induces nothing, so it is the placeholder for slots a pass must skip.
    """
    size = len(text)
    type_counts = np.bincount(
        text.astype(np.intp) * 2 + is_s_type, minlength=2 * (int(text.max()) + 1)
    )
    bucket_bounds = lengths_to_offsets(type_counts)[::2]
    is_s_slot = np.repeat(np.arange(len(type_counts)) % 2 == 1, type_counts)
    prev_l_bucket = np.roll(text * ~is_s_type, 1)
    prev_s_bucket = np.roll(text * is_s_type, 1)

    def induced_sort(lms_suffixes: np.ndarray) -> np.ndarray:
        suffix_array = is_s_slot.astype(np.int32) + _EMPTY_SLOT
        symbols = text[lms_suffixes].astype(np.intp)
        tail_offsets = bucket_bounds[1:] - np.cumsum(
            np.bincount(symbols, minlength=len(bucket_bounds) - 1)
        )
        suffix_array[np.arange(len(lms_suffixes)) + tail_offsets[symbols]] = (
            lms_suffixes
        )
        _induce_pass(suffix_array, bucket_bounds[:-1].copy(), prev_l_bucket)

        suffix_array[is_s_slot] = _EMPTY_SLOT
        suffix_array[0] = size - 1
        suffix_array = suffix_array[::-1].copy()
        _induce_pass(suffix_array, size - bucket_bounds[1:], prev_s_bucket)
        return suffix_array[::-1]

    return induced_sort


def _induce_pass(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, prev_bucket: np.ndarray
) -> None:
    """Scan ``suffix_array``, writing each ``suffix - 1`` to the next free slot of its bucket unless that bucket is 0.

    Suffixes up to the first empty slot are independent of each other, so they are processed as one batch.
    """
    suffix_view = memoryview(suffix_array)
    heads_view = memoryview(bucket_heads)
    prev_bucket_view = memoryview(prev_bucket)
    cursor = 0
    lookahead = 1024
    size = len(suffix_array)
    while cursor < size:
        ready = suffix_array[cursor : cursor + lookahead]
        first_empty = int(ready.argmin())
        ready = ready[:first_empty] if ready[first_empty] == _EMPTY_SLOT else ready
        lookahead = 2 * len(ready) + 1024
        if len(ready) < _MIN_VECTORIZED_SIZE:
            for suffix in suffix_view[cursor : cursor + 2 * _MIN_VECTORIZED_SIZE]:
                if bucket := prev_bucket_view[suffix]:
                    suffix_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
            cursor += 2 * _MIN_VECTORIZED_SIZE
            continue
        cursor += len(ready)
        buckets = prev_bucket.take(ready)
        inducing_idx = (buckets != 0).nonzero()[0]
        inducing_idx = inducing_idx.take(_radix_argsort(buckets.take(inducing_idx)))
        buckets = buckets.take(inducing_idx)
        boundaries = np.ones(len(inducing_idx) + 1, bool)
        np.not_equal(buckets[1:], buckets[:-1], out=boundaries[1:-1])
        boundaries = boundaries.nonzero()[0]
        run_starts = boundaries[:-1]
        counts = boundaries[1:] - boundaries[:-1]
        target_buckets = buckets.take(run_starts).astype(np.intp)
        heads = bucket_heads.take(target_buckets)
        suffix_array[
            (heads - run_starts).repeat(counts) + np.arange(len(inducing_idx))
        ] = (ready.take(inducing_idx) - 1)
        bucket_heads[target_buckets] = heads + counts


def _radix_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return a stable argsort in linear time, relying on numpy's radix sort for 16-bit digits."""
    if symbols.itemsize == 2:
        return symbols.argsort(kind="stable")
    low_digit_order = symbols.astype(np.uint16).argsort(kind="stable")
    return low_digit_order.take(
        (symbols.take(low_digit_order) >> 16).astype(np.uint16).argsort(kind="stable")
    )
