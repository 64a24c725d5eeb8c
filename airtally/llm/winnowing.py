"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), as column expressions.

Every k-gram of tokens is hashed, and the minimum of every ``window`` consecutive hashes is selected with its
position. Texts that share a run of ``k + window - 1`` tokens are guaranteed to share a selected hash in that run,
while a shared run shorter than ``k`` produces no match. About ``2 / (window + 1)`` of the hashes are selected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.documents import bind_once

# Tokenisation patterns for the ``unit`` parameter.
WORD_PATTERN = r"\S+"
CHARACTER_PATTERN = r"\S"

# Appending to an array copies it, so the rolling hash restarts after this many positions.
_ROLLING_BLOCK_SIZE = 16

_POSITION_MASK = 2**31 - 1


def fingerprint_documents(
    docs: DataFrame, k: int = 5, window: int = 8, unit: str = WORD_PATTERN
) -> DataFrame:
    """Add ``fingerprint``, the result of ``winnow`` on each document's full text. Requires no shuffle.

    A null or empty text has an empty fingerprint.
    Null ids, duplicate rows, extra columns and empty tables follow the rules in ``airtally.llm``.
    """
    return docs.withColumn("fingerprint", winnow(F.col("text"), k, window, unit))


def winnow(
    text: Column, k: int = 5, window: int = 8, unit: str = WORD_PATTERN
) -> Column:
    """Fingerprint the lower-cased text as ordered structs of a k-gram's ``hash`` and its first token's ``position``.

    Ties within a window go to the rightmost hash. A text with too few tokens for one k-gram or one window
    yields a single entry; a null text or one without tokens yields an empty array.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1")

    def build_fingerprint(token_hashes: Column) -> Column:
        padded = F.concat(
            token_hashes,
            F.array_repeat(F.lit(0).cast("bigint"), k - F.size(token_hashes)),
        )
        hashes = bind_once(
            padded, lambda token_hashes: _rolling_hashes(token_hashes, k)
        )
        return F.when(
            F.size(token_hashes) > 0,
            bind_once(hashes, lambda hashes: _window_minima(hashes, window)),
        ).otherwise(F.array())

    tokens = F.regexp_extract_all(F.lower(text), F.lit(unit), 0)
    return bind_once(
        F.transform(tokens, lambda token: F.xxhash64(token)), build_fingerprint
    )


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    first = first.getField("hash")
    second = second.getField("hash")
    intersection_size = F.size(F.array_intersect(first, second))
    union_size = F.size(F.array_union(first, second))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def _rolling_hashes(token_hashes: Column, k: int) -> Column:
    """Return the cyclic-polynomial rolling hash (buzhash) of each k-gram of token hashes."""
    last_start = F.size(token_hashes) - k

    def hash_kgram(start: Column) -> Column:
        return reduce(
            _xor,
            (
                _rotate_left(token_hashes[start + offset], k - 1 - offset)
                for offset in range(k)
            ),
        )

    def append_next_hash(hashes: Column, prev_start: Column) -> Column:
        next_hash = _xor(
            _rotate_left(F.element_at(hashes, -1), 1),
            _xor(
                _rotate_left(token_hashes[prev_start], k), token_hashes[prev_start + k]
            ),
        )
        return F.concat(hashes, F.array(next_hash))

    def hash_block(start: Column) -> Column:
        prev_starts = F.when(
            start < last_start,
            F.sequence(
                start, F.least(start + (_ROLLING_BLOCK_SIZE - 1), last_start) - 1
            ),
        ).otherwise(F.array())
        return F.aggregate(
            prev_starts,
            F.array(hash_kgram(start)).cast("array<bigint>"),
            append_next_hash,
        )

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), last_start, F.lit(_ROLLING_BLOCK_SIZE)), hash_block
        )
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Select each window's minimum hash by its top 33 bits. The sort key's low bits hold the inverted position."""

    def widen_window(keys: Column, step: int) -> Column:
        return bind_once(
            keys,
            lambda keys: F.zip_with(
                keys, F.slice(keys, step + 1, F.size(keys)), _least
            ),
        )

    def decode_key(key: Column) -> Column:
        position = F.bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(position.alias("position"), hashes[position].alias("hash"))

    keys = F.transform(
        hashes, lambda value, position: _xor(value.bitwiseOR(_POSITION_MASK), position)
    )
    width = 1
    while width < window:
        step = min(width, window - width)
        keys, width = widen_window(keys, step), width + step
    full_window_minima = F.slice(
        keys, 1, F.greatest(F.size(hashes) - (window - 1), F.lit(1))
    )
    return F.transform(F.array_distinct(full_window_minima), decode_key)


def _rotate_left(value: Column, bits: int) -> Column:
    bits %= 64
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def _xor(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(second)


def _least(first: Column, second: Column) -> Column:
    return F.least(first, second)
