"""Remove boilerplate lines that appear in many documents, such as menus and license notices.

Most lines are unique, so two Bloom filters are used to avoid shuffling their text. Each line sets its bits in the
seen-once filter, and any bits that were already set there are also set in the seen-twice filter. A line whose bits
are not all in the seen-twice filter is unique. The rest are candidates, which are counted exactly by their text.

All bits of a line fall in one 64-bit word, so a filter is a table of words that can be merged in any order. Words
and keys carry occurrence counts, which the joins use to detect and salt hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.balance import join_totals_salted
from airtally.functions.numbers import total
from airtally.llm import arrays
from airtally.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    bind_once,
    select_keyed_texts,
    stored,
    unique_column_name,
    text_or_empty,
)
from airtally.scratch import Scratch

# Broadcast the seen-twice filter if it has at most this many words (64 MB). A larger filter is sparse, so it is
# folded to this size as long as a third of the bits stay unset (up to a billion lines). Beyond that, use a join.
BROADCAST_WORDS = 1 << 23

_BITS_SET = 4
_PORTION_BYTES = 16 << 20
_BLANKS = " \t\n\v\f\r"

_FILTER_SCHEMA = "word bigint, once bigint, twice bigint, n_lines bigint"
_SUSPECT_SCHEMA = f"{DOC_KEY_SCHEMA}, line int, key binary"
_SUSPECT_COLUMNS = [*DOC_KEY, "line", "key"]


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    bits_per_line: int = 16,
) -> DataFrame:
    """Drop lines whose key has at least ``min_chars`` code points and appears in at least ``min_documents`` documents.

    Texts are split on line feeds, so a null or empty text is one empty line. A line's key is the line with ASCII
    whitespace trimmed and A-Z lowercased. ``keep_first`` retains the first occurrence of each key in the earliest
    document. Duplicate rows count as one document. ``bits_per_line`` sizes the Bloom filters and does not affect
    the result.

    Adds ``n_lines``, ``dropped_lines`` (zero-based indices) and ``kept`` (the remaining lines, joined by line feeds).
    Null ids, duplicate rows, other columns and empty tables follow the rules in ``airtally.llm``.
    """
    docs = join_on_doc_key(
        docs,
        _verify_candidates(
            find_candidate_lines(docs, min_chars, bits_per_line),
            min_documents,
            keep_first,
        ),
    )
    kept_text = _drop_lines(text_or_empty(), F.col("dropped_lines"))
    dropped_lines = F.coalesce("dropped_lines", F.array())
    return docs.withColumns(
        {"n_lines": _line_count(), "dropped_lines": dropped_lines, "kept": kept_text}
    )


def strip_repeated_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Replace ``text`` with the lines ``remove_repeated_lines`` keeps, preserving all rows, columns and null texts."""
    temp_col = unique_column_name()
    dropped_lines_df = _verify_candidates(
        find_candidate_lines(docs), min_documents, keep_first
    ).withColumnRenamed("dropped_lines", temp_col)
    return (
        join_on_doc_key(docs, dropped_lines_df)
        .withColumn("text", _drop_lines(F.col("text"), F.col(temp_col)))
        .drop(temp_col)
    )


def find_candidate_lines(
    docs: DataFrame, min_chars: int = 1, bits_per_line: int = 16
) -> DataFrame:
    """Return the document key, ``line`` index and ``key`` of every repeated line, plus a few false positives."""
    texts = select_keyed_texts(docs)
    n_words = (docs.agg(F.sum(_line_count())).first()[0] or 0) * bits_per_line // 64 + 1
    split_fn = partial(_split_lines, min_chars=min_chars, n_words=n_words)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, lines in split_fn(batches):
            lines = lines.select(["word", "bits"]).sort_by("word")
            zeros = np.zeros(len(lines), np.int64)
            yield _merge_filter_words(lines["word"], lines["bits"], zeros, zeros + 1)

    partial_filters_df = (
        texts.mapInArrow(build_partial_filters, _FILTER_SCHEMA)
        .repartition("word")
        .sortWithinPartitions("word")
    )
    twice = stored(
        partial_filters_df.mapInArrow(_merge_filters, _FILTER_SCHEMA)
        .filter("twice != 0")
        .drop("once")
    )
    if n_words <= BROADCAST_WORDS:
        return _probe_by_broadcast(texts, split_fn, twice, n_words)
    if twice.agg(total(F.bit_count("twice"))).first()[0] < 64 * BROADCAST_WORDS:
        folded_filter_df = twice.groupBy(
            (F.col("word") % BROADCAST_WORDS).alias("word")
        ).agg(F.bit_or("twice").alias("twice"))
        return _probe_by_broadcast(texts, split_fn, folded_filter_df, BROADCAST_WORDS)
    return _probe_by_join(texts, split_fn, twice)


def _verify_candidates(
    candidates_df: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Count documents per candidate key and return ``dropped_lines`` for each affected document."""
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    line_indices = F.sort_array(F.collect_set("line")).alias("lines")
    n_retained = (F.lit(keep_first) & (F.struct(*DOC_KEY) == F.col("first"))).cast(
        "int"
    )
    dropped_lines = F.sort_array(
        F.flatten(F.collect_list(F.slice("lines", n_retained + 1, F.size("lines"))))
    )
    with Scratch(candidates_df.sparkSession) as scratch:
        occurrences_df = stored(
            candidates_df.groupBy(*DOC_KEY, "key").agg(line_indices), scratch
        )
        key_counts_df = occurrences_df.groupBy("key").agg(
            F.count("*").alias("n_documents"), F.min(F.struct(*DOC_KEY)).alias("first")
        )
        frequent_keys_df = stored(
            key_counts_df.filter(F.col("n_documents") >= min_documents), scratch
        )
        matched_df = join_totals_salted(
            occurrences_df, frequent_keys_df, "key", "n_documents", DOC_KEY
        )
        return stored(
            matched_df.groupBy(*DOC_KEY).agg(dropped_lines.alias("dropped_lines"))
        )


def _drop_lines(text: Column, dropped_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_lines
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    return F.when(dropped_lines.isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )


def _probe_by_broadcast(
    texts: DataFrame, split_fn: partial, twice: DataFrame, n_words: int
) -> DataFrame:
    dense_filter = np.zeros(n_words, np.int64)
    for batch in twice.select("word", "twice").toArrow().to_batches():
        dense_filter[batch["word"].to_numpy()] = batch["twice"].to_numpy()
    filter_bc = texts.sparkSession.sparkContext.broadcast(dense_filter)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lines in split_fn(batches):
            word = lines["word"].to_numpy() % n_words
            bits = lines["bits"].to_numpy()
            yield lines.select(_SUSPECT_COLUMNS).filter(
                filter_bc.value[word] & bits == bits
            )

    return texts.mapInArrow(probe, _SUSPECT_SCHEMA)


def _probe_by_join(texts: DataFrame, split_fn: partial, twice: DataFrame) -> DataFrame:
    """Join line hashes to the Bloom filter, then join the candidate line indices back to their documents."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            lines.select([*DOC_KEY, "line", "word", "bits"])
            for _, lines in split_fn(batches)
        )

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs, lines in split_fn(batches):
            line_indices = docs["suspects"]
            candidate_ids = (
                arrays.parent_indices(line_indices.value_lengths().to_numpy()) << 32
                | line_indices.flatten().to_numpy()
            )
            line_ids = lines["row"].to_numpy() << 32 | lines["line"].to_numpy()
            yield lines.select(_SUSPECT_COLUMNS).filter(
                np.isin(line_ids, candidate_ids)
            )

    line_hashes_df = texts.mapInArrow(
        hash_lines, f"{DOC_KEY_SCHEMA}, line int, word bigint, bits bigint"
    )
    matched_df = join_totals_salted(
        line_hashes_df, twice, "word", "n_lines", [*DOC_KEY, "line"]
    ).filter("twice & bits = bits")
    candidate_indices_df = matched_df.groupBy(*DOC_KEY).agg(
        F.collect_set("line").alias("suspects")
    )
    return texts.join(candidate_indices_df, list(DOC_KEY)).mapInArrow(
        select_candidates, _SUSPECT_SCHEMA
    )


def _line_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit("\n")).cast("bigint") + 1


def _split_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int, n_words: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield ``(docs, lines)`` for each batch slice, with the Bloom filter word index and bit mask of each line.

    Lines whose key is shorter than ``min_chars`` are skipped.
    """
    for batch in batches:
        for batch_slice in arrays.slice_by_bytes(batch["text"], _PORTION_BYTES):
            docs = batch[batch_slice]
            lines = pc.split_pattern(pc.ascii_lower(docs["text"]), "\n")
            line_counts = lines.value_lengths().to_numpy()
            keys = pc.ascii_trim(lines.flatten(), _BLANKS)
            eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
            keys, row_idx = (
                keys.take(eligible_idx).cast(pa.binary()),
                arrays.parent_indices(line_counts)[eligible_idx],
            )

            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, keys.to_numpy(zero_copy_only=False)),
                np.uint64,
            )
            bits = np.zeros(len(hashes), np.uint64)
            for _ in range(_BITS_SET):
                bits |= np.uint64(1) << (hashes & np.uint64(63))
                hashes >>= np.uint64(6)
            columns = {
                "row": row_idx,
                "line": (
                    eligible_idx - arrays.lengths_to_offsets(line_counts)[row_idx]
                ).astype(np.int32),
                "key": keys,
                "word": hashes.view(np.int64) % n_words,
                "bits": bits.view(np.int64),
            }
            yield docs, pa.record_batch(
                {name: docs[name].take(row_idx) for name in DOC_KEY} | columns
            )


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a stream of partial Bloom filter rows. The input must be sorted by ``word``."""
    carryover = []
    for batch in batches:
        merged = _merge_filter_words(
            *pa.Table.from_batches([*carryover, batch]).columns
        )
        carryover = [merged[-1:]]
        yield merged[:-1]
    yield from carryover


def _merge_filter_words(*columns: np.typing.ArrayLike) -> pa.RecordBatch:
    """Merge adjacent rows with the same ``word`` pairwise until one row per word remains.

    Bits set in ``once`` in both rows of a pair are also set in ``twice``.
    """
    word, once, twice, n_lines = (np.asarray(column).copy() for column in columns)
    while not (is_run_start := arrays.run_start_mask(word)).all():
        positions = np.arange(len(word))
        is_right = (
            positions - np.maximum.accumulate(positions * is_run_start)
        ) % 2 == 1
        left_idx = np.flatnonzero(is_right) - 1
        twice[left_idx] |= twice[is_right] | (once[left_idx] & once[is_right])
        once[left_idx] |= once[is_right]
        n_lines[left_idx] += n_lines[is_right]
        word, once, twice, n_lines = (
            column[~is_right] for column in (word, once, twice, n_lines)
        )
    return pa.record_batch(
        {"word": word, "once": once, "twice": twice, "n_lines": n_lines}
    )
