"""Exact substring deduplication across a corpus, using one suffix array per shard.

A window is a substring of ``min_bytes`` bytes. Data is partitioned by content, so identical windows land in the
same shard regardless of where they occur:

1. Compute each window's anchor (minimizer): the minimum hash of its n-grams. Adjacent windows usually share an
   anchor and form a segment. Segments with a unique anchor contain no duplicates; the rest are candidates.
2. Deduplicate identical candidate segments and partition them by anchor.
3. Use each shard's suffix array and LCP array to group identical windows and find their first occurrence.
4. Mark all other candidate windows as duplicates.

Hashes are only used for partitioning. Window equality is always determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.balance import broadcast_if_small
from airtally.llm import arrays
from airtally.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    select_keyed_texts,
    stored,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from airtally.llm.suffix_arrays import build_plcp_array, build_suffix_array
from airtally.scratch import Scratch

# Suffix sorting needs about 60 bytes of memory per byte of shard data.
SHARD_BYTES = 1 << 19

# An anchor is treated as a hot key if its distinct segments exceed this fraction of a shard.
_CROWDED_SHARE = 1 / 4

# Approximate number of repeated anchors a task caches before resetting its cache.
_REMEMBERED_ANCHORS = 1 << 16

_PORTION_BYTES = 1 << 18
_MIXER = np.uint64(0x9E3779B97F4A7C15)

# A run of consecutive windows in a document is packed into one integer: start offset * ``_RUN_BASE`` + window count.
_RUN_BASE = 1 << 32
_RUN_SCHEMA = f"{DOC_KEY_SCHEMA}, run bigint"
_SEGMENT_SCHEMA = f"{DOC_KEY_SCHEMA}, start bigint, anchor bigint, bytes binary"
_RESULT_SCHEMA = "kept binary, removed_spans array<struct<start bigint, end bigint>>"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    An earlier occurrence starts in a preceding document or at a lower offset in the same one. Occurrences may
    overlap, never cross document boundaries, and are matched against the original input. Adds ``removed_spans``,
    the maximal removed byte ranges (end-exclusive), and ``kept``, the remaining bytes. ``kept`` is binary because
    a span boundary may split a multi-byte character.
    Nothing is removed from null, empty or short texts, and duplicate rows are not matched against each other.
    See ``airtally.llm`` for the handling of null ids, duplicate rows, extra columns and empty tables.
    """
    docs, result_col = _with_dedup_result(
        docs, min_bytes, shard_bytes, whole_characters=False
    )
    return with_struct_fields(docs, F.col(result_col)).drop(result_col)


def strip_repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Replace ``text`` with the bytes kept by ``remove_repeated_passages``, preserving all rows, columns and nulls.

    Characters only partially covered by a duplicate span are kept, so the result is valid text.
    """
    docs, result_col = _with_dedup_result(
        docs, min_bytes, SHARD_BYTES, whole_characters=True
    )
    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), F.col(result_col).kept.cast("string"))
    ).drop(result_col)


def _with_dedup_result(
    docs: DataFrame, width: int, shard_bytes: int, whole_characters: bool
) -> tuple[DataFrame, str]:
    """Add a struct column of kept bytes and removed spans, and return the DataFrame and that column's name."""
    if width < 1:
        raise ValueError("min_bytes must be at least 1")
    result_col = unique_column_name()
    window_runs = _find_window_runs(select_keyed_texts(docs), width, shard_bytes)
    docs = join_on_doc_key(
        docs,
        window_runs.select(*DOC_KEY, F.struct("suspects", "firsts").alias(result_col)),
    )
    deduplicate_chunk = partial(
        _remove_repeats, width=width, whole_characters=whole_characters
    )

    @F.arrow_udf(_RESULT_SCHEMA)
    def deduplicate_texts(
        texts: pa.Array, candidate_runs: pa.Array, first_runs: pa.Array
    ) -> pa.Array:
        chunks = arrays.slice_by_bytes(texts, _PORTION_BYTES)
        return pa.concat_arrays(
            [
                deduplicate_chunk(
                    texts[chunk], candidate_runs[chunk], first_runs[chunk]
                )
                for chunk in chunks
            ]
        )

    return (
        docs.withColumn(
            result_col,
            deduplicate_texts(
                text_or_empty(), F.col(result_col).suspects, F.col(result_col).firsts
            ),
        ),
        result_col,
    )


def _find_window_runs(texts: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Return each document's candidate window runs (``suspects``) and the first occurrences among them (``firsts``).

    Documents without candidates are omitted.
    """
    with Scratch(texts.sparkSession) as scratch:
        candidates = stored(
            _collect_runs_per_document(_find_candidate_runs(texts, width), "suspects"),
            scratch,
        )
        segments = texts.join(candidates, list(DOC_KEY)).mapInArrow(
            partial(_extract_segments, width=width), _SEGMENT_SCHEMA
        )
        first_runs = _find_first_occurrences(
            stored(_keep_earliest_segments(segments, "anchor", "bytes"), scratch),
            width,
            shard_bytes,
        )
        return stored(
            candidates.join(
                _collect_runs_per_document(first_runs, "firsts"), list(DOC_KEY), "left"
            )
        )


def _find_candidate_runs(texts: DataFrame, width: int) -> DataFrame:
    # A run's shuffle key depends on neighbouring rows, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions(*DOC_KEY)
    runs = sorted_texts.mapInArrow(
        partial(_iter_anchor_runs, width=width),
        f"{_RUN_SCHEMA}, anchor bigint, repeated boolean",
    )
    anchor_count = F.count("*").over(Window.partitionBy("anchor"))
    return runs.withColumn("repeated", F.col("repeated") | (anchor_count > 1)).filter(
        "repeated"
    )


def _collect_runs_per_document(runs: DataFrame, name: str) -> DataFrame:
    return runs.groupBy(*DOC_KEY).agg(F.collect_set("run").alias(name))


def _keep_earliest_segments(segments: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the earliest occurrence. Uses partial aggregation before the shuffle."""
    return (
        segments.groupBy(*key_cols)
        .agg(F.min(F.struct(*DOC_KEY, "start")).alias("at"))
        .select("at.*", *key_cols)
    )


def _find_first_occurrences(
    segments: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Return the runs of windows that have no earlier occurrence.

    Boilerplate surrounded by varying text can give one anchor an unbounded number of distinct segments. To avoid
    skew, segments with a hot anchor are exploded into individual windows and partitioned by their own bytes.
    """
    anchor_sizes = segments.groupBy("anchor").agg(
        F.sum(F.length("bytes")).alias("size")
    )
    hot_anchors = broadcast_if_small(
        anchor_sizes.filter(F.col("size") > shard_bytes * _CROWDED_SHARE).select(
            "anchor"
        )
    )

    sharded = (
        segments.join(hot_anchors, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    first_runs = sharded.mapInArrow(
        partial(_search_shards, width=width, shard_bytes=shard_bytes), _RUN_SCHEMA
    )

    shift = F.explode(F.sequence(F.lit(0), F.length("bytes") - width))
    windows = segments.join(hot_anchors, "anchor", "left_semi").withColumn(
        "shift", shift
    )
    windows = windows.withColumns(
        {
            "start": F.col("start") + F.col("shift"),
            "bytes": F.substring("bytes", F.col("shift") + 1, width),
        }
    )
    distinct_windows = _keep_earliest_segments(
        windows.withColumn("anchor", F.xxhash64("bytes")), "anchor", "bytes"
    )
    return first_runs.unionByName(
        distinct_windows.select(*DOC_KEY, (F.col("start") * _RUN_BASE + 1).alias("run"))
    )


def _compute_anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window at each offset, and a mask of windows that start with their anchor n-gram.

    The n-gram size is between a quarter and a half of the window width.
    """
    ngram_size = 1 << max(width.bit_length() - 2, 0)
    hashed_length = min(ngram_size, 8)
    hashes = np.ndarray(
        len(data) - hashed_length + 1, f"<u{hashed_length}", data, strides=1
    ).astype(np.uint64)
    hashes = (hashes + _MIXER) * _MIXER
    while hashed_length < ngram_size:
        left = hashes[:-hashed_length]
        hashes = (
            (left ^ (left >> np.uint64(29))) * _MIXER + hashes[hashed_length:]
        ) * _MIXER
        hashed_length *= 2
    # Positive doubles sort in the same order as their bit patterns, and numpy's minimum is much faster on them.
    min_hashes = hashes = (hashes >> np.uint64(2)).view(np.float64)
    n_covered = 1
    ngrams_per_window = width - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    return min_hashes.view(np.int64), min_hashes == hashes[: len(min_hashes)]


def _iter_anchor_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share one anchor occurrence, flagging those already known to be ``repeated``.

    Only one run per anchor and chunk uses the anchor as its shuffle key, and none does once the task has cached
    that anchor as repeated. The rest get a negative salt key derived from their row, which spreads hot passages
    across all tasks.
    """
    anchor_cache = empty_cache = np.array([-1])
    for docs in batches:
        data, offsets = arrays.flatten_bytes(docs["text"])
        salt_keys = (
            docs["id"].to_numpy() + docs["version"].to_numpy() + np.arange(len(docs))
        ) | np.iinfo(np.int64).min
        start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
        for chunk_start in range(0, len(data) - width + 1, _PORTION_BYTES):
            anchors, starts_with_anchor = _compute_anchors(
                data[chunk_start : chunk_start + _PORTION_BYTES + width - 1], width
            )
            chunk_end = chunk_start + len(anchors)
            is_run_start = arrays.run_start_mask(anchors) | np.roll(
                starts_with_anchor, 1
            )
            is_run_start[
                offsets[(chunk_start <= offsets) & (offsets < chunk_end)] - chunk_start
            ] = True
            starts = np.flatnonzero(is_run_start) + chunk_start
            doc_idx = np.searchsorted(offsets, starts, side="right") - 1
            n_windows = (
                np.minimum(np.append(starts[1:], chunk_end), start_limits[doc_idx])
                - starts
            )
            starts, doc_idx, n_windows = (
                column[n_windows > 0] for column in (starts, doc_idx, n_windows)
            )

            unique_anchors, first_idx, inverse_idx, counts = np.unique_all(
                anchors[starts - chunk_start]
            )
            cache_idx = np.searchsorted(anchor_cache, unique_anchors)
            is_cached = anchor_cache.take(cache_idx, mode="clip") == unique_anchors
            anchors = salt_keys[doc_idx]
            anchors[first_idx[~is_cached]] = unique_anchors[~is_cached]
            runs = (starts - offsets[doc_idx]) * _RUN_BASE + n_windows
            yield _build_keyed_batch(
                docs,
                doc_idx,
                run=runs,
                anchor=anchors,
                repeated=(is_cached | (counts > 1))[inverse_idx],
            )

            to_cache = ~is_cached & (counts > 1)
            anchor_cache = (
                np.insert(anchor_cache, cache_idx[to_cache], unique_anchors[to_cache])
                if len(anchor_cache) < _REMEMBERED_ANCHORS
                else empty_cache
            )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        data, offsets = arrays.flatten_bytes(docs["text"])
        runs = _flatten_runs(docs["suspects"], offsets)
        chunk_ids = runs[1] // _PORTION_BYTES
        for chunk_id in np.unique(chunk_ids):
            doc_idx, starts, n_windows = (
                column[chunk_ids == chunk_id] for column in runs
            )
            # All windows in a run share an anchor, so only the first window of each run needs rehashing.
            chunk_start = chunk_id * _PORTION_BYTES
            lengths = n_windows + width - 1
            rehash_idx = chunk_start + np.flatnonzero(
                arrays.spans_to_mask(
                    starts - chunk_start,
                    starts - chunk_start + width,
                    _PORTION_BYTES + width,
                )
            )
            anchors = _compute_anchors(data[rehash_idx], width)[0][
                np.searchsorted(rehash_idx, starts)
            ]
            segment_bytes = arrays.to_binary_array(
                data[arrays.concat_ranges(starts, lengths)],
                arrays.lengths_to_offsets(lengths),
            )
            yield _build_keyed_batch(
                docs,
                doc_idx,
                start=starts - offsets[doc_idx],
                anchor=anchors,
                bytes=segment_bytes.cast(pa.binary()),
            )


def _search_shards(
    batches: Iterator[pa.RecordBatch], width: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split anchor-sorted segments into shards at anchor boundaries, and yield each shard's first occurrences."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while True:
            _, offsets = arrays.flatten_bytes(buffer["bytes"])
            split_points = np.flatnonzero(
                arrays.run_start_mask(buffer["anchor"].to_numpy())
                & (offsets[:-1] >= shard_bytes)
            )
            if not len(split_points):
                break
            yield _find_first_windows(buffer[: split_points[0]], width)
            buffer = buffer[split_points[0] :]
    if buffer:
        yield _find_first_windows(buffer, width)


def _find_first_windows(shard: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the first occurrence of each distinct window in a shard, as runs.

    Segments are sorted in corpus order, so the first occurrence is the one with the lowest offset.
    """
    shard = shard.sort_by([(column, "ascending") for column in (*DOC_KEY, "start")])
    data, offsets = arrays.flatten_bytes(shard["bytes"])
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum((build_plcp_array(data, suffix_array) < width)[suffix_array])
    full_window_idx = np.flatnonzero(
        arrays.spans_to_mask(offsets[:-1], offsets[1:] - width + 1, len(data))[
            suffix_array
        ]
    )
    first_offsets = np.sort(
        np.minimum.reduceat(
            suffix_array[full_window_idx],
            np.flatnonzero(arrays.run_start_mask(group_ids[full_window_idx])),
        )
    )

    segment_idx = np.searchsorted(offsets, first_offsets, side="right") - 1
    run_starts = np.flatnonzero(
        arrays.run_start_mask(
            first_offsets - np.arange(len(first_offsets)) + segment_idx
        )
    )
    segment_idx = segment_idx[run_starts]
    starts = (
        shard["start"].to_numpy()[segment_idx]
        + first_offsets[run_starts]
        - offsets[segment_idx]
    )
    return _build_keyed_batch(
        shard,
        segment_idx,
        run=starts * _RUN_BASE + np.diff(run_starts, append=len(first_offsets)),
    )


def _remove_repeats(
    texts: pa.Array,
    suspects: pa.Array,
    firsts: pa.Array,
    width: int,
    whole_characters: bool,
) -> pa.Array:
    data, offsets = arrays.flatten_bytes(texts)
    # Pad each text by one position so that spans from adjacent texts are never merged.
    padded_offsets = offsets + np.arange(len(offsets))

    def build_window_start_mask(runs: pa.Array) -> np.ndarray:
        _, starts, n_windows = _flatten_runs(runs, padded_offsets)
        return arrays.spans_to_mask(starts, starts + n_windows, padded_offsets[-1])

    starts, ends = arrays.find_true_runs(
        build_window_start_mask(suspects) & ~build_window_start_mask(firsts)
    )
    starts, ends = arrays.find_true_runs(
        arrays.spans_to_mask(starts, ends + width - 1, padded_offsets[-1])
    )
    doc_idx = np.searchsorted(padded_offsets, starts, side="right") - 1
    starts, ends = starts - doc_idx, ends - doc_idx
    if whole_characters:
        is_char_boundary = np.append(data & 0xC0 != 0x80, True)
        is_char_boundary[offsets] = True
        boundaries = np.flatnonzero(is_char_boundary)
        starts, ends = (
            boundaries[np.searchsorted(boundaries, starts)],
            boundaries[np.searchsorted(boundaries, ends, side="right") - 1],
        )
        doc_idx, starts, ends = (
            column[starts < ends] for column in (doc_idx, starts, ends)
        )

    removed_lengths = np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64)
    kept_bytes = arrays.to_binary_array(
        data[~arrays.spans_to_mask(starts, ends, len(data))],
        offsets - arrays.lengths_to_offsets(removed_lengths),
    )
    spans = arrays.to_struct_array(
        start=starts - offsets[doc_idx], end=ends - offsets[doc_idx]
    )
    return arrays.to_struct_array(
        kept=kept_bytes.cast(pa.binary()),
        removed_spans=arrays.to_list_array(spans, doc_idx, len(texts)),
    )


def _flatten_runs(
    runs: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack per-document lists of runs into arrays of document index, absolute byte offset and window count."""
    doc_idx = arrays.parent_indices(runs.value_lengths().fill_null(0).to_numpy())
    starts, n_windows = np.divmod(runs.flatten().to_numpy(), _RUN_BASE)
    return doc_idx, offsets[doc_idx] + starts, n_windows


def _build_keyed_batch(
    source: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: source[name].take(rows) for name in DOC_KEY} | columns
    )
