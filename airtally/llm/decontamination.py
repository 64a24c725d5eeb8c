"""Benchmark contamination detection in training documents, using one FM-index per document shard.

Each shard is indexed in the task that reads it and the benchmark is broadcast, so documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm import arrays
from airtally.llm.documents import (
    bind_once,
    stored,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from airtally.llm.fm_index import UNKNOWN_SYMBOL, FMIndex

# Indexing a shard uses about 25 bytes of memory per byte of text.
SHARD_BYTES = 4 << 20

# Target size of each broadcast block of benchmark text. Larger benchmarks need one pass over the corpus per block.
BLOCK_BYTES = 8 << 20

_SPANS = "array<struct<first_word bigint, n_words bigint, start bigint, end bigint>>"
_FINDINGS = f"struct<n_words bigint, hit_spans {_SPANS}, item_ids array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the words in each document that are covered by a benchmark n-gram of ``ngram_size`` words.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. Items shorter than ``ngram_size`` are matched whole, and items without words never match.
    All texts sharing an ``item_id`` are searched; items with a null id flag words but are not listed. Null and
    empty documents have no words.

    Adds ``n_words``, ``n_hit``, the matched ``item_ids`` as sorted strings, and ``hit_spans``: the maximal runs
    of flagged words, given as ``first_word`` and ``n_words`` and as byte offsets ``start`` and ``end`` (exclusive).
    Null ids, duplicate rows, extra columns and empty tables follow the rules in ``airtally.llm``.
    """
    docs, matches_name = _with_matches(docs, benchmark, ngram_size, block_bytes)
    docs = with_struct_fields(docs, F.col(matches_name)).drop(matches_name)
    n_hit = F.aggregate(
        "hit_spans", F.lit(0).cast("bigint"), lambda acc, span: acc + span.n_words
    )
    return docs.withColumn("n_hit", n_hit)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Return the documents that ``find_contamination`` does not flag, with their columns unchanged."""
    docs, matches_name = _with_matches(docs, benchmark, ngram_size, BLOCK_BYTES)
    return docs.filter(F.size(F.col(matches_name).hit_spans) == 0).drop(matches_name)


def strip_contaminated_spans() -> Column:
    """Return the text with its ``hit_spans`` removed. Applies to the output of ``find_contamination``."""
    text_bytes = text_or_empty().cast("binary")
    spans = F.col("hit_spans")
    starts = F.concat(F.array(F.lit(0)), spans.getField("end"))
    ends = F.concat(spans.getField("start"), F.array(F.length(text_bytes)))

    def extract_clean_segments(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(bind_once(text_bytes, extract_clean_segments), "")


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of match results, and return the DataFrame and the name of that column."""
    if ngram_size < 1:
        raise ValueError("window must be at least 1")
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    n_blocks = _count_blocks(items, block_bytes)

    matches_name = unique_column_name()
    matches = F.col(matches_name)
    docs = docs.withColumn(
        matches_name, F.struct(F.lit(0), F.array(), F.array()).cast(_FINDINGS)
    )
    for block_id in range(n_blocks):
        search_udf = _make_search_udf(
            items.filter(_block(n_blocks) == block_id), ngram_size
        )
        docs = (stored(docs) if block_id else docs).withColumn(
            matches_name, search_udf(text_or_empty(), matches)
        )
    return docs, matches_name


def _count_blocks(items: DataFrame, block_bytes: int) -> int:
    """Return a block count for which no block exceeds ``block_bytes`` by more than the largest item."""
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    max_block_bytes, max_item_bytes = items.agg(
        F.sum(item_bytes), F.max(item_bytes)
    ).first()
    n_blocks = 1
    while max_block_bytes and max_block_bytes > block_bytes + max_item_bytes:
        n_blocks = math.ceil(n_blocks * max_block_bytes / block_bytes)
        (max_block_bytes,) = (
            items.groupBy(_block(n_blocks))
            .agg(F.sum(item_bytes).alias("size"))
            .agg(F.max("size"))
            .first()
        )
    return n_blocks


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("item_id", "text"), n_blocks)


def _make_search_udf(
    items: DataFrame, ngram_size: int
) -> Callable[[Column, Column], Column]:
    """Build a UDF that searches a text for one benchmark block and merges the result with its previous matches."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())

    @F.arrow_udf(_FINDINGS)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        ngrams = _BenchmarkNgrams(broadcast_items.value, ngram_size)
        for texts, prev_matches in batches:
            shards = arrays.slice_by_bytes(texts, SHARD_BYTES)
            yield pa.concat_arrays(
                [
                    _search_shard(texts[shard], prev_matches[shard], ngrams)
                    for shard in shards
                ]
            )

    # Mark as nondeterministic so Spark does not evaluate the UDF twice, for a filter and again for the projection.
    return search.asNondeterministic()


class _BenchmarkNgrams:
    """Benchmark n-grams, each stored as its ``item`` index, its length and its end offset in the flattened words."""

    def __init__(self, items: pa.Table, ngram_size: int) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        self.words = arrays.TokenizedTexts(items["text"].combine_chunks())
        counts = self.words.counts
        lengths = np.minimum(counts, ngram_size)
        n_ngrams = np.where(counts > 0, counts - lengths + 1, 0)
        self.item = arrays.parent_indices(n_ngrams)
        self.lengths = lengths[self.item]
        self.ends = arrays.concat_ranges(
            arrays.lengths_to_offsets(counts)[:-1] + lengths, n_ngrams
        )


def _search_shard(
    texts: pa.Array, prev_matches: pa.Array, ngrams: _BenchmarkNgrams
) -> pa.Array:
    """Index the words of a shard, with a separator after each document, and search for all benchmark n-grams."""
    words = arrays.TokenizedTexts(texts)
    doc_starts = arrays.lengths_to_offsets(words.counts + 1)
    index = FMIndex(
        np.insert(words.ids, np.cumsum(words.counts), len(words.vocabulary))
    )

    shard_word_ids = (
        pc.index_in(ngrams.words.vocabulary, words.vocabulary)
        .fill_null(UNKNOWN_SYMBOL)
        .to_numpy()
    )
    low, high = index.find(
        shard_word_ids[ngrams.words.ids], ngrams.ends, ngrams.lengths
    )
    matched = np.flatnonzero(low < high)

    # Identical n-grams share a row range and length, so deduplicate them before locating.
    dedup_keys = (
        low[matched] * (ngrams.lengths.max(initial=0) + 1) + ngrams.lengths[matched]
    )
    _, unique_indices, ngram_ids = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    located_ids, starts = index.locate(
        low[matched[unique_indices]], high[matched[unique_indices]]
    )
    ends = starts + ngrams.lengths[matched[unique_indices]][located_ids]

    ngram_docs = pa.table(
        {
            "phrase": located_ids,
            "doc": np.searchsorted(doc_starts, starts, side="right") - 1,
        }
    )
    ngram_items = pa.table(
        {"phrase": ngram_ids, "item_id": ngrams.item_ids.take(ngrams.item[matched])}
    )
    hits = (
        _drop_duplicates(ngram_docs)
        .join(_drop_duplicates(ngram_items), "phrase", use_threads=False)
        .select(["doc", "item_id"])
    )
    return arrays.to_struct_array(
        n_words=words.counts,
        hit_spans=_merge_spans(
            words, doc_starts, starts, ends, prev_matches.field("hit_spans")
        ),
        item_ids=_merge_item_ids(hits, prev_matches.field("item_ids")),
    )


def _merge_spans(
    words: arrays.TokenizedTexts,
    doc_starts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    prev_spans: pa.Array,
) -> pa.Array:
    flat_spans = prev_spans.flatten()
    prev_starts = (
        doc_starts[arrays.parent_indices(prev_spans.value_lengths().to_numpy())]
        + flat_spans.field("first_word").to_numpy()
    )
    prev_ends = prev_starts + flat_spans.field("n_words").to_numpy()
    hit_mask = arrays.spans_to_mask(
        np.append(starts, prev_starts), np.append(ends, prev_ends), doc_starts[-1]
    )

    starts, ends = arrays.find_true_runs(hit_mask)
    doc_indices = np.searchsorted(doc_starts, starts, side="right") - 1
    spans = arrays.to_struct_array(
        first_word=starts - doc_starts[doc_indices],
        n_words=ends - starts,
        start=words.starts[starts - doc_indices] - words.text_offsets[doc_indices],
        end=words.ends[ends - 1 - doc_indices] - words.text_offsets[doc_indices],
    )
    return arrays.to_list_array(spans, doc_indices, len(prev_spans))


def _merge_item_ids(hits: pa.Table, prev_ids: pa.Array) -> pa.Array:
    prev_hits = pa.table(
        [
            arrays.parent_indices(prev_ids.value_lengths().to_numpy()),
            prev_ids.flatten(),
        ],
        schema=hits.schema,
    )
    hits = _drop_duplicates(pa.concat_tables([hits, prev_hits]).drop_null())
    hits = hits.sort_by([("doc", "ascending"), ("item_id", "ascending")])
    return arrays.to_list_array(
        hits["item_id"].combine_chunks(), hits["doc"].to_numpy(), len(prev_ids)
    )


def _drop_duplicates(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])
