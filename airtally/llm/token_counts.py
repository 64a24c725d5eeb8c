"""Count BPE tokens per document without running the full tokenizer on each document.

A BPE tokenizer first splits text into pre-tokens (roughly words) and never merges across their boundaries. Each
distinct pre-token is therefore tokenized once for the whole corpus, and a document's token count is the sum of its
pre-token frequencies multiplied by their piece counts. The most frequent short pre-tokens use a broadcast join;
the rest use a shuffle join with salting for hot keys.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.balance import join_totals_salted
from airtally.llm import arrays
from airtally.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    select_keyed_texts,
    stored,
)
from airtally.llm.pre_tokens import TokenCounter, Splitter, load_tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Limits on the number and byte length of broadcast pre-tokens, which cap the broadcast at 23 MB.
MAX_COMMON_PRE_TOKENS = 1 << 19
_MAX_COMMON_PRE_TOKEN_BYTES = 32

_PORTION_BYTES = 2 << 20
_SLICES_PER_AGGREGATION = 8


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    n_common: int = MAX_COMMON_PRE_TOKENS,
    split_pattern: str | None = None,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, without added special tokens.

    ``tokenizer_file`` is a local path on the driver and defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    Supported formats are a ``tokenizers`` ``.json`` file, a ``sentencepiece`` ``.model`` file, and a ``.tiktoken``
    ranks file, which requires its pre-tokenization regex as ``split_pattern``. A special token's string within a
    text counts as one token with ``.json`` tokenizers and as plain text with the others. Null and empty texts have
    zero tokens. ``n_common`` limits the number of broadcast pre-tokens and does not affect the result.
    See ``airtally.llm`` for the handling of null ids, duplicate rows, extra columns and empty tables.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    splitter_factory, counter_factory = load_tokenizer(
        docs.sparkSession, path, split_pattern
    )
    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))

    vocabulary = stored(
        _with_piece_counts(_build_vocabulary(texts, splitter_factory), counter_factory)
    )
    is_short = F.length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES
    is_common = is_short & (
        F.col("frequency")
        > _find_frequency_cutoff(vocabulary.filter(is_short), n_common)
    )
    common_vocabulary = vocabulary.filter(is_common).select("pre_token", "pieces")
    common_counts = stored(
        _count_common_tokens(texts, splitter_factory, common_vocabulary).dropDuplicates(
            list(DOC_KEY)
        )
    )

    rare_vocabulary = vocabulary.filter(~is_common).withColumnRenamed(
        "frequency", "in_corpus"
    )
    rare_counts = join_totals_salted(
        common_counts.select(*DOC_KEY, F.inline("rare")),
        rare_vocabulary,
        "pre_token",
        "in_corpus",
        DOC_KEY,
    )
    partial_counts = common_counts.select(*DOC_KEY, "n_tokens").union(
        rare_counts.select(*DOC_KEY, F.col("frequency") * F.col("pieces"))
    )
    return join_on_doc_key(
        docs, partial_counts.groupBy(*DOC_KEY).agg(F.sum("n_tokens").alias("n_tokens"))
    )


def _build_vocabulary(
    texts: DataFrame, splitter_factory: Callable[[], Splitter]
) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``frequency``."""

    def merge_counts(chunk_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(chunk_counts)
            .group_by("pre_token", use_threads=False)
            .aggregate([("frequency", "sum")])
        )
        return totals.rename_columns({"frequency_sum": "frequency"}).to_batches()

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, chunk_counts = splitter_factory(), []
        for batch in batches:
            for chunk in arrays.slice_by_bytes(batch["text"], _PORTION_BYTES):
                pre_tokens, _, _ = split(batch["text"][chunk])
                frequencies = np.bincount(pre_tokens.indices.to_numpy())
                chunk_counts.append(
                    pa.table(
                        {"pre_token": pre_tokens.dictionary, "frequency": frequencies}
                    )
                )
                if len(chunk_counts) == _SLICES_PER_AGGREGATION:
                    yield from merge_counts(chunk_counts)
                    chunk_counts = []
        if chunk_counts:
            yield from merge_counts(chunk_counts)

    partial_counts = texts.select("text").mapInArrow(
        count_pre_tokens, "pre_token binary, frequency bigint"
    )
    return partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )


def _with_piece_counts(
    vocabulary: DataFrame, counter_factory: Callable[[], TokenCounter]
) -> DataFrame:
    @F.arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = counter_factory()
        for batch in batches:
            yield pa.array(
                [count(pre_token) for pre_token in batch.cast(pa.string()).to_pylist()],
                pa.int32(),
            )

    return vocabulary.withColumn("pieces", count_pieces("pre_token"))


def _find_frequency_cutoff(vocabulary: DataFrame, n: int) -> int:
    """Return the lowest frequency exceeded by at most ``n`` pre-tokens."""
    for frequency, count in (
        vocabulary.groupBy("frequency").count().orderBy(F.desc("frequency")).take(n + 1)
    ):
        if (n := n - count) < 0:
            return frequency
    return 0


def _count_common_tokens(
    texts: DataFrame,
    splitter_factory: Callable[[], Splitter],
    common_vocabulary: DataFrame,
) -> DataFrame:
    """For each row, return ``n_tokens`` for its common and special tokens, and its ``rare`` pre-token frequencies."""
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(
        common_vocabulary.toArrow().combine_chunks()
    )

    def join_common_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split = splitter_factory()
        lookup = broadcast_vocabulary.value
        for batch in batches:
            for chunk in arrays.slice_by_bytes(batch["text"], _PORTION_BYTES):
                docs = batch[chunk]
                pre_tokens, row_idx, n_special_tokens = split(docs["text"])
                packed_keys, frequency = np.unique(
                    row_idx << 32 | pre_tokens.indices.to_numpy(), return_counts=True
                )
                row_idx = packed_keys >> 32
                dict_idx = packed_keys & 0xFFFFFFFF

                piece_counts = np.zeros(len(pre_tokens.dictionary) + 1, np.int64)
                piece_counts[
                    pc.index_in(lookup["pre_token"], pre_tokens.dictionary).fill_null(
                        -1
                    )
                ] = lookup["pieces"]
                piece_counts = piece_counts[dict_idx]
                n_tokens = n_special_tokens + np.bincount(
                    row_idx, frequency * piece_counts, len(docs)
                ).astype(np.int64)
                rare_idx = np.flatnonzero(piece_counts == 0)
                rare_entries = arrays.to_struct_array(
                    pre_token=pre_tokens.dictionary.take(dict_idx[rare_idx]),
                    frequency=frequency[rare_idx],
                )
                count_columns = {
                    "n_tokens": n_tokens,
                    "rare": arrays.to_list_array(
                        rare_entries, row_idx[rare_idx], len(docs)
                    ),
                }
                yield pa.record_batch(
                    {name: docs[name] for name in DOC_KEY} | count_columns
                )

    schema = f"{DOC_KEY_SCHEMA}, n_tokens bigint, rare array<struct<pre_token binary, frequency bigint>>"
    return texts.mapInArrow(join_common_vocabulary, schema)
