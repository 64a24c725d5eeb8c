"""Queries that run each operator on a full table with production settings and report counts and digests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm import mixing, settings
from airtally.llm.decontamination import find_contamination
from airtally.llm.documents import read_table, stored, text_or_empty
from airtally.llm.learning import Holdout, Model
from airtally.llm.quality import score_quality, train_quality_model
from airtally.llm.repeated_lines import remove_repeated_lines
from airtally.llm.repeated_passages import remove_repeated_passages
from airtally.llm.simhash import group_near_duplicates
from airtally.llm.token_counts import count_tokens
from airtally.llm.toxicity import score_toxicity, train_toxicity_model


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate bytes removed from each document and a digest of the remaining text."""
    docs = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), settings.MIN_PASSAGE_BYTES
    )
    return docs.select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        (_text_byte_length() - F.length("kept")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, settings.BENCHMARK_NGRAM_SIZE).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, row_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM places
), phrases AS (
    SELECT DISTINCT id::VARCHAR AS item_id, len(next) AS width, array_to_string(next, ' ') AS phrase
    FROM ahead WHERE is_item AND len(next) = least(n_words, 10)
), offered AS (
    SELECT row_id, place, array_to_string(next[1:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM phrases) ON width <= len(next) WHERE NOT is_item
), hits AS (
    SELECT row_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT row_id, item_id, unnest(range(place, place + width)) AS hit FROM offered JOIN phrases USING (phrase))
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.row_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id) WHERE NOT is_item
"""


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of boilerplate lines in each document and a digest of the remaining text."""
    docs = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), settings.MIN_DOCUMENTS_PER_LINE
    )
    return docs.select(
        "doc_id",
        "n_lines",
        _array_size("dropped_lines").alias("n_dropped"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_LINE_REPORT_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, md5(coalesce(text, '')) AS digest,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row_id, doc_id, digest, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts)
), common AS (
    SELECT key, true AS dropped FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT (doc_id, digest)) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key) GROUP BY row_id, doc_id
"""


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length in bytes and tokens, and whether it exceeds the model's context window."""
    docs = count_tokens(
        read_table(spark, data_dir, "documents").withColumn(
            "n_bytes", _text_byte_length()
        )
    )
    over_limit = F.col("n_tokens") > settings.MAX_CONTEXT_TOKENS
    return docs.select("doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    return _train_and_classify(
        spark, data_dir, train_quality_model, score_quality, settings.QUALITY_HOLDOUT
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    return _train_and_classify(
        spark, data_dir, train_toxicity_model, score_toxicity, settings.TOXICITY_HOLDOUT
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the id of the first document in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    docs = group_near_duplicates(docs, settings.SHINGLE_WORDS, settings.BIT_DISTANCE)
    return docs.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix.

    Texts are scanned once, and only their word counts and sampling hashes are retained.
    """
    derived_cols = mixing.word_count().alias(
        "size"
    ), mixing.document_sampling_hash().alias("draw")
    docs = stored(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", *derived_cols
        )
    )
    mixed_df = mixing.mix_sources(
        docs,
        settings.MIX_WEIGHTS,
        settings.MIX_BUDGET_SHARE,
        settings.MIX_EPOCHS,
        F.col("size"),
        F.col("draw"),
    )
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def _train_and_classify(
    spark: SparkSession,
    data_dir: str,
    train_fn: Callable[[DataFrame, DataFrame], Model],
    score_fn: Callable[[DataFrame, Model], DataFrame],
    holdout: Holdout,
) -> DataFrame:
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    scored_df = score_fn(docs, train_fn(docs, labels.filter(~holdout.contains())))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        holdout.contains().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _text_byte_length() -> Column:
    return F.octet_length(text_or_empty()).cast("bigint")


def _array_size(col_name: str) -> Column:
    return F.size(col_name).cast("bigint")
