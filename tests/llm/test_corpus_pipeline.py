"""End-to-end tests for the corpus pipeline, using the sample documents with injected bad records."""

from __future__ import annotations

import shutil
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airtally.llm.documents import read_table, stored
from tests.builders import make_arrow_table, collect_rows
from tests.llm.corpora import load_texts

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
JUNK = 9001
ORIGINAL = 9002
COPY = 9003
LEAK = 9004
FOOTED = range(9100, 9112)
FOOTER = "The end of the page."


def make_data_dir(path, sample_dir, rows):
    for table in ("labels", "benchmark"):
        shutil.copyfile(f"{sample_dir}/{table}.parquet", path / f"{table}.parquet")
    pq.write_table(make_arrow_table(SCHEMA, rows), path / "documents.parquet")
    return str(path)


@pytest.fixture
def planted_dir(spark, sample_dir, tmp_path):
    """Build a copy of the sample data with injected documents, generated from randomly sampled benchmark words."""
    rng = Random(1)
    benchmark_items = load_texts(sample_dir, "benchmark")
    words = " ".join(benchmark_items.values()).split()

    def generate_text():
        return " ".join(rng.choices(words, k=200))

    original_text = generate_text()
    injected_rows = [
        (JUNK, generate_text().upper().replace(" ", "!! ")),
        (ORIGINAL, original_text),
        (ORIGINAL, original_text),
    ]
    injected_rows += [
        (COPY, original_text + " "),
        (LEAK, f"{generate_text()} {benchmark_items[0]}"),
        (None, generate_text()),
        (9200, None),
        (9201, ""),
    ]
    injected_rows += [(doc_id, f"{generate_text()}\n{FOOTER}") for doc_id in FOOTED]
    return make_data_dir(
        tmp_path,
        sample_dir,
        pq.read_table(f"{sample_dir}/documents.parquet").to_pylist() + injected_rows,
    )


def test_each_stage_removes_expected_records_and_preserves_extra_columns(
    spark, planted_dir
):
    extra_columns = {
        name: F.lit(name)
        for name in ("score", "kept", "n_lines", "fingerprint", "n_hit", "id")
    }
    docs_df = read_table(spark, planted_dir, "documents").withColumns(extra_columns)
    schema, ids_after_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, planted_dir))
        assert docs_df.dtypes == schema
        ids_after_stage.append(
            [
                doc_id
                for (doc_id,) in collect_rows(
                    docs_df.filter("doc_id between 9000 and 9099"), "doc_id"
                )
            ]
        )

    assert ids_after_stage == [[ORIGINAL, ORIGINAL, COPY, LEAK]] * 2 + [
        [ORIGINAL, LEAK],
        [ORIGINAL],
    ]
    assert collect_rows(docs_df.select(*extra_columns).distinct()) == [
        tuple(extra_columns)
    ]
    footer_rows = collect_rows(
        docs_df.filter(F.col("doc_id").isin(*FOOTED)), "text", "n_chars"
    )
    assert len(footer_rows) == len(FOOTED) and all(
        FOOTER not in text and len(text) == n_chars for text, n_chars in footer_rows
    )

    mixed_df = corpus_pipeline.run(spark, planted_dir)
    assert set(collect_rows(mixed_df, "doc_id", "text")) <= set(
        collect_rows(docs_df, "doc_id", "text")
    )
    word_counts = [
        sum(len((text or "").split()) for (text,) in collect_rows(df, "text"))
        for df in (docs_df, mixed_df)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.05)
    assert mixed_df.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2


def test_empty_corpus_produces_empty_output(spark, sample_dir, tmp_path):
    assert corpus_pipeline.run(spark, make_data_dir(tmp_path, sample_dir, [])).isEmpty()
