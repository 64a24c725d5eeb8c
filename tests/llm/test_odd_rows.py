"""Test how all document operators handle nulls, duplicates, long texts, empty tables and extra columns."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtally.llm import quality, toxicity
from airtally.llm.decontamination import find_contamination
from airtally.llm.learning import TrainingSample
from airtally.llm.mixing import mix_sources
from airtally.llm.repeated_lines import remove_repeated_lines
from airtally.llm.repeated_passages import remove_repeated_passages
from airtally.llm.simhash import group_near_duplicates
from airtally.llm.token_counts import count_tokens
from airtally.llm.winnowing import fingerprint_documents
from tests.builders import make_df, collect_rows
from tests.llm.corpora import prose

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
EXAMPLES = TrainingSample(pa.array(["good words", "bad words"]), np.array([1, 0]), 0.0)

# Operators, keyed by one of the columns they add.
OPERATORS = {
    "removed_spans": remove_repeated_passages,
    "n_hit": lambda docs: find_contamination(
        docs, make_df(docs.sparkSession, "item_id int, text string", [(1, "ka")])
    ),
    "n_lines": remove_repeated_lines,
    "n_tokens": count_tokens,
    "fingerprint": fingerprint_documents,
    "score": lambda docs: quality.score_quality(
        docs, quality.fit(EXAMPLES, steps=2, seed=0)
    ),
    "SCORE": lambda docs: toxicity.score_toxicity(
        docs, toxicity.fit(EXAMPLES, steps=2, seed=0)
    ),
    "FINGERPRINT": group_near_duplicates,
    "size": lambda docs: mix_sources(docs, [1]),
}
EXTRA_COLUMNS = (
    "id",
    "Version",
    "key",
    "start",
    "first",
    "group",
    "draw",
    "word",
    "suspects",
    "a.b",
    "with space",
)


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_all_rows_and_columns(spark, added):
    rng = Random(1)
    duplicate_row = (3, prose(rng, 50), "a")
    rows = [
        (1, None, None),
        (2, "", None),
        duplicate_row,
        duplicate_row,
        (3, "other", "b"),
        (None, "no id", "a"),
    ]
    docs = make_df(
        spark, SOURCE_DOCS_SCHEMA, [*rows, (2**62, prose(rng, 200_000), "b")]
    )
    docs = docs.withColumns({name: F.lit(name) for name in (*EXTRA_COLUMNS, added)})
    result_df = OPERATORS[added](docs)

    assert [column.lower() for column in result_df.columns].count(added.lower()) == 1
    passthrough_columns = [f"`{column}`" for column in docs.columns[:-1]]
    actual = collect_rows(
        result_df.withColumn(added, F.col(added).cast("string")),
        *passthrough_columns,
        added,
    )
    assert [row[:-1] for row in actual] == collect_rows(docs, *passthrough_columns)
    output_by_doc = {row[:3]: row[-1] for row in actual}
    assert len(set(actual)) == len(output_by_doc) and not {None, added} & set(
        output_by_doc.values()
    )
    assert output_by_doc[rows[0]] == output_by_doc[rows[1]]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no text"])
@pytest.mark.parametrize("added", OPERATORS)
def test_handles_empty_table_and_all_null_text(spark, added, rows):
    docs = make_df(spark, SOURCE_DOCS_SCHEMA, rows)
    assert [
        row[:-1] for row in collect_rows(OPERATORS[added](docs), *docs.columns, added)
    ] == rows
