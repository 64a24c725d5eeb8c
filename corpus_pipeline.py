"""Build a training data mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

The data directory holds the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the previous
stage's output and is materialized to the shared directory before the next begins. All stages but the last preserve
their input columns. Null text is treated as empty; see ``airtally.llm`` for how other edge cases are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm import settings
from airtally.llm.decontamination import drop_contaminated
from airtally.llm.documents import read_table, stored
from airtally.llm.mixing import mix_sources, explode_copies
from airtally.llm.quality import drop_low_quality, train_quality_model
from airtally.llm.repeated_lines import strip_repeated_lines
from airtally.llm.simhash import drop_near_duplicates
from airtally.scratch import Scratch
from airtally.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    train_labels_df = read_table(spark, sf_dir, "labels").filter(
        ~settings.QUALITY_HOLDOUT.contains()
    )
    return drop_low_quality(
        docs,
        train_quality_model(read_table(spark, sf_dir, "documents"), train_labels_df),
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents from ``text`` and update ``n_chars``. No document is dropped."""
    docs = strip_repeated_lines(docs, settings.MIN_DOCUMENTS_PER_LINE)
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. All documents without words form one cluster."""
    return drop_near_duplicates(docs, settings.SHINGLE_WORDS, settings.BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with benchmark n-gram overlap, since the text around a match tends to leak the answer."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), settings.BENCHMARK_NGRAM_SIZE
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document copy, with its ``size``, its source's ``target`` and the ``epoch``."""
    return explode_copies(
        mix_sources(
            docs, settings.MIX_WEIGHTS, settings.MIX_BUDGET_SHARE, settings.MIX_EPOCHS
        )
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the last stage's output files are retained."""
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = stored(
                stage(spark, docs, sf_dir),
                scratch if stage_number < len(STAGES) else None,
            )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
