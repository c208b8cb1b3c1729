"""Pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All stages but the last keep the ``documents`` schema.

Every stage evaluates full texts of any length and accepts nulls in any column. Extra columns pass
through regardless of name, and empty input produces empty output. Duplicate rows are treated
identically, except during near-duplicate removal.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.llm.decontamination import drop_contaminated
from ledgerhouse.llm.language_id import (
    filter_by_language_score,
    train_language_identifier,
)
from ledgerhouse.llm.mixing import cyclic_weights, mix_sources
from ledgerhouse.llm.queries import SOURCE_WEIGHTS
from ledgerhouse.llm.secret_scan import redact_secrets
from ledgerhouse.llm.simhash import drop_near_duplicates
from ledgerhouse.session import build_session
from ledgerhouse.sources.tables import read_table
from ledgerhouse.workspace import materialize, working_folders


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language.

    The identifier is trained on ``lang``. Rows with a null ``lang`` are scored like any other.
    """
    return filter_by_language_score(docs, train_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item; null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from the text and update ``n_chars``, without dropping rows."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to match their weights, dropping documents with no words.

    Returns one row per document occurrence, with its ``epoch`` and ``position`` in the stream.
    Existing columns with those names are overwritten. A null source is treated as its own source.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and mix a corpus for training.")
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the stream, sorted by position"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with working_folders(spark):
        run(spark, args.data_dir).orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()
