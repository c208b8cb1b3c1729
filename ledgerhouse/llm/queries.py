"""Predefined corpus queries over a directory of tables, using production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.decontamination import contamination_report
from ledgerhouse.llm.documents import in_fold
from ledgerhouse.llm.known_licenses import known_licenses
from ledgerhouse.llm.language_id import train_language_identifier, with_language
from ledgerhouse.llm.language_model import score_texts, train_language_model
from ledgerhouse.llm.licenses import scan_licenses
from ledgerhouse.llm.mixing import cyclic_weights, mix_sources
from ledgerhouse.llm.quality import train_quality_model, with_quality
from ledgerhouse.llm.secret_scan import PATTERN_KINDS, with_secrets
from ledgerhouse.llm.simhash import near_duplicate_groups
from ledgerhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_url_rules
from ledgerhouse.sources.tables import read_table, read_tables

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
QUALITY_THRESHOLD = 0.3


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under an RNN trained on 80% of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(1, 5)
    scores = score_texts(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked by a rule matching its URL or an alias."""
    verdicts = apply_url_rules(
        read_table(spark, sf_dir, "pages"), create_url_rules(spark, URL_RULES)
    )
    return verdicts.drop("url")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    return with_secrets(
        read_table(spark, sf_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word contribution to a mix of 150% of the corpus (max two epochs)."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).uptake()


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on two thirds of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = with_language(docs, train_language_identifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs, labels = read_tables(spark, sf_dir, "documents", "labels")
    held_out = in_fold(0, 5)
    return with_quality(
        docs, train_quality_model(docs.filter(~held_out), labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "ridge_score",
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the known licenses that match all or part of each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"), known_licenses(spark))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which item overlaps most."""
    return contamination_report(*read_tables(spark, sf_dir, "documents", "benchmark"))
