"""Test pipeline stages on synthetic cases and the built-in queries on the sample tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

import corpus_pipeline
from ledgerhouse.llm import queries
from ledgerhouse.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from tests.rows import create_df, values

QUERIES = [
    queries.language_model_scores,
    queries.secret_spans,
    queries.source_mix,
    queries.language_predictions,
    queries.simhash_groups,
    queries.quality_scores,
    queries.license_matches,
    queries.benchmark_contamination,
]


def test_each_stage_removes_only_expected_documents(spark, folder):
    benchmark_text = generate_text(999, 20)
    benchmark_df = create_df(spark, "item_id int, text string", [(1, benchmark_text)])
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    languages = enumerate([*SYLLABLES] * 8, 100)
    clean_rows = [
        (doc_id, generate_text(doc_id, 400, lang), lang, lang)
        for doc_id, lang in languages
    ]
    # The password is a dummy value.
    dirty_rows = [
        (200, "1 2 3", "de"),
        (201, clean_rows[0][1].replace(" ", "\n"), None),
        (202, f"{generate_text(202)} {benchmark_text}", "de"),
        (203, f'{generate_text(203)} password = "m4de!Up"', "de"),
    ]
    edge_case_rows = [
        row for row in EDGE_CASE_ROWS if len(split_into_words(row[1])) not in (1, 3)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, *dirty_rows, *edge_case_rows])
    )
    removed_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        removed_df = (
            docs_df.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .orderBy("doc_id")
        )
        removed_ids_by_stage.append([doc_id for (doc_id,) in values(removed_df)])
        docs_df = output_df
    assert removed_ids_by_stage == [[None, 1, 2, 3, 200], [6, 201], [202], []]
    assert (
        docs_df.where("doc_id = 203").first().text.endswith('password = "[REDACTED]"')
    )
    assert (
        0
        < corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).count()
        <= 2 * docs_df.count()
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "item_id int, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.isEmpty() and mixed_df.columns[-3:] == [
        "n_chars",
        "epoch",
        "position",
    ]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Return each query's output joined to the documents and labels on ``doc_id``."""
    docs_df, labels_df = (
        pd.read_parquet(f"{sample_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    labeled_df = docs_df.drop(columns="source").merge(labels_df, how="left")

    def run_query(query):
        result_df = query(spark, sample_dir).toArrow().to_pandas()
        assert sorted(result_df.doc_id) == sorted(docs_df.doc_id)
        return query, result_df.merge(labeled_df, on="doc_id")

    with ThreadPoolExecutor(4) as pool:
        return dict(pool.map(run_query, QUERIES))


def test_models_meet_thresholds_on_held_out_documents(results):
    def get_held_out_rows(query, fold, num_folds):
        result_df = results[query]
        assert list(result_df.held_out) == [
            zlib.crc32(b"%d" % n) % num_folds == fold for n in result_df.doc_id
        ]
        return result_df[result_df.held_out]

    scored_df = get_held_out_rows(queries.language_model_scores, 1, 5)
    assert (
        scored_df.score.sum()
        > scored_df.base_score.sum() + 0.1 * scored_df.n_tokens.sum()
    )
    languages_df = get_held_out_rows(queries.language_predictions, 1, 3)
    assert (languages_df.lang_pred == languages_df.lang).mean() > 0.98
    quality_df = get_held_out_rows(queries.quality_scores, 0, 5).dropna(
        subset="quality"
    )
    assert (quality_df.predicted == quality_df.quality).mean() > 0.95


def test_scans_match_naive_text_searches(results, sample_dir):
    secrets_df = results[queries.secret_spans]
    assert list(secrets_df.n_hex) == list(secrets_df.text.str.count("[0-9a-f]{16,}"))
    assert (
        list(secrets_df.n_assign)
        == list(secrets_df.spans.str.count("assign:"))
        != [0] * len(secrets_df)
    )
    licenses_df = results[queries.license_matches]
    mentions_license = licenses_df.text.str.contains(
        "(?i)licensed? |MIT License|rights reserved"
    )
    assert list(licenses_df.licenses.map(len) > 0) == list(mentions_license)
    benchmark_texts = pd.read_parquet(f"{sample_dir}/benchmark.parquet").text
    contamination_df = results[queries.benchmark_contamination]
    assert list(contamination_df.contaminated) == [
        any(item in text for item in benchmark_texts) for text in contamination_df.text
    ]
    groups_df = results[queries.simhash_groups]
    assert groups_df.groupby("text").component_id.nunique().max() == 1
    assert groups_df.fingerprint.str.fullmatch("[0-9a-f]{16}").all()


def test_every_page_gets_expected_url_verdict(spark, sample_dir):
    pages_df = pd.read_parquet(f"{sample_dir}/pages.parquet")
    is_blocked = pages_df.url.str.contains(r"\.net/(?!en/)|\.example\.com/de/")
    actual = values(
        queries.url_verdicts(spark, sample_dir), "page_id", "verdict = 'block'"
    )
    assert sorted(actual) == sorted(zip(pages_df.page_id, is_blocked))
