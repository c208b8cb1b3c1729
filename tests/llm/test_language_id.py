"""Test language identification on held-out texts in closely related synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerhouse.llm.language_id import (
    filter_by_language_score,
    train_language_identifier,
    with_language,
)
from ledgerhouse.llm.scripts import SCRIPTS
from ledgerhouse.llm.svm import fit_svm
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import assert_rows_equal, values


def labelled(seeds):
    return [
        (seed, generate_text(seed, 3 + seed % 30, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    unusable_rows = [(1, None, "xx"), (2, "12 !", "yy"), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(
        documents(spark, [*labelled(range(300)), *unusable_rows])
    )
    return train_language_identifier(docs_df, examples_per_side=100)


def test_svm_finds_maximum_margin():
    points = np.array([[2, 0], [5, 3], [-2, 0], [-4, 1]], float)
    assert fit_svm(points, np.array([1, 1, -1, -1]), 10) == pytest.approx(
        [0.5, 0], abs=0.02
    )


def test_distinguishes_languages_within_a_family(spark, identifier):
    assert identifier.languages == [["de", "nl"], ["es", "pt"]]
    predictions = with_language(
        documents(spark, labelled(range(1000, 1100))), identifier
    ).collect()
    assert np.mean([row.lang == row.lang_pred for row in predictions]) > 0.97
    assert all(0 <= row.score <= 1 for row in predictions)


def test_prediction_uses_full_text_and_is_independent_of_batch(identifier):
    text = f"{generate_text(1, 500, 'es')} {generate_text(2, 5000, 'nl')}"
    individual_results = [
        identifier.predict(pa.array([sample])) for sample in (text, "de")
    ]
    batch_result = identifier.predict(pa.array(["ñ", text, "", "de"]))
    assert individual_results[0][0] == batch_result[0][1] == "nl"
    assert batch_result[1][1::2] == pytest.approx(
        [scores[0] for _, scores in individual_results], abs=1e-5
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    result_df = with_language(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), identifier
    )
    assert result_df.count() == len(EDGE_CASE_ROWS)
    undetermined_df = result_df.filter("lang_pred = 'und'").select("doc_id", "score")
    assert_rows_equal(undetermined_df, [(1, 0), (2, 0), (3, 0), (None, 0)])


def test_filter_keeps_only_trained_languages(spark, identifier):
    docs_df = with_conflicting_columns(
        make_numbered_documents(
            spark, [generate_text(1), None, "1 2 ²", "这不是任何一种学过的语言"]
        )
    )
    filtered_df = filter_by_language_score(docs_df, identifier, min_score=0.8)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        (0,)
    ]


def test_default_filter_rejects_foreign_scripts_but_allows_short_quotations(
    spark, identifier
):
    texts = [
        "这不是任何一种学过的语言",
        "это совсем другой язык",
        f"{generate_text(1)} «λόγος»",
    ]
    scores = values(
        with_language(make_numbered_documents(spark, texts), identifier).orderBy(
            "doc_id"
        ),
        "score",
    )
    assert scores[:2] == [(0,), (0,)]
    assert values(
        filter_by_language_score(make_numbered_documents(spark, texts), identifier),
        "doc_id",
    ) == [(2,)]


def test_learns_scripts_per_language_and_ignores_mislabelled_text(spark):
    rows = [(doc_id, generate_text(doc_id), "de") for doc_id in range(200)] + [
        (200, "语言", "de"),
        (201, "язык", "ru"),
    ]
    foreign_scripts = train_language_identifier(documents(spark, rows)).foreign_scripts
    assert set(SCRIPTS) - set(foreign_scripts) == {"Cyrillic", "Latin"}


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0)), ([(1, "a", "xx")], ("xx", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, verdict):
    model = train_language_identifier(documents(spark, rows))
    docs_df = make_numbered_documents(spark, ["b", "1"])
    assert_rows_equal(
        with_language(docs_df, model).select("lang_pred", "score"),
        [verdict, ("und", 0)],
    )
    assert values(filter_by_language_score(docs_df, model), "text") == [("b",)]
    assert with_language(make_numbered_documents(spark, []), model).isEmpty()
