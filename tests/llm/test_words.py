"""Test batch word tokenization and chunked text processing in Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhouse.llm.batches import (
    sum_over_partitions,
    iter_text_chunks,
    with_text_columns,
)
from ledgerhouse.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    split_into_words,
)
from tests.rows import assert_rows_equal

TEXTS = st.lists(
    st.text("aAbZé𝔘\x00\u00a0 \t\n\r", max_size=30), min_size=1, max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_and_hashes_are_consistent_with_regex_tokenizer(texts):
    words = split_words(pa.array(["skipped", *texts]).slice(1))
    expected = [word for text in texts for word in split_into_words(text)]
    assert words.counts.tolist() == [len(split_into_words(text)) for text in texts]
    assert words.to_arrow().to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_chunks_preserve_whole_texts_and_have_bounded_size():
    texts = ["a" * 3000, "", "b" * 50_000, *["c"] * 100]
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), 4096)]
    assert sum(chunks, []) == texts and max(map(len, chunks)) <= 8


def test_new_columns_stay_aligned_with_rows_across_chunks(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).coalesce(1)
    word_counts_df = with_text_columns(
        docs_df, lambda texts: [split_words(texts).counts], "size int", 1000
    )
    assert word_counts_df.columns == docs_df.columns
    assert_rows_equal(
        word_counts_df.select("doc_id", "size", "_result"),
        [
            (doc_id, len(split_into_words(text)), "mine")
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_invalid_utf8_reaches_python_as_replacement_characters(spark):
    docs_df = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    result_df = with_text_columns(
        docs_df, lambda texts: [texts.to_pylist()], "seen string"
    )
    assert result_df.first().seen == "a\ufffd"


def test_sums_vectors_across_partitions(spark):
    def count_and_sum(batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return np.array([len(ids), 0, sum(ids)])

    assert sum_over_partitions(spark.range(0, 10, 1, 4), count_and_sum, 3).tolist() == [
        10,
        0,
        45,
    ]
