"""Test containment search against a brute-force comparison of all item-document pairs."""

import random
import re

import pyarrow as pa
import pytest

from ledgerhouse.llm.containment import ContainmentIndex
from ledgerhouse.llm.decontamination import (
    ContaminationConfig,
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import assert_rows_equal, create_df

BENCHMARK_ITEMS = [
    generate_text(seed, num_words)
    for seed, num_words in enumerate([2, 4, 5, 6, 9, 14, 30, 59, 150, 400] * 2)
]
BENCHMARK_ITEM_SCHEMA = "item_id bigint, text string"


def make_contaminated_texts():
    """Yield texts of varying length containing complete, truncated, reformatted or split items."""
    rng = random.Random(7)
    for seed in range(80):
        words = rng.choice(BENCHMARK_ITEMS).split()
        words = words[: round(len(words) * rng.uniform(0.7, 1.1))]
        midpoint = len(words) // 2
        filler = generate_text(seed, rng.choice([0, 10, 3000]), "es")
        split_item = [*words[: midpoint + 2], filler, *words[max(midpoint - 2, 0) :]]
        passage = rng.choice([" ", ",\n", " — "]).join(
            split_item if seed % 3 == 0 else words
        )
        yield f"{filler} {passage.upper() if seed % 2 else passage}! {filler}"


def reference_matches(texts, threshold, min_words):
    def get_shingles(text, width):
        words = re.findall(r"\w+", text.lower())
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    for doc_id, text in enumerate(texts):
        doc_shingles = {width: get_shingles(text, width) for width in (2, 4, 5)}
        for item_id, item in enumerate(BENCHMARK_ITEMS):
            width = min(len(item.split()), 5)
            containment = len(get_shingles(item, width) & doc_shingles[width]) / len(
                get_shingles(item, width)
            )
            if width >= min_words and containment >= threshold:
                yield doc_id, item_id, containment


@pytest.mark.parametrize(("threshold", "min_words"), [(0.8, 5), (0.3, 1), (1, 3)])
def test_index_matches_brute_force_search(threshold, min_words):
    texts = list(make_contaminated_texts())
    results = ContainmentIndex(
        pa.array(BENCHMARK_ITEMS), 5, min_words, threshold, 1e-9
    ).search(pa.array(texts))
    expected = list(reference_matches(texts, threshold, min_words))
    assert [
        (doc_id, *match) for doc_id, matches in enumerate(results) for match in matches
    ] == expected
    assert len(expected) > 10


def test_multi_block_benchmark_matches_brute_force_search(spark):
    texts = list(make_contaminated_texts())
    items_df = create_df(spark, BENCHMARK_ITEM_SCHEMA, enumerate(BENCHMARK_ITEMS))
    result_df = find_contamination(
        make_numbered_documents(spark, texts),
        items_df,
        ContaminationConfig(block_bytes=20_000),
    )
    assert_rows_equal(result_df, reference_matches(texts, 0.8, 1))


def test_edge_case_rows_are_checked_independently(spark):
    leaked_items = [
        (2, generate_text(6, 20)),
        (1, generate_text(6, 30)),
        (1, generate_text(6, 30)),
        (None, generate_text(8, 20)),
    ]
    items_df = with_conflicting_columns(
        create_df(
            spark,
            BENCHMARK_ITEM_SCHEMA,
            [*leaked_items, (3, None), (4, ""), (5, "one")],
        )
    )
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in (generate_text(6), generate_text(8), "one")
    ]
    flagged_rows = [
        *[(6, True, 2, 1, 1)] * 2,
        (None, True, 1, 1, None),
        (4, True, 1, 1, 5),
    ]
    assert_rows_equal(
        contamination_report(docs_df, items_df),
        [*flagged_rows, *((doc_id, False, 0, 0, None) for doc_id, _ in clean_rows)],
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_benchmark_or_corpus_returns_no_rows(spark):
    assert find_contamination(
        make_numbered_documents(spark, BENCHMARK_ITEMS),
        create_df(spark, BENCHMARK_ITEM_SCHEMA),
    ).isEmpty()
    items_df = create_df(spark, BENCHMARK_ITEM_SCHEMA, enumerate(BENCHMARK_ITEMS))
    assert contamination_report(make_numbered_documents(spark, []), items_df).isEmpty()
