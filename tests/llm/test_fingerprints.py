"""Test consistent weighted sampling against exact generalised Jaccard similarity."""

import math
import random
from collections import Counter
from statistics import mean

from pyspark.sql import functions as F

from ledgerhouse.llm.fingerprints import (
    NUM_SAMPLES,
    estimate_similarity,
    weighted_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
    split_into_words,
)
from tests.rows import create_df, values


def generalised_jaccard(left_text, right_text):
    left_weights, right_weights = (
        Counter(
            {
                word: 1 + math.log(count)
                for word, count in Counter(split_into_words(text)).items()
            }
        )
        for text in (left_text, right_text)
    )
    return (left_weights & right_weights).total() / (
        left_weights | right_weights
    ).total()


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rng, num_pairs = random.Random(4), 400
    # Term frequencies for the two texts in each case; the second case differs only in weights.
    cases = [
        ((1, 1, 1, 0), (0, 1, 1, 1)),
        ((1, 2, 90, 5), (60, 2, 1, 9)),
        ((3, 0), (0, 3)),
    ]

    def make_text(pair_id, counts):
        words = [
            f"w{pair_id}.{word_id}"
            for word_id, count in enumerate(counts)
            for _ in range(count)
        ]
        return " ".join(rng.sample(words, len(words)))

    rows = [
        (case_id, pair_id, make_text(pair_id, counts))
        for case_id, pair_counts in enumerate(cases)
        for pair_id in range(num_pairs)
        for counts in pair_counts
    ]
    texts_df = create_df(spark, "kind int, pair int, text string", rows)
    estimates = (
        weighted_fingerprints(texts_df, ["kind", "pair"])
        .groupBy("kind", "pair")
        .agg(estimate_similarity(F.min("fingerprint"), F.max("fingerprint")))
        .collect()
    )
    for case_id, pair_counts in enumerate(cases):
        expected = generalised_jaccard(
            *(make_text(0, counts) for counts in pair_counts)
        )
        standard_error = math.sqrt(
            expected * (1 - expected) / (num_pairs * NUM_SAMPLES)
        )
        assert (
            abs(mean(row[2] for row in estimates if row[0] == case_id) - expected)
            <= 4 * standard_error
        )


def test_edge_case_fingerprints_depend_only_on_bag_of_words(spark):
    rows = [*EDGE_CASE_ROWS, (20, "b a\nA"), (21, "a a b"), (22, "a b")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = weighted_fingerprints(docs_df, ["doc_id", "text", "copies"])
    assert result_df.columns == ["doc_id", "text", "copies", "fingerprint"]
    assert Counter(values(result_df, "doc_id", "text")) == Counter(rows)
    pairs = {
        (tuple(sorted(split_into_words(row.text))), row.fingerprint)
        for row in result_df.collect()
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert {len(fingerprint) for _, fingerprint in pairs} == {8 * NUM_SAMPLES}


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    assert weighted_fingerprints(make_numbered_documents(spark, [])).isEmpty()
    weighted_fingerprints(make_numbered_documents(spark, ["a"])).explain()
    assert "Python" not in capsys.readouterr().out
