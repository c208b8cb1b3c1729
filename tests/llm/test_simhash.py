"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from ledgerhouse.llm.ball_hashing import find_hamming_edges
from ledgerhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from tests.rows import assert_rows_equal, create_df, values


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text):
    words = split_into_words(text)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


def reference_groups(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return reference_components(
        fingerprints, (pair for pair in pairs if distance(*pair) <= max_distance)
    )


@pytest.mark.parametrize("limit", [0, 1, 3, 4])
def test_hamming_edge_components_match_brute_force(spark, configure, limit):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng, fingerprints = random.Random(3), {0, -1}
    for _ in range(60):
        centre = rng.getrandbits(64)
        for _ in range(6):
            flipped_bits = rng.sample(range(64), rng.randint(0, 5))
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    edges = values(
        find_hamming_edges(
            create_df(spark, "fingerprint long", zip(fingerprints)), limit
        )
    )
    assert reference_components(fingerprints, edges) == reference_groups(
        fingerprints, limit
    )


def test_edge_count_is_bounded_for_dense_cluster(spark):
    edges_df = find_hamming_edges(spark.range(1024).toDF("fingerprint"), 4)
    assert 1023 <= edges_df.count() < 10 * 1024


def test_groups_match_brute_force_for_edge_cases_and_duplicates(spark):
    long_text = generate_text(1, 800)
    near_duplicates = [
        long_text.upper(),
        *(f"{long_text} {generate_text(seed, seed)}" for seed in range(20)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(near_duplicates, 100),
        (50, "ONE"),
        (51, "a b c"),
        (52, " A\tb  c "),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(set(fingerprints), 4)
    assert max(map(len, groups.values())) > 5

    def get_min_doc_id(group):
        ids = (
            row[0]
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in group
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(
        near_duplicate_groups(docs_df),
        [
            (row[0], fingerprint, get_min_doc_id(groups[fingerprint]))
            for row, fingerprint in zip(rows, fingerprints)
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(get_min_doc_id(group),) for group in set(groups.values())],
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_numbered_documents(spark, [])).isEmpty()
