"""Test source mixing against hand-computed targets and weighted fair queuing order."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ledgerhouse.llm.mixing import cyclic_weights, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    split_into_words,
)
from tests.rows import assert_rows_equal, create_df, values

# Documents have 1 to 9 words, 5 on average; "B" sorts before "a".
DOCUMENT_COUNTS = {"B": 18, "a": 180, "é": 90, None: 252}
SOURCES = [source for source, count in DOCUMENT_COUNTS.items() for _ in range(count)]
ROWS = [
    (doc_id, "w " * (doc_id % 9 + 1), None, source)
    for doc_id, source in enumerate(SOURCES)
]
# Of the 4,050-word budget, "B" is capped at 180, then "é" at 900; the remainder is split 1:3.
TARGETS = {"B": 180, "a": 742.5, "é": 900, None: 2227.5}


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = documents(spark, ROWS)
    return mix_sources(docs_df, cyclic_weights(docs_df, (3, 1, 2)))


@pytest.fixture(scope="module")
def stream(mix):
    return mix.documents().orderBy("position").collect()


def test_redistributes_excess_and_meets_source_targets(mix):
    usage_rows = mix.uptake().collect()
    assert {row.source: row.target for row in usage_rows} == pytest.approx(TARGETS)
    for source, target in TARGETS.items():
        source_rows = [row for row in usage_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {5 * DOCUMENT_COUNTS[source]}
        assert abs(sum(row.taken for row in source_rows) - target) <= 9
        epoch_counts = {row.taken / row.size for row in source_rows}
        assert epoch_counts <= {0, 1} or epoch_counts <= {1, 2}


def test_stream_is_sorted_by_finish_time_and_truncated_at_budget(stream):
    sizes = [len(split_into_words(row.text)) for row in stream]
    assert [row.position for row in stream] == list(accumulate(sizes, initial=0))[:-1]
    assert 4050 - 9 < sum(sizes) <= 4050
    words_by_source, finish_times = Counter(), []
    for row, size in zip(stream, sizes):
        words_by_source[row.source] += size
        finish_times.append(words_by_source[row.source] / TARGETS[row.source])
    assert finish_times == sorted(finish_times)
    epoch1_ids, epoch2_ids = (
        [r.doc_id for r in stream if (r.source, r.epoch) == ("é", epoch)]
        for epoch in (1, 2)
    )
    assert epoch1_ids != epoch2_ids != sorted(epoch2_ids) == sorted(epoch1_ids)


def test_stream_is_independent_of_partitioning(spark, configure, stream):
    configure({"spark.sql.shuffle.partitions": "7"})
    docs_df = documents(spark, reversed(ROWS)).repartition(5)
    result_df = mix_sources(docs_df, cyclic_weights(docs_df, (3, 1, 2))).documents()
    assert result_df.orderBy("position").collect() == stream


def test_counts_all_edge_case_rows_and_excludes_unweighted_sources(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, "left out", None, "other")])
    )
    weights_df = create_df(
        spark, "source string, weight double", [(None, 1.0), ("other", float("nan"))]
    )
    mix = mix_sources(docs_df, weights_df, budget=5)
    sizes = [(doc_id, len(split_into_words(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows_equal(
        mix.uptake().select("doc_id", "size", "taken"),
        [*((doc_id, size, 2 * size) for doc_id, size in sizes), (9, 2, 0)],
    )
    assert mix.documents().columns == docs_df.columns
    assert_rows_equal(
        mix.documents().select("doc_id", "text", "epoch", "size"),
        [
            (*row, epoch, "mine")
            for row in EDGE_CASE_ROWS
            if split_into_words(row[1])
            for epoch in (1, 2)
        ],
    )


def test_skewed_duplicate_rows_are_distributed_across_tasks(spark, configure):
    docs_df = with_conflicting_columns(
        documents(spark, [*ROWS[:60], *[(None, "again", None, "B")] * 30])
    )
    mix = mix_sources(docs_df, cyclic_weights(docs_df, (1,)), budget=2)
    expected = values(mix.documents())
    # These thresholds make Spark treat the small input as a table too large to broadcast.
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        }
    )
    actual = (
        mix.documents(turns_per_task=10)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(expected)
    assert len({row.task for row in actual if row.text == "again"}) > 1


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert mix_sources(docs_df, cyclic_weights(docs_df, (1,))).uptake().isEmpty()
