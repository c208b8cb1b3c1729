"""Tests comparing order-dependent operators with plain Python on groups spanning partitions."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from ledgerhouse.operators import ordered
from ledgerhouse.operators.medians import lower_median
from ledgerhouse.operators.sampling import stratified_sample
from ledgerhouse.operators.sessions import with_session_start
from tests.rows import assert_rows_equal, create_df, timestamp_at_minute, values

SCHEMA = "key string, at int, value int"


@pytest.fixture
def rows(configure):
    """Return skewed rows where over half share one key. Keys and values may be null."""
    configure({"spark.sql.shuffle.partitions": "11"})
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, "a", "b", "z"]
    records = [
        (rng.choice(keys), ts, rng.choice([None, *range(-5, 9)])) for ts in range(300)
    ]
    return rng.sample(records, len(records))


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_accumulate_across_partitions(spark, rows, include_current):
    result_df = ordered.with_running_aggregates(
        create_df(spark, SCHEMA, rows),
        ["key"],
        ["at"],
        include_current=include_current,
        total=ordered.running_sum("value"),
        count=ordered.running_count(),
        low=ordered.running_min("value"),
        high=ordered.running_max("value"),
    )
    expected = []
    for key, ts, value in rows:
        window_values = [v for k, t, v in rows if k == key and t < ts + include_current]
        non_null_values = [v for v in window_values if v is not None]
        min_max = min(non_null_values, default=None), max(non_null_values, default=None)
        expected.append(
            (key, ts, value, sum(non_null_values), len(window_values), *min_max)
        )
    assert_rows_equal(result_df, expected)


def test_row_numbers_have_no_gaps(spark, rows):
    numbered_df = ordered.with_row_numbers(
        create_df(spark, SCHEMA, rows), [F.desc("at")], "number"
    )
    assert_rows_equal(numbered_df, [(*row, len(rows) - row[1]) for row in rows])


@pytest.mark.parametrize("offset", [0, 10**9])
def test_lower_median_is_exact_regardless_of_relative_spread(spark, rows, offset):
    rows += [("one", -1, 4), ("two", -2, 9), ("two", -3, 2)]
    non_null_rows = [
        (key, ts, value + offset) for key, ts, value in rows if None not in (key, value)
    ]
    groups = defaultdict(list)
    for key, _, value in non_null_rows:
        groups[key].append(value)
    assert_rows_equal(
        lower_median(
            create_df(spark, SCHEMA, non_null_rows + non_null_rows[:50]),
            ["key"],
            "value",
            "at",
        ),
        [(key, median_low(group), len(group)) for key, group in groups.items()],
    )


def test_as_of_join_matches_latest_entry_at_or_before_timestamp(spark, rows):
    history = [(key, ts // 10, value) for key, ts, value in rows[:100] if key and value]
    probes = [(key, ts // 10) for key, ts, _ in rows[100:] if key] + [
        ("unknown", 5),
        ("hot", -1),
    ]
    probes_df = create_df(spark, "key string, at int", probes)
    history_df = create_df(spark, SCHEMA, history)
    joined_df = ordered.as_of_join(probes_df, history_df, ["key"], "at", "entry")
    assert_rows_equal(
        joined_df,
        [
            (
                key,
                ts,
                max(
                    ((t, v) for k, t, v in history if k == key and t <= ts),
                    default=None,
                ),
            )
            for key, ts in probes
        ],
    )


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    rng = random.Random(2)
    events = sorted((rng.choice("ab"), rng.randrange(0, 3000, 5)) for _ in range(200))
    expected, session_starts, last_seen = [], {}, {}
    for key, minute in events:
        if key not in last_seen or minute - last_seen[key] > 30:
            session_starts[key] = minute
        last_seen[key] = minute
        expected.append(
            (key, timestamp_at_minute(minute), timestamp_at_minute(session_starts[key]))
        )
    events_df = create_df(
        spark, "key string, at timestamp_ntz", [row[:2] for row in expected]
    )
    assert_rows_equal(
        with_session_start(events_df, ["key"], "at", timedelta(minutes=30), "start"),
        expected,
    )


def test_stratified_sample_has_exact_size_and_is_deterministic_per_seed(spark, rows):
    def collect_sample(input_rows, seed):
        sample_df = stratified_sample(
            create_df(spark, SCHEMA, input_rows), ["key"], "at", one_in=7, seed=seed
        )
        return values(sample_df, "key", "stratum_size", "sample_size", "at")

    sample = collect_sample(rows, seed=0)
    stratum_sizes = Counter(key for key, _, _ in rows)
    assert Counter(row[:3] for row in set(sample)) == {
        (key, size, math.ceil(size / 7)): math.ceil(size / 7)
        for key, size in stratum_sizes.items()
    }
    assert Counter(collect_sample(rows[::-1], seed=0)) == Counter(sample)
    assert set(collect_sample(rows, seed=1)) != set(sample)
