"""Edge-case tests for the data quality checks."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerhouse.errors import SchemaError
from ledgerhouse.ledger import CONTRACT_SCHEMA
from ledgerhouse.quality import (
    cells,
    postings,
    profiles,
    queries,
    reloads,
    rules,
    schemas,
)
from ledgerhouse.quality.terms import find_term_conflicts
from ledgerhouse.sinks.folders import write_with_quarantine
from ledgerhouse.sqltext import statement
from tests.comparing import assert_matches_sql
from tests.rows import (
    assert_rows_equal,
    contract,
    deliveries,
    create_df,
    ledger,
    line,
    timestamp_at_minute,
    recording,
)


def test_rules_flag_violations_only_when_condition_is_true(spark):
    cases = [
        ({"amount_balance": Decimal(1_000_000), "posted_at": datetime(2021, 3, 1)}, []),
        ({"transaction_type": None, "amount_tech": Decimal(0)}, []),
        (
            {"amount_balance": Decimal("-1000000.01")},
            ["amount_too_large", "sign_mismatch"],
        ),
        ({"transaction_type": 4}, ["claim_without_number"]),
        ({"transaction_nature": None}, ["incomplete_contract"]),
        (
            {"process_month": 209913, "amount_tech": None},
            ["invalid_month", "missing_amount"],
        ),
        ({"posted_at": datetime(2021, 2, 28, 23, 59, 59)}, ["posted_early"]),
    ]
    ledger_df = ledger(
        spark,
        [line(line_id, **overrides) for line_id, (overrides, _) in enumerate(cases)],
    )
    assert_rows_equal(
        rules.with_violations(ledger_df, rules.ledger_rules()).select(
            "line_id", "violations"
        ),
        [(line_id, violations) for line_id, (_, violations) in enumerate(cases)],
    )


def test_rerun_overwrites_valid_and_quarantine_outputs(spark, folder):
    first_run = write_with_quarantine(
        rules.with_violations(spark.range(3), {"big": F.col("id") > 1}), folder
    )
    assert_rows_equal(first_run.good, [(0,), (1,)])
    assert_rows_equal(first_run.quarantined, [(2, ["big"])])

    rerun = write_with_quarantine(rules.with_violations(spark.range(1), {}), folder)
    assert (rerun.good.count(), rerun.quarantined.count()) == (1, 0)


def test_schema_enforcement_reports_all_mismatches(spark):
    catalog_df = recording(
        spark, {"a": "int", "b": "timestamp", "c": "date"}
    ).catalog_columns
    matching_df = create_df(spark, "C date, b timestamp_ntz, a int")
    schemas.compare_schemas({"latest_t": matching_df}, catalog_df, enforce=True)
    with pytest.raises(SchemaError) as exc_info:
        drifted_df = create_df(spark, "a bigint, b timestamp, d int")
        schemas.compare_schemas({"latest_t": drifted_df}, catalog_df, enforce=True)
    expected_findings = (
        "latest_t.a type_changed",
        "latest_t.c missing",
        "latest_t.d extra",
    )
    assert exc_info.value.findings == expected_findings


def test_type_inference_requires_95_percent_of_non_blank_values_to_match(spark):
    rows = [[" 1 ", "1", "1"]] * 18 + [["1", "1.5", "x"], ["x", "2.5", "x", " "]]
    runs = recording(spark, {}, {"column_names": ["A", "B", "C", "D"], "rows": rows})
    assert_rows_equal(
        cells.infer_types(runs).drop("table_name"),
        [
            ("a", "bigint", 20, 1),
            ("b", "decimal", 20, 0),
            ("c", "string", 20, 0),
            ("d", "string", 0, 0),
        ],
    )


def test_cast_failures_are_counted_separately_from_missing_values(spark):
    rows = [["1.9"], [None], [], [" x "], [""]]
    runs = recording(
        spark, {"a": "int", "b": "float"}, {"column_names": ["A", "B"], "rows": rows}
    )
    assert_rows_equal(
        cells.count_cast_failures(runs), [(1, "a", "int", 5, 2, 2, " x ")]
    )


def test_text_width_counts_bytes(spark):
    text_df = create_df(
        spark, "a string, b string, c string", [("é" * 128, "é" * 129, "x" * 65_536)]
    )
    assert_rows_equal(
        profiles.measure_text_widths(text_df),
        [
            ("a", 128, 256, 0, 0, 256),
            ("b", 129, 258, 1, 0, 1024),
            ("c", 65_536, 65_536, 1, 1, None),
        ],
    )


def test_double_postings_in_dense_group_match_brute_force(spark):
    rng = random.Random(6)
    txn_ids = rng.choices([1, 1, 1, 2, 3], k=150)
    entries = [
        (timestamp_at_minute(rng.randrange(400)), line_id, txn_id)
        for line_id, txn_id in enumerate(txn_ids)
    ]
    lines = [
        line(line_id, posted_at=posted_at, transaction_id=txn_id)
        for posted_at, line_id, txn_id in entries
    ]
    expected = []
    for posted_at, line_id, txn_id in entries:
        window_start = posted_at - timedelta(minutes=10)
        earlier = [
            (ts, i)
            for ts, i, txn in entries
            if txn != txn_id and (window_start,) < (ts, i) < (posted_at, line_id)
        ]
        if earlier:
            expected.append((line_id, min(earlier)[1]))
    duplicates_df = postings.find_double_postings(ledger(spark, lines + lines[:20]))
    assert_rows_equal(duplicates_df.select("line_id", "earlier_line_id"), expected)


def test_reversal_pairs_with_nearest_preceding_unmatched_line(spark):
    amounts = [10, 10, -10, 10, -10, -7, 7, 7, 0, 0, None, -10, -10]
    lines = [
        line(line_id, amount_tech=amount and Decimal(amount))
        for line_id, amount in enumerate(amounts)
    ]
    other_account_line = line(20, amount_tech=Decimal(-10), account_id=2)
    pairs_df = postings.pair_reversals(
        ledger(spark, [*lines, *lines, other_account_line])
    )
    assert_rows_equal(
        pairs_df.select("line_id", "reversal_line_id"),
        [(1, 2), (3, 4), (5, 6), (0, 11)],
    )


def test_detects_gaps_and_overlaps_in_contract_terms(spark):
    def january_date(day):
        return day and date(2021, 1, day)

    day_ranges = [(1, 10), (2, 3), (11, 12), (14, None), (20, 21), (9, 8), (None, 5)]
    rows = [
        contract(1, start_date=january_date(start), end_date=january_date(end))
        for start, end in day_ranges
    ]
    contracts_df = create_df(spark, CONTRACT_SCHEMA, rows)
    assert_rows_equal(
        find_term_conflicts(contracts_df, contracts_df).select(
            "start_date", "covered_until", "conflict"
        ),
        [
            (january_date(2), january_date(10), "overlap"),
            (january_date(14), january_date(12), "gap"),
            (january_date(20), None, "overlap"),
        ],
    )


def test_contract_term_covers_every_month_it_overlaps(spark):
    terms = [
        contract(1, start_date=date(2021, 2, 28), end_date=date(2021, 3, 1)),
        contract(1, start_date=date(2021, 4, 20), end_date=date(2021, 4, 10)),
        contract(1, start_date=date(2021, 5, 1), end_date=date(2021, 5, 31)),
    ]
    lines = [line(month, process_month=202100 + month) for month in range(1, 7)]
    out_of_term_df = postings.find_out_of_term_postings(
        ledger(spark, [*lines, line(7, contract_number=2)]),
        create_df(spark, CONTRACT_SCHEMA, terms[:2]),
        create_df(spark, CONTRACT_SCHEMA, terms[2:]),
    )
    assert_rows_equal(
        out_of_term_df.select("line_id", "placement"),
        [(1, "before"), (4, "between"), (6, "after")],
    )


def test_fingerprints_ignore_order_and_duplicates_but_not_whitespace_or_empty_strings(
    spark,
):
    versions = [
        [(2, None), (1, "a"), (1, "a")],
        [(1, "a"), (2, "")],
        [(1, "a "), (2, "")],
    ]
    delivered_lines = [
        line(line_id, memo=memo, delivery_id=delivery_id)
        for delivery_id, version in enumerate(versions, 1)
        for line_id, memo in version
    ]
    fingerprints_df = reloads.fingerprint_months(
        ledger(spark, [line(1, memo="a"), line(2)]), deliveries(spark, delivered_lines)
    )
    assert_rows_equal(
        fingerprints_df.select("delivery_id", "line_count", "same_as_previous"),
        [(None, 2, None), (1, 2, True), (2, 2, False), (3, 2, False)],
    )
    assert fingerprints_df.select("fingerprint").distinct().count() == 3


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_fingerprints_match_full_content_comparison(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual_df = queries.month_fingerprints(spark, data_dir).drop("fingerprint")
    assert_matches_sql(actual_df, data_dir, statement("month_contents"))
