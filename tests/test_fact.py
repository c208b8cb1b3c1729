"""Tests for edge cases in the fact table's accounting rules and the related audits."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from ledgerhouse.analytics.contracts import contracts_with_partners
from ledgerhouse.analytics.fact import (
    FactRules,
    FactSources,
    convert_to_national_currency,
    build_weighted_fact,
    build_ledger_fact,
)
from ledgerhouse.ledger import CONTRACT_KEY_SCHEMA, CONTRACT_SCHEMA
from ledgerhouse.plans.backfill import backfill_rates
from ledgerhouse.plans.publish import publish_fact_rows
from ledgerhouse.quality.fact_audit import audit_fanout, reconcile_with_fact
from tests.rows import assert_rows_equal, contract, create_df, ledger, line, original

RATE_SCHEMA = "rate_month int, currency_id bigint, exchange_rate decimal(10,4)"
RATES = {202102: 2, 202103: 3, 202112: 4, 202201: 5, 202202: 6}
CURRENT_RATE = 1
PRIOR_RATE = 2
NATIONAL = 3
BY_TYPE = 4
INTERNAL = 5
ACCOUNT_CODES = {
    CURRENT_RATE: 1602,
    PRIOR_RATE: 2125,
    NATIONAL: 5201,
    BY_TYPE: 1706,
    INTERNAL: 9999,
}


@pytest.fixture
def sources(spark):
    """FactSources factory. Contract 1 is regular; 2 is regular and special, with two partner rows."""

    def create_sources(*lines):
        return FactSources(
            ledger(spark, lines),
            create_df(
                spark,
                "account_id bigint, account_code int, account_version smallint",
                [(account, code, 1) for account, code in ACCOUNT_CODES.items()],
            ),
            create_df(
                spark,
                RATE_SCHEMA,
                [(month, 1, Decimal(rate)) for month, rate in RATES.items()],
            ),
            create_df(
                spark,
                CONTRACT_SCHEMA,
                [contract(1, start_date=date(2020, 1, 1)), contract(2), contract(None)],
            ),
            create_df(spark, CONTRACT_SCHEMA, [contract(2)]),
            create_df(
                spark,
                f"{CONTRACT_KEY_SCHEMA}, partner_id bigint",
                [contract(2, partner_id=7), contract(2), contract(None, partner_id=8)],
            ),
        )

    return create_sources


def select_converted_lines(sources, *columns, rules=FactRules()):
    return convert_to_national_currency(
        sources.ledger, sources.accounts, sources.rates, rules
    ).select(*columns)


def test_selects_rate_by_account_class_across_year_boundary(sources):
    lines = [
        line(account, account_id=account, process_month=202201)
        for account in ACCOUNT_CODES
    ]
    assert_rows_equal(
        select_converted_lines(
            sources(*lines), "account_code", "rate_basis", "amount_national"
        ),
        [
            (1602, "current", 50),
            (2125, "prior", 40),
            (5201, "none", 10),
            (1706, "prior", 40),
        ],
    )


def test_keeps_only_allowed_codes_and_types_after_cutoff(sources):
    lines = [
        line(account, account_id=account, process_month=202202)
        for account in ACCOUNT_CODES
    ]
    lines.append(line(6, account_id=BY_TYPE, process_month=202202, transaction_type=6))
    lines.append(
        line(7, account_id=BY_TYPE, process_month=202202, transaction_type=None)
    )
    assert_rows_equal(
        select_converted_lines(sources(*lines), "line_id"),
        [(PRIOR_RATE,), (NATIONAL,), (6,)],
    )
    assert (
        select_converted_lines(
            sources(*lines), "line_id", rules=FactRules(cutoff_month=202202)
        ).count()
        == 6
    )


def test_reconciliation_reports_first_reason_for_each_dropped_row(sources):
    lines_by_outcome = {
        "loaded": line(1),
        "invalid_month": line(2, process_month=202113, account_id=None),
        "no_account": line(3, account_version=2),
        "not_reported": line(4, account_id=INTERNAL),
        "after_cutoff": line(5, process_month=202203),
        "no_rate": line(6, balance_currency_id=None),
        "no_prior_rate": line(7, process_month=202102, account_id=NATIONAL),
    }
    tables = sources(*lines_by_outcome.values())
    outcomes_df = reconcile_with_fact(tables.ledger, tables.accounts, tables.rates)
    assert_rows_equal(
        outcomes_df.select("outcome", "row_count"),
        [(outcome, 1) for outcome in lines_by_outcome],
    )
    assert_rows_equal(select_converted_lines(tables, "line_id"), [(1,)])


def test_uses_original_contract_unless_nature_is_in_ex_or_ot(sources):
    contract_by_nature = {
        "IN": 1,
        "EX": 1,
        "OT": 1,
        "RC": 9,
        "in": 9,
        "IN ": 9,
        None: 9,
    }
    fact_df = build_ledger_fact(
        sources(
            *(line(1, transaction_nature=n, **original(9)) for n in contract_by_nature)
        )
    )
    assert_rows_equal(
        fact_df.select("transaction_nature", "contract_number"),
        contract_by_nature.items(),
    )


def test_sums_amounts_per_group_ignoring_nulls(sources):
    fact_df = build_ledger_fact(
        sources(
            line(1),
            line(1),
            line(2, transaction_id=1, customer_id=" C1 ", amount_balance=None),
            line(3, amount_tech=None, amount_balance=None),
        )
    )
    assert_rows_equal(
        fact_df.select(
            "transaction_customer_id", "amount_tech", "amount_national", "start_date"
        ),
        [("C1", 30, 60, date(2020, 1, 1)), ("C1", None, None, date(2020, 1, 1))],
    )


def test_missing_partner_id_defaults_to_zero(sources):
    tables = sources()
    contracts_df = contracts_with_partners(
        tables.regular_contracts, tables.special_contracts, tables.partners
    )
    assert_rows_equal(
        contracts_df.select("customer_type", "contract_number", "partner_id"),
        [(1, 1, 0), (1, None, 0), (1, 2, 7), (1, 2, 0), (2, 2, 7), (2, 2, 0)],
    )


def test_audit_reports_fanout_from_contract_and_partner_joins(sources):
    tables = sources(*(line(1, contract_number=number) for number in (1, 2, 3, None)))
    assert_rows_equal(
        build_ledger_fact(tables).select("contract_number", "contract_type"),
        [(1, 1), (2, 1), (2, 1), (2, 2), (2, 2), (3, None), (None, None)],
    )
    audit_df = audit_fanout(tables).select(
        "contract_number", "match_count", "amount_overstated"
    )
    assert_rows_equal(audit_df, [(2, 4, 90)])


def test_backfill_rebuilds_only_corrected_and_following_month(spark, sources, table):
    tables = sources(
        line(1),
        line(2, process_month=202201),
        line(3, process_month=202202, account_id=PRIOR_RATE),
    )
    publish_fact_rows(build_ledger_fact(tables), table, "process_month")
    march_files = [
        file for file in spark.table(table).inputFiles() if "=202103" in file
    ]

    correction_df = create_df(spark, RATE_SCHEMA, [(202201, 1, Decimal(7))])
    assert_rows_equal(
        backfill_rates(tables, correction_df, table),
        [
            (202103, False, 1, 30, 30),
            (202201, True, 1, 50, 70),
            (202202, True, 1, 50, 70),
        ],
    )
    rates_df = tables.rates.filter("rate_month <> 202201").union(correction_df)
    expected_df = build_ledger_fact(replace(tables, rates=rates_df))
    assert_rows_equal(
        spark.table(table).select(*expected_df.columns), expected_df.collect()
    )
    assert march_files and set(march_files) <= set(spark.table(table).inputFiles())


def test_contract_skewed_on_both_sides_expands_in_fact_and_is_counted_in_weighted_fact(
    spark, sources
):
    terms = [
        contract(1, start_date=date.fromordinal(730_000 + day)) for day in range(8000)
    ]
    skewed_sources = replace(
        sources(*map(line, range(20))),
        regular_contracts=create_df(spark, CONTRACT_SCHEMA, terms),
        partners=create_df(spark, CONTRACT_KEY_SCHEMA, [contract(1)] * 3),
    )
    assert_rows_equal(
        build_weighted_fact(skewed_sources).select("fact_rows"), [(24_000,)] * 20
    )
    term_counts_df = build_ledger_fact(skewed_sources).groupBy("start_date").count()
    assert_rows_equal(term_counts_df.groupBy("count").agg({"*": "count"}), [(60, 8000)])
