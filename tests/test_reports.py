"""Tests for the finance reports using hand-written input rows."""

from datetime import date
from decimal import Decimal

from ledgerhouse.ledger import CONTRACT_KEY_SCHEMA, CONTRACT_SCHEMA
from ledgerhouse.plans.publish import publish_dimension_rows, publish_fact_rows
from ledgerhouse.reports import balances, dashboards, portfolio, statements
from ledgerhouse.sources.catalog import qualified_table_name
from tests.rows import assert_rows_equal, contract, create_df, ledger, line

FACT_SCHEMA = """
    process_month int, amount_national int, company_id bigint, branch_id bigint, account_code int,
    transaction_customer_id string, transaction_id bigint, product_id bigint, contract_type int
"""


def test_balances_fill_missing_months_and_reset_year_to_date(spark):
    fact_df = create_df(spark, FACT_SCHEMA, [(202011, 5), (202101, 2), (202111, None)])
    balances_df = balances.compute_account_balances(fact_df).drop(
        "company_id", "account_code"
    )
    assert balances_df.count() == 13
    assert_rows_equal(
        balances_df.filter("process_month IN (202012, 202101, 202111)"),
        [(202012, 0, 5, 5, None), (202101, 2, 2, 7, None), (202111, 0, 2, 7, 5)],
    )


def test_rollup_distinguishes_null_company_from_subtotal(spark):
    fact_df = create_df(
        spark, FACT_SCHEMA, [(202101, 5, 1), (202102, -2, None), (202103, None, None)]
    )
    weighted_df = fact_df.selectExpr("*", "if(company_id = 1, 3, 1) AS fact_rows")
    assert_rows_equal(
        dashboards.build_rollup(weighted_df)
        .filter("depth <= 2")
        .drop("branch_id", "account_code"),
        [
            (0, None, None, 5, 15, -2, 13),
            (1, 2021, None, 5, 15, -2, 13),
            (2, 2021, None, 2, 0, -2, -2),
            (2, 2021, 1, 3, 15, 0, 15),
        ],
    )


def test_risk_view_reflects_newly_published_data(spark, database):
    fact_table, product_table, view_name = (
        qualified_table_name(database, name) for name in ("fact", "products", "view")
    )

    def publish(month, grade):
        fact_df = create_df(
            spark, FACT_SCHEMA, [{"process_month": month, "product_id": 1}]
        )
        publish_fact_rows(fact_df, fact_table, "process_month")
        products_df = create_df(
            spark, "product_id bigint, risk_grade int", [(1, grade)]
        )
        publish_dimension_rows(products_df, product_table)

    publish(202101, grade=1)
    dashboards.create_risk_view(spark, view_name, fact_table, product_table)
    assert spark.table(view_name).count() == 1
    publish(202102, grade=2)
    assert_rows_equal(
        spark.table(view_name).select("process_month", "risk_grade"),
        [(202101, 2), (202102, 2)],
    )


def test_partner_shares_sum_exactly_to_total(spark):
    lines = [line(1, amount_tech=Decimal("-1.01")), line(2, contract_number=2)]
    partner_rows = [
        contract(1, partner_id=partner_id) for partner_id in (9, 9, 8, None)
    ]
    partners_df = create_df(
        spark, f"{CONTRACT_KEY_SCHEMA}, partner_id bigint", partner_rows
    )
    shares_df = statements.allocate_to_partners(ledger(spark, lines * 2), partners_df)
    assert_rows_equal(
        shares_df.select("partner_id", "contract_count", "amount_share"),
        [(0, 2, Decimal("9.65")), (8, 1, Decimal("-0.33")), (9, 1, Decimal("-0.33"))],
    )


def test_contracts_in_force_over_period_spanning_multiple_bitmasks(spark):
    regular_contracts = [
        contract(1, start_date=date(2010, 1, 31), end_date=date(2016, 3, 30)),
        contract(1, start_date=date(2012, 1, 1), end_date=date(2013, 1, 1)),
        contract(2, start_date=date(2014, 5, 1), end_date=date(2014, 4, 30)),
    ]
    special_contracts = [contract(1, start_date=date(2015, 1, 1))]
    contract_dfs = create_df(spark, CONTRACT_SCHEMA, regular_contracts), create_df(
        spark, CONTRACT_SCHEMA, special_contracts
    )
    counts_df = portfolio.count_contracts_in_force(*contract_dfs, 200901, 202012)
    months = [
        year * 100 + month for year in range(2010, 2021) for month in range(1, 13)
    ]
    assert_rows_equal(
        counts_df,
        [(month, 1, 10, 1, month <= 201602, month >= 201501) for month in months],
    )
