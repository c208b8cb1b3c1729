"""Edge-case tests for registered queries, using small synthetic inputs and hand-computed results."""

import shutil
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerhouse.registry import all_queries
from tests.rows import (
    assert_rows_equal,
    contract,
    event,
    line,
    timestamp_at_minute,
    original,
    values,
)


@pytest.fixture
def run(spark, empty_dir, folder):
    """Return a function that runs a query on the given tables, with all other tables empty."""

    def run_query(query_name, **tables):
        shutil.copytree(empty_dir, folder, dirs_exist_ok=True)
        for table, rows in tables.items():
            path = f"{folder}/{table}.parquet"
            schema = pq.read_schema(path)
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(pa.Table.from_pylist(records, schema), path)
        return all_queries()[query_name](spark, folder)

    return run_query


def rates(*month_rate_pairs):
    return [
        (month, 1, None if rate is None else Decimal(rate))
        for month, rate in month_rate_pairs
    ]


def day(day_of_month):
    return date(2021, 1, day_of_month)


def test_contract_dimension(run):
    result_df = run(
        "contract_dimension",
        customer_data=[
            contract(10, start_date=day(5), end_date=day(9)),
            contract(9, end_date=day(3)),
            contract(9, start_date=day(2), end_date=day(7)),
            contract(None),
        ],
        special_customer_data=[contract(10, start_date=day(1))],
        partner_info=[contract(10, partner_id=p) for p in (8, 8, 4, None)]
        + [contract(11)],
    )
    assert_rows_equal(
        result_df.select("contract_sk", "contract_number", *result_df.columns[7:]),
        [
            (1, 9, True, False, day(2), day(7), 0, 0),
            (2, 10, True, True, day(1), None, 2, 4),
        ],
    )


def test_customer_dimension(run):
    duplicate_contract = contract(1, customer_id="A", customer_name="b", country_id=2)
    contracts = [
        *[duplicate_contract] * 3,
        contract(
            2,
            customer_id=" A ",
            customer_name=" Z  z ",
            country_id=1,
            start_date=day(4),
        ),
        contract(None, customer_id="A", customer_name=" "),
        contract(None, customer_id="a"),
        contract(3, customer_id=" "),
    ]
    lines = [
        line(1, customer_id="A ", posted_at=timestamp_at_minute(5)),
        line(2, customer_id="A"),
    ]
    assert_rows_equal(
        run("customer_dimension", customer_data=contracts, transaction_data=lines),
        [
            ("A", "Z z", 1, 2, day(4), timestamp_at_minute(5)),
            ("a", None, None, 0, None, None),
        ],
    )


def test_missing_rate_fallback(run):
    months = enumerate([202011, 202012, 202101, 202102, 202113])
    result_df = run(
        "missing_rate_fallback",
        transaction_data=[line(i, process_month=month) for i, month in months] * 2,
        exchange_rates=rates(
            (202012, 2), (202101, 3), (202101, 4), (202102, 0), (202013, 9)
        ),
    )
    assert_rows_equal(
        result_df.drop("process_month", "balance_currency_id"),
        [
            (0, *[None] * 5),
            (1, 2, 202012, None, None, 20),
            (3, 4, 202101, 4, 202101, 40),
        ],
    )


def test_currency_revaluation(run):
    lines = [line(1, process_month=202012)] * 2 + [line(2, process_month=202102)]
    result_df = run(
        "currency_revaluation",
        transaction_data=[*lines, line(3, company_id=None)],
        exchange_rates=rates((202012, 2), (202101, "1.5"), (202101, 1), (202102, 0)),
    )
    assert_rows_equal(
        result_df.drop("company_id", "balance_currency_id"),
        [
            (202012, 0, 2, None, None),
            (202101, 10, 1.5, 2, -5),
            (202102, 10, None, 1.5, None),
        ],
    )


def test_top_customers(run):
    customer_ids = [*"abcdefghij", "B", " ", None]
    fanout_line = line(99, customer_id=" z", contract_number=2)
    result_df = run(
        "top_customers",
        transaction_data=[
            fanout_line,
            *(
                line(i, customer_id=customer_id)
                for i, customer_id in enumerate(customer_ids)
            ),
        ],
        account_info=[(1, 1, 1602)],
        exchange_rates=rates((202102, 1), (202103, 3)),
        customer_data=[contract(2)] * 2,
    )
    tied_rows = [
        (rank, customer_id, 30, 1) for rank, customer_id in enumerate("Babcdefgh", 2)
    ]
    assert_rows_equal(
        result_df.drop("process_year", "company_id"), [(1, "z", 60, 1), *tied_rows]
    )


def test_late_posting_lag(run):
    timestamps = [
        datetime(2020, 11, 30),
        datetime(2020, 12, 31, 23, 59),
        datetime(2021, 1, 1),
    ]
    timestamps.append(datetime(2021, 1, 31))
    lines = [
        line(i, process_month=202012, posted_at=ts) for i, ts in enumerate(timestamps)
    ]
    result_df = run(
        "late_posting_lag",
        transaction_data=[*lines, lines[0], line(9, process_month=0)],
    )
    assert_rows_equal(
        result_df.drop("process_month"),
        [
            (-1, 1, timestamps[0], 0.25),
            (0, 1, timestamps[1], 0.5),
            (1, 2, timestamps[3], 1),
        ],
    )


def test_row_count_check(run):
    row_counts = {1: 110, 2: 99, 3: 89, 5: 98}
    reloads = [
        line(i % 50, delivery_id=delivery_id)
        for delivery_id, count in row_counts.items()
        for i in range(count)
    ]
    result_df = run(
        "row_count_check",
        transaction_data=[line(1)] * 100,
        transaction_reloads=[*reloads, line(99, delivery_id=4, process_month=202104)],
    )
    assert_rows_equal(
        result_df.drop("process_month"),
        [
            (1, 110, 50, 100, "ok"),
            (2, 99, 50, 110, "ok"),
            (3, 89, 50, 99, "short"),
            (4, 1, 1, 0, "new"),
            (5, 98, 50, 89, "grown"),
        ],
    )


def test_null_check(run):
    lines = [
        line(i, process_month=None, memo=memo)
        for i, memo in enumerate([None, "", "  ", "\t"])
    ]
    result_df = run("null_check", transaction_data=[*lines, lines[0]])
    assert_rows_equal(
        result_df.filter("column_name IN ('memo', 'process_month', 'account_id')"),
        [
            (None, "memo", 5, 2, 2, False, True),
            (None, "process_month", 5, 5, 0, True, False),
            (None, "account_id", 5, 0, 0, True, True),
        ],
    )


def test_orphan_check(run):
    orphan = line(
        2, account_version=2, product_id=5, transaction_nature=None, **original(7)
    )
    result_df = run(
        "orphan_check",
        transaction_data=[line(1), orphan, orphan, line(3, transaction_nature="RC")],
        account_info=[(1, 1, None)] * 2,
        exchange_rates=rates((202113, None)),
        special_customer_data=[contract(1)] * 2,
    )
    assert_rows_equal(
        result_df.drop("process_month", "checked_rows"),
        [
            ("account", 0, 2, 1),
            ("currency", 0, 0, 0),
            ("product", 2, 2, 1),
            ("contract", 1, 2, 1),
        ],
    )


def test_duplicate_key_check(run):
    result_df = run(
        "duplicate_key_check",
        transaction_data=[line(-1), line(-1), line(2)],
        account_info=[(1, 1, None), (1, 1, None), (1, 1, 5), (1, 2, 5)],
        customer_data=[
            contract(1, customer_id=customer_id) for customer_id in ("a", "A", "a ")
        ],
        partner_info=[contract(None)] * 2,
    )
    assert_rows_equal(
        result_df,
        [
            ("transaction_data", "-1", 2, 1),
            ("account_info", "1|1", 3, 2),
            ("customer_data", "1|1|10|1|1|2020", 3, 3),
        ],
    )


def test_rate_coverage_check(run):
    lines = [line(month, process_month=202100 + month) for month in (1, 1, 2, 3)]
    result_df = run(
        "rate_coverage_check",
        transaction_data=[*lines, line(4, process_month=202104, amount_balance=None)],
        exchange_rates=rates(
            (202012, 1), (202101, 1), (202102, 1), (202102, 1), (202103, 0)
        ),
    )
    assert_rows_equal(
        result_df.drop("balance_currency_id"),
        [
            (202101, 2, 20, "ok", "ok", True),
            (202102, 1, 10, "repeated", "ok", False),
            (202103, 1, 10, "unusable", "repeated", False),
            (202104, 1, None, "missing", "unusable", False),
        ],
    )


def test_reload_diff(run):
    latest_lines = [line(1), line(2, memo="", amount_balance=None), line(4), line(4)]
    result_df = run(
        "reload_diff",
        transaction_data=[line(1), line(2), line(3), line(5, process_month=202104)],
        transaction_reloads=[
            line(3, delivery_id=1),
            *(row | {"delivery_id": 2} for row in latest_lines),
        ],
    )
    assert_rows_equal(
        result_df.drop("process_month", "delivery_id"),
        [
            (2, "changed", "amount_balance,memo", -10),
            (3, "removed", None, -10),
            (4, "added", None, 10),
        ],
    )


def test_column_profile(run):
    lines = [line(1, memo="a")] * 2 + [
        line(2, memo="a ", amount_tech=Decimal("-0.05")),
        line(3),
    ]
    result_df = run("column_profile", transaction_data=lines)
    assert_rows_equal(
        result_df.filter("column_name IN ('memo', 'amount_tech', 'claim_number')"),
        [
            ("memo", 1, 2, 2, None, None),
            ("amount_tech", 0, 2, 3, Decimal("-0.05"), 10),
            ("claim_number", 4, 0, 0, None, None),
        ],
    )


def test_amount_outliers(run):
    amounts = list(
        enumerate(map(Decimal, [1, 1, 1, 1, -2, 3, 3, 3, 200, "-200.01", 0]))
    )
    lines = [line(i, amount_tech=amount) for i, amount in amounts]
    small_group_lines = [
        line(i + 20, amount_tech=amount, currency_id=2) for i, amount in amounts[1:]
    ]
    result_df = run("amount_outliers", transaction_data=(lines + small_group_lines) * 2)
    assert_rows_equal(result_df, [(9, 1, 1, Decimal("-200.01"), 2, 10)])


def test_result_column_check(run):
    result_df = run(
        "result_column_check",
        procedure_runs=[
            (
                1,
                "t",
                timestamp_at_minute(1),
                "EXEC t",
                ["A", "c", "x", "X", "y"],
                "link dropped",
            ),
            (2, "t", timestamp_at_minute(2), "EXEC t", [], None),
        ],
        procedure_rows=[(1, 1, []), (2, 1, ["1"])],
        catalog_columns=[
            ("latest_t", position, name, "int")
            for position, name in enumerate("abc", 1)
        ],
    )
    assert_rows_equal(
        result_df,
        [
            (1, "b", "missing", None, 2, 2),
            (1, "c", "moved", 2, 3, 2),
            (1, "x", "duplicate", 3, None, 2),
            (1, "y", "extra", 5, None, 2),
        ],
    )


def test_run_duration_model(run):
    def create_run_events(
        run_id, row_count, minutes, status="succeeded", job_name="load"
    ):
        start = event(run_id, 0, "start", workers=2)
        finish = event(run_id, minutes, "finish", status=status, rows=row_count)
        return [start | {"job_name": job_name}, finish | {"job_name": job_name}]

    training_events = [
        *create_run_events(1, 0, 1),
        *create_run_events(2, 2000, 3),
        *create_run_events(3, 4000, 2),
    ]
    other_events = [
        *create_run_events(4, 9, 99, "failed"),
        *create_run_events(5, 1, 1, job_name="rare"),
    ]
    load_model, rare_model = sorted(
        values(run("run_duration_model", job_log=training_events + other_events))
    )
    assert load_model == pytest.approx(("load", 3, 90, 30, 1800**0.5))
    assert rare_model == ("rare", 1, None, None, None)


def test_warehouse_ddl(run):
    declared_columns = [
        (10, "z", "INT"),
        (2, "b", "decimal(9,2)"),
        (2, "a", "tinyint"),
        (3, "c", "double"),
    ]
    expected_columns = "a SMALLINT, b DECIMAL(9,2), c DOUBLE PRECISION, z VARCHAR"
    assert_rows_equal(
        run(
            "warehouse_ddl",
            catalog_columns=[("t", *column) for column in declared_columns],
        ),
        [("t", f"CREATE TABLE IF NOT EXISTS t ({expected_columns})", 4, 1)],
    )
