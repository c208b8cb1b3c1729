"""Test sketch estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal
from statistics import mean

import pytest

from ledgerhouse.quality import queries, sketches
from ledgerhouse.reports.queries import approx_active_customers
from ledgerhouse.sqltext import expand_subqueries
from tests.comparing import fetch
from tests.rows import values

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
IS_VALID_MONTH = (
    "process_month BETWEEN 100001 AND 999912 AND process_month % 100 BETWEEN 1 AND 12"
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=1)


def assert_quantiles(estimates, sorted_amounts):
    tolerance = 0.002 * len(sorted_amounts) + 1
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, QUANTILES.values()):
        min_rank = bisect_left(sorted_amounts, estimate) + 1
        max_rank = bisect_right(sorted_amounts, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_amounts)
            <= max_rank + tolerance
        )


def test_distinct_estimates(spark, data_dir):
    sql = """SELECT process_month, column_name, count(text), count(DISTINCT text)
             FROM ${ledger_cells} GROUP BY ALL"""
    exact = fetch(data_dir, expand_subqueries(sql))
    estimated = values(queries.approx_distinct_profile(spark, data_dir))
    assert {row[:3]: row[3] for row in estimated} == {
        row[:3]: approx_count(row[3]) for row in exact
    }


def test_active_customer_estimates(spark, data_dir):
    exact = fetch(
        data_dir,
        f"""WITH seen AS (
                SELECT DISTINCT company_id, process_month AS month, trim(customer_id, ' ') AS id
                FROM transaction_data WHERE {IS_VALID_MONTH} AND id <> ''
            )
            SELECT company_id, last, count(DISTINCT id) FILTER (month = last), count(DISTINCT id)
            FROM (SELECT DISTINCT company_id, month AS last FROM seen) JOIN seen USING (company_id)
            WHERE month BETWEEN last - 99 AND last
            GROUP BY ALL""",
    )
    estimated = values(approx_active_customers(spark, data_dir))
    assert {row[:2]: row[2:] for row in estimated} == {
        row[:2]: approx_count(row[2:]) for row in exact
    }


def test_amount_quantiles(spark, data_dir):
    exact = fetch(
        data_dir,
        """SELECT transaction_type, balance_currency_id, count(*), list_sort(list(amount_balance))
           FROM transaction_data WHERE amount_balance IS NOT NULL GROUP BY ALL""",
    )
    result = values(queries.approx_amount_quantiles(spark, data_dir))
    estimated = {row[:3]: row[3:] for row in result}
    assert set(estimated) == {row[:3] for row in exact}
    for *group, amounts in exact:
        assert_quantiles(estimated[tuple(group)], amounts)


def test_heavy_hitters(spark, data_dir):
    [(total,)] = fetch(data_dir, "SELECT count(*) FROM transaction_data")
    key_counts = fetch(
        data_dir,
        """SELECT name, value, count(*)
           FROM (UNPIVOT transaction_data
                 ON contract_number, policy_number, product_id, partner_id, account_id)
           GROUP BY ALL""",
    )
    exact = {row[:2]: row[2] for row in key_counts}
    estimated = {
        row[:2]: row[2] for row in values(queries.approx_heavy_keys(spark, data_dir))
    }
    assert {key for key, count in exact.items() if count >= 0.01 * total} <= set(
        estimated
    )
    for key, count in estimated.items():
        assert exact[key] >= 0.008 * total and abs(count - exact[key]) <= 0.002 * total


def test_sketches_stay_accurate_when_input_exceeds_capacity(spark):
    num_rows = 300_000
    df = spark.range(0, num_rows, 1, 6).selectExpr(
        "id",
        "if(id % 100 = 0, -1, id) AS key",
        "CAST(id * 0.01 AS decimal(18,2)) AS amount",
    )
    [(_, *estimates)] = values(sketches.estimate_quantiles(df, [], "amount", QUANTILES))
    assert_quantiles(estimates, [Decimal(cents) / 100 for cents in range(num_rows)])
    heavy_hitters = values(sketches.find_heavy_hitters(df, ["id", "key"]))
    assert heavy_hitters == [
        ("key", -1, pytest.approx(num_rows / 100, abs=0.002 * num_rows))
    ]
    distinct_counts_df = sketches.estimate_distinct_values(df.drop("key"), [])
    assert (
        values(distinct_counts_df, "distinct_estimate")
        == [(approx_count(num_rows),)] * 2
    )


def test_audit_sample_has_exact_size_and_is_unbiased_within_strata(spark, data_dir):
    lines = fetch(
        data_dir,
        f"""SELECT line_id, process_month, company_id, amount_balance,
                   count(*) OVER stratum AS size, (size + 99) // 100,
                   (row_number() OVER (stratum ORDER BY line_id) - 0.5) / size
            FROM (SELECT DISTINCT * FROM transaction_data WHERE {IS_VALID_MONTH})
            WINDOW stratum AS (PARTITION BY process_month, company_id)""",
    )
    percentile_ranks = {row[:6]: row[6] for row in lines}
    sample = values(queries.audit_sample(spark, data_dir))
    assert (
        len(set(sample))
        == len(sample)
        == sum({row[1:3]: row[5] for row in lines}.values())
    )
    assert mean(percentile_ranks[row] for row in sample) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(sample))
    )
