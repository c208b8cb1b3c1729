"""Fact table aggregations for dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.months import year_of
from ledgerhouse.operators.ranking import top_n_per_key

ROLLUP_LEVELS = ("process_year", "company_id", "branch_id", "account_code")


def create_risk_view(
    spark: SparkSession, view: str, fact_table: str, product_table: str
) -> None:
    """Create a view that aggregates the fact table by month, contract type and risk grade.

    The view is not materialized, so it reflects later publishes of either table.
    """
    spark.sql(f"""CREATE OR REPLACE VIEW {view} AS
            SELECT fact.process_month, fact.contract_type, product.risk_grade,
                   count(*) AS fact_rows,
                   count(DISTINCT fact.transaction_id) AS transaction_count,
                   count(DISTINCT fact.transaction_customer_id) AS customer_count,
                   sum(fact.amount_national) AS amount_national
            FROM {fact_table} AS fact
            LEFT JOIN {product_table} AS product ON fact.product_id = product.product_id
            GROUP BY ALL""")


def total_national_amount() -> Column:
    """Return ``amount_national`` multiplied by the row's ``fact_rows`` weight."""
    return (F.col("amount_national") * F.col("fact_rows")).cast("decimal(38,6)")


def build_rollup(weighted_fact: DataFrame) -> DataFrame:
    """Roll up debit, credit and net amounts; ``depth`` is a row's number of grouping levels.

    Input rows are weighted by ``fact_rows``. They are pre-aggregated at the finest grain so that
    the rollup does not replicate every input row once per level.
    """
    amount = total_national_amount()
    pre_aggregated = (
        weighted_fact.withColumn("process_year", year_of("process_month"))
        .groupBy(*ROLLUP_LEVELS)
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum(F.greatest(amount, F.lit(0))).alias("debit"),
            F.sum(F.least(amount, F.lit(0))).alias("credit"),
        )
    )
    return (
        pre_aggregated.rollup(*ROLLUP_LEVELS)
        .agg(
            (len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            *(F.sum(name).alias(name) for name in ("fact_rows", "debit", "credit")),
        )
        .select("depth", *ROLLUP_LEVELS, "fact_rows", "debit", "credit")
        .withColumn("net", F.col("debit") + F.col("credit"))
    )


def rank_customers(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by national amount for each company and year."""
    keys = ["process_year", "company_id"]
    customer_col = "transaction_customer_id"
    totals = (
        fact.filter(
            f"company_id IS NOT NULL AND amount_national IS NOT NULL AND {customer_col} <> ''"
        )
        .withColumn("process_year", year_of("process_month"))
        .groupBy(*keys, customer_col)
        .agg(
            F.sum("amount_national").alias("amount_national"),
            F.count_distinct("transaction_id").alias("transaction_count"),
        )
    )
    order_by = [F.desc("amount_national"), customer_col]
    return top_n_per_key(totals, keys, order_by, top_n, "customer_rank").select(
        *keys, "customer_rank", customer_col, "amount_national", "transaction_count"
    )
