"""Data quality checks over a directory of source tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.analytics.contracts import union_contracts
from ledgerhouse.analytics.fact import ACCOUNT_KEY, FACT_TABLES, FactSources
from ledgerhouse.ledger import (
    CONTRACT_KEY,
    deduplicate_lines,
    filter_valid_months,
    with_effective_key,
)
from ledgerhouse.operators.sampling import stratified_sample
from ledgerhouse.quality import (
    cells,
    completeness,
    fact_audit,
    keys,
    postings,
    profiles,
    reloads,
    rules,
    schemas,
    sketches,
    terms,
)
from ledgerhouse.sinks.folders import write_with_quarantine
from ledgerhouse.sources.recordings import Recording
from ledgerhouse.sources.tables import read_table, read_tables, read_tables_by_name
from ledgerhouse.workspace import new_folder

REQUIRED_COLUMNS = (
    "process_month",
    "account_id",
    "account_version",
    "balance_currency_id",
    "amount_balance",
)
UNIQUE_KEYS = {
    "transaction_data": ("line_id",),
    "account_info": ACCOUNT_KEY,
    "exchange_rates": ("rate_month", "currency_id"),
    "customer_data": CONTRACT_KEY,
    "special_customer_data": CONTRACT_KEY,
    "partner_info": CONTRACT_KEY,
}


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_data")


def _read_ledger_and_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "transaction_data", "transaction_reloads")


def _union_with_labels(label_col: str, results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results, prepending a ``label_col`` column that holds each result's name."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in results.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored tables against their catalog schemas for missing, extra and retyped columns."""
    tables = read_tables_by_name(
        spark, data_dir, *FACT_TABLES, "product_info", "catalog_columns"
    )
    catalog_columns = tables.pop("catalog_columns")
    return schemas.compare_schemas(tables, catalog_columns)


def result_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extraction runs whose columns drifted from the catalog."""
    return schemas.detect_result_column_drift(Recording.read(spark, data_dir))


def type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer catalog types from all extracted values."""
    return cells.infer_types(Recording.read(spark, data_dir))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that become null when cast, per run and column."""
    return cells.count_cast_failures(Recording.read(spark, data_dir))


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered month's row count to the version it would replace."""
    return completeness.compare_row_counts(
        *_read_ledger_and_deliveries(spark, data_dir)
    )


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blanks in every ledger column by month."""
    return completeness.count_nulls(
        _read_ledger(spark, data_dir), ["process_month"], REQUIRED_COLUMNS
    )


def rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business rule violations per company."""
    ledger = _read_ledger(spark, data_dir)
    return rules.summarise_violations(
        ledger, rules.ledger_rules(), ["company_id"], "line_id"
    )


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined rows separately; return each row's destination and violations."""
    checked_df = rules.with_violations(
        _read_ledger(spark, data_dir), rules.ledger_rules()
    )
    split = write_with_quarantine(checked_df, new_folder(spark, "checked"))
    outputs = {
        "validated": split.good.withColumn("violations", F.lit("")),
        "quarantine": split.quarantined.withColumn(
            "violations", F.array_join("violations", ",")
        ),
    }
    return _union_with_labels("destination", outputs).select(
        "line_id", "process_month", "destination", "violations"
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the ledger and its lookup tables."""
    tables = read_tables_by_name(spark, data_dir, *UNIQUE_KEYS)
    return _union_with_labels(
        "table_name",
        {
            name: keys.find_duplicate_keys(tables[name], key)
            for name, key in UNIQUE_KEYS.items()
        },
    )


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows with no matching account, currency, product or contract, per month."""
    *fact_tables, products = read_tables(spark, data_dir, *FACT_TABLES, "product_info")
    sources = FactSources(*fact_tables)
    currencies = sources.rates.selectExpr("currency_id AS balance_currency_id")
    contracts = union_contracts(sources.regular_contracts, sources.special_contracts)
    foreign_keys = {
        "account": (sources.accounts, ACCOUNT_KEY),
        "currency": (currencies, ["balance_currency_id"]),
        "product": (products, ["product_id"]),
        "contract": (contracts, CONTRACT_KEY),
    }
    ledger = with_effective_key(sources.ledger)
    orphan_counts = {
        name: keys.count_orphans(ledger, reference_df, key, ["process_month"])
        for name, (reference_df, key) in foreign_keys.items()
    }
    return _union_with_labels("link_name", orphan_counts).select(
        "process_month",
        "link_name",
        "checked_rows",
        "null_key_rows",
        "orphan_rows",
        "orphan_keys",
    )


def rate_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every ledger month and currency has a current and a prior exchange rate."""
    tables = read_tables(spark, data_dir, "transaction_data", "exchange_rates")
    return fact_audit.check_rate_coverage(*tables)


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger to the fact table, counting loaded rows and dropped rows by reason."""
    tables = read_tables(
        spark, data_dir, "transaction_data", "account_info", "exchange_rates"
    )
    return fact_audit.reconcile_with_fact(*tables)


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts that cause join fan-out in the fact table, with the overstated amount."""
    return fact_audit.audit_fanout(FactSources.from_folder(spark, data_dir))


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added, removed or changed in reloaded months."""
    return reloads.diff_reloaded_months(*_read_ledger_and_deliveries(spark, data_dir))


def month_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each month's content to detect deliveries with no changes."""
    return reloads.fingerprint_months(*_read_ledger_and_deliveries(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every ledger column."""
    return profiles.profile_columns(_read_ledger(spark, data_dir))


def text_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for strings that would exceed the warehouse column widths."""
    table_names = ("transaction_data", "customer_data", "product_info")
    tables = read_tables_by_name(spark, data_dir, *table_names)
    return _union_with_labels(
        "table_name",
        {name: profiles.measure_text_widths(df) for name, df in tables.items()},
    )


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that were probably entered twice under different transactions."""
    return postings.find_double_postings(_read_ledger(spark, data_dir))


def reversed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of offsetting lines with the reversal timestamp."""
    return postings.pair_reversals(_read_ledger(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that are unusually large for their transaction type and currency."""
    return postings.find_amount_outliers(_read_ledger(spark, data_dir))


def out_of_term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines booked in a month not covered by any term of their contract."""
    table_names = ("transaction_data", "customer_data", "special_customer_data")
    return postings.find_out_of_term_postings(
        *read_tables(spark, data_dir, *table_names)
    )


def term_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps and gaps between the terms of each contract."""
    tables = read_tables(spark, data_dir, "customer_data", "special_customer_data")
    return terms.find_term_conflicts(*tables)


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 1% of lines, stratified by month and company and deterministic for a given seed."""
    strata = ["process_month", "company_id"]
    lines = deduplicate_lines(
        filter_valid_months(_read_ledger(spark, data_dir)), *strata, "amount_balance"
    )
    return stratified_sample(
        lines, strata, "line_id", one_in=100, seed=seed
    ).withColumnsRenamed(
        {"stratum_size": "stratum_lines", "sample_size": "sample_lines"}
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every ledger column per month."""
    return sketches.estimate_distinct_values(
        _read_ledger(spark, data_dir), ["process_month"]
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per transaction type and currency, to set validation ranges."""
    return sketches.estimate_quantiles(
        _read_ledger(spark, data_dir),
        ["transaction_type", "balance_currency_id"],
        "amount_balance",
        {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99},
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ledger's heavy hitters among contracts, policies, products, partners and accounts."""
    columns = [
        "contract_number",
        "policy_number",
        "product_id",
        "partner_id",
        "account_id",
    ]
    return sketches.find_heavy_hitters(_read_ledger(spark, data_dir), columns)
