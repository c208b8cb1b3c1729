"""Ledger fact table: reported accounts in national currency, by effective contract key.

The ledger is shuffled once, for an aggregation whose key includes the transaction and so is not
skewed. Accounts and rates are joined as stored, so Spark can estimate their size and broadcast
them. The contract tables grow with the business, so they are joined after the aggregation, using a
salted join that handles hot keys on either side. Fan-out from duplicate contract records and
partners is applied last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.analytics.contracts import count_contract_matches, count_contract_terms
from ledgerhouse.functions.months import is_valid_month, previous_month
from ledgerhouse.ledger import CONTRACT_KEY, OWN_CONTRACT_NATURES, with_effective_key
from ledgerhouse.operators.joins import salted_left_join, repeat_rows, skew_safe_join
from ledgerhouse.sources.catalog import qualified_table_name
from ledgerhouse.sources.tables import read_tables

# The account codes that are reported; all others are internal.
REPORTED_ACCOUNT_CODES = (
    1602,
    1604,
    1701,
    1703,
    1706,
    1710,
    2121,
    2125,
    3410,
    5102,
    5104,
    5108,
    5111,
    5201,
    5207,
    5209,
    5301,
    5310,
    5311,
    5312,
    5402,
    5404,
    6102,
    6104,
    6108,
    6111,
    6302,
    6304,
    6402,
    6404,
    6414,
    6415,
    6416,
    6417,
)

ACCOUNT_KEY = ("account_id", "account_version")
FACT_GRAIN = (
    "account_code",
    "transaction_type",
    "payment_method",
    "is_capital",
    "transaction_id",
    "policy_number",
    "process_month",
    "transaction_nature",
    "customer_type",
    "process_number",
    *CONTRACT_KEY,
    "country_id",
    "transaction_customer_id",
    "product_id",
    "product_number",
    "product_year",
    "category_id",
    "subcategory_id",
    "currency_id",
    "claim_number",
    "partner_id",
)
FACT_VALUES = (
    "amount_tech",
    "amount_national",
    "contract_type",
    "start_date",
    "end_date",
)
FACT_COLUMNS = (*FACT_GRAIN, *FACT_VALUES)
FACT_TABLES = (
    "transaction_data",
    "account_info",
    "exchange_rates",
    "customer_data",
    "special_customer_data",
    "partner_info",
)


@dataclass(frozen=True)
class FactRules:
    """Accounting rules for the fact table. The defaults are the rules currently in effect."""

    reported_codes: tuple[int, ...] = REPORTED_ACCOUNT_CODES
    # Codes converted at the prior month's rate, and codes already in national currency.
    prior_rate_codes: tuple[int, ...] = (1706, 2125, 3410)
    national_codes: tuple[int, ...] = (5201, 5207, 5209)
    # After the cutoff month, only these codes and (code, transaction type) pairs are reported.
    cutoff_month: int = 202201
    codes_after_cutoff: tuple[int, ...] = (2125, 3410, 5201, 5207, 5209)
    code_types_after_cutoff: tuple[tuple[int, int], ...] = ((1706, 6),)
    own_contract_natures: tuple[str, ...] = OWN_CONTRACT_NATURES

    def is_reported(self) -> Column:
        return F.col("account_code").isin(*self.reported_codes)

    def survives_cutoff(self) -> Column:
        code = F.col("account_code")
        condition = (F.col("process_month") <= self.cutoff_month) | code.isin(
            *self.codes_after_cutoff
        )
        for allowed_code, allowed_type in self.code_types_after_cutoff:
            condition |= (code == allowed_code) & (
                F.col("transaction_type") == allowed_type
            )
        return condition

    def by_rate_basis(
        self, prior: Column | str, unconverted: Column | str, current: Column | str
    ) -> Column:
        """Select one of three values based on the exchange rate basis of the line's account."""
        code = F.col("account_code")
        return (
            F.when(code.isin(*self.prior_rate_codes), prior)
            .when(code.isin(*self.national_codes), unconverted)
            .otherwise(current)
        )


@dataclass(frozen=True)
class FactSources:
    """Source tables for the fact table, in ``FACT_TABLES`` order."""

    ledger: DataFrame
    accounts: DataFrame
    rates: DataFrame
    regular_contracts: DataFrame
    special_contracts: DataFrame
    partners: DataFrame

    @property
    def contract_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.regular_contracts, self.special_contracts, self.partners

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> FactSources:
        return cls(*read_tables(spark, data_dir, *FACT_TABLES))

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> FactSources:
        return cls(
            *(
                spark.table(qualified_table_name(database, table))
                for table in FACT_TABLES
            )
        )

    def fact_of(self, ledger: DataFrame) -> DataFrame:
        """Build the fact table for ``ledger`` using these accounts, rates and contracts."""
        return build_ledger_fact(replace(self, ledger=ledger))


def convert_to_national_currency(
    ledger: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    rules: FactRules = FactRules(),
) -> DataFrame:
    """Filter the ledger to reported lines and convert their amounts to national currency.

    Adds ``account_code``, ``rate_basis``, ``rate_used`` and ``amount_national``. A line needs rate
    rows for both its month and the prior month, whichever it uses. Duplicate accounts or rates
    cause join fan-out; the quality checks report both effects. ``ledger`` may be a stream.
    """

    def alias_rates(month_col: str, rate_col: str) -> DataFrame:
        return rates.selectExpr(
            "currency_id AS balance_currency_id",
            f"rate_month AS {month_col}",
            f"exchange_rate AS {rate_col}",
        )

    reported_accounts = accounts.filter(rules.is_reported()).select(
        *ACCOUNT_KEY, "account_code"
    )
    identity_rate = F.lit(1).cast(rates.schema["exchange_rate"].dataType)
    rate_used = rules.by_rate_basis(
        F.col("prior_rate"), identity_rate, F.col("current_rate")
    )
    return (
        ledger.filter(is_valid_month("process_month"))
        .join(reported_accounts, list(ACCOUNT_KEY))
        .filter(rules.survives_cutoff())
        .withColumn("prior_month", previous_month("process_month"))
        .join(
            alias_rates("process_month", "current_rate"),
            ["balance_currency_id", "process_month"],
        )
        .join(
            alias_rates("prior_month", "prior_rate"),
            ["balance_currency_id", "prior_month"],
        )
        .select(
            *ledger.columns,
            "account_code",
            rules.by_rate_basis("prior", "none", "current").alias("rate_basis"),
            rate_used.alias("rate_used"),
            (F.col("amount_balance") * rate_used).alias("amount_national"),
        )
    )


def fact_groups(
    sources: FactSources,
    rules: FactRules = FactRules(),
    grain: Sequence[str] = FACT_GRAIN,
) -> DataFrame:
    """Aggregate converted ledger lines to the fact grain, before the contract join."""
    keyed_ledger = with_effective_key(sources.ledger, rules.own_contract_natures)
    return (
        convert_to_national_currency(
            keyed_ledger, sources.accounts, sources.rates, rules
        )
        .withColumn("transaction_customer_id", F.trim("customer_id"))
        .groupBy(*grain)
        .agg(
            F.sum("amount_tech").cast("decimal(38,2)").alias("amount_tech"),
            F.sum("amount_national").cast("decimal(38,6)").alias("amount_national"),
        )
    )


def build_ledger_fact(
    sources: FactSources,
    rules: FactRules = FactRules(),
    grain: Sequence[str] = FACT_GRAIN,
) -> DataFrame:
    """Build the fact table, repeating each group once per matching contract record and partner.

    Unmatched groups appear once. Any ``grain`` that includes the contract key gives the same
    totals. A finer grain can build the facts for several batches in one pass.
    """
    terms = count_contract_terms(*sources.contract_tables).withColumnRenamed(
        "customer_type", "contract_type"
    )
    joined = salted_left_join(fact_groups(sources, rules, grain), terms, CONTRACT_KEY)
    return repeat_rows(joined, "copies").select(*grain, *FACT_VALUES)


def build_weighted_fact(
    sources: FactSources,
    rules: FactRules = FactRules(),
    grain: Sequence[str] = FACT_GRAIN,
) -> DataFrame:
    """Return one row per group, with its :func:`build_ledger_fact` row count as ``fact_rows``.

    Reports multiply by this weight instead of exploding the rows. A coarser ``grain`` that still
    includes the contract key also avoids most of the shuffle.
    """
    match_counts = count_contract_matches(*sources.contract_tables).filter(
        "match_count > 1"
    )
    groups = fact_groups(sources, rules, grain)
    return skew_safe_join(groups, match_counts, CONTRACT_KEY, "left").selectExpr(
        *groups.columns, "coalesce(match_count, 1) AS fact_rows"
    )
