"""A star schema that links each ledger line to exactly one contract by a stable surrogate key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import all_not_null
from ledgerhouse.functions.months import is_valid_month
from ledgerhouse.ledger import (
    CONTRACT_KEY,
    ORIGINAL_KEY,
    filter_valid_months,
    with_effective_key,
)
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.operators.ordered import with_row_numbers
from ledgerhouse.sinks.folders import replace_folder
from ledgerhouse.sinks.warehouse import replace_table_partitions

UNKNOWN_MEMBER = 0


@dataclass(frozen=True)
class StarSchema:
    """The catalog tables ``dimension`` and ``lines``, joined on the surrogate key ``contract_sk``.

    ``member_kind`` is ``listed``, ``inferred`` (from a ledger line) or ``unknown`` (the single
    member for all incomplete keys). Each load writes its new members to one new partition, keyed
    by ``first_sk``, so they become visible together and existing members are never rewritten.
    """

    spark: SparkSession
    dimension: str
    lines: str

    def open_with(self, contracts: DataFrame) -> None:
        """Initialize a missing or empty dimension from ``contracts``, whose keys start at 1."""
        if (
            self.spark.catalog.tableExists(self.dimension)
            and not self._members().isEmpty()
        ):
            return
        unknown = self.spark.sql(
            f"SELECT {UNKNOWN_MEMBER}L contract_sk, 'unknown' member_kind"
        )
        listed = contracts.withColumn("member_kind", F.lit("listed"))
        self._add(listed.unionByName(unknown, allowMissingColumns=True), UNKNOWN_MEMBER)

    def load(self, ledger: DataFrame) -> None:
        """Infer missing contracts from lines with a valid month, then overwrite those months.

        Lines are deduplicated and stored with ``contract_sk`` in place of their natural keys. The
        load is idempotent, even after an interruption.
        """
        valid_lines = with_effective_key(filter_valid_months(ledger)).drop(
            *ORIGINAL_KEY
        )
        keys = (
            valid_lines.select(*CONTRACT_KEY)
            .filter(all_not_null(CONTRACT_KEY))
            .distinct()
        )
        unmatched_keys = keys.join(self._members(), list(CONTRACT_KEY), "left_anti")
        max_sk = self._members().agg(F.max("contract_sk")).first()[0]
        inferred = with_row_numbers(
            unmatched_keys, CONTRACT_KEY, "contract_sk"
        ).withColumns(
            {
                "contract_sk": F.col("contract_sk") + max_sk,
                "member_kind": F.lit("inferred"),
            }
        )
        self._add(self._members().limit(0).unionByName(inferred, True), max_sk + 1)

        sk_lookup = self._members().select(*CONTRACT_KEY, "contract_sk")
        joined = skew_safe_join(valid_lines, sk_lookup, CONTRACT_KEY, "left").drop(
            *CONTRACT_KEY
        )
        deduplicated = joined.fillna({"contract_sk": UNKNOWN_MEMBER}).distinct()
        replace_table_partitions(deduplicated, self.lines, ["process_month"])

    def joined(self) -> DataFrame:
        """Return all stored lines joined to the contract dimension."""
        return skew_safe_join(
            self.spark.table(self.lines), self._members(), ["contract_sk"]
        )

    def _members(self) -> DataFrame:
        return self.spark.table(self.dimension).drop("first_sk")

    def _add(self, members: DataFrame, first_sk: int) -> None:
        partition_df = members.withColumn("first_sk", F.lit(first_sk).cast("bigint"))
        replace_table_partitions(partition_df, self.dimension, ["first_sk"])


def quarantine_invalid_months(ledger: DataFrame, folder: str) -> None:
    """Write the distinct lines with an invalid month, which loads skip, to ``folder``."""
    replace_folder(ledger.filter(~is_valid_month("process_month")).distinct(), folder)
