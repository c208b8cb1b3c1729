"""A staging table partitioned by month, so that each month can be overwritten independently."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhouse.errors import ConfigurationError, SchemaError
from ledgerhouse.functions.columns import quoted
from ledgerhouse.functions.months import is_valid_month, month_digits, year_of
from ledgerhouse.sinks.folders import read_or_empty, replace_folder, replace_partitions
from ledgerhouse.sources.catalog import register_folder
from ledgerhouse.storage import Storage, child_folder
from ledgerhouse.workspace import collect_distinct_values

PARTITION_COLUMNS = ("staged_as", "year", "month")
_VALID, _NONE = "valid", "none"


def with_partition_columns(df: DataFrame, month_column: str, load: str) -> DataFrame:
    """Add the ``PARTITION_COLUMNS`` that determine each row's ``MonthStage`` partition."""
    if not re.fullmatch(r"[\w-]+", load):
        raise ConfigurationError(f"{load!r} cannot name a load")
    if conflicts := [name for name in df.columns if name.lower() in PARTITION_COLUMNS]:
        raise SchemaError(
            "month stage", [f"column {name} would hide a folder" for name in conflicts]
        )
    month = F.col(quoted(month_column)).try_cast("int")
    is_valid = is_valid_month(month)
    return df.withColumns(
        {
            "staged_as": F.when(is_valid, _VALID).otherwise(f"rejected_{load}"),
            "year": F.when(is_valid, year_of(month).cast("string")).otherwise(_NONE),
            "month": F.when(is_valid, month_digits(month)).otherwise(_NONE),
        }
    )


def get_valid_months(df: DataFrame, month_column: str) -> list[int]:
    """Return the distinct valid months in ``df``, whose partitions a load would overwrite."""
    months_df = df.select(F.col(quoted(month_column)).try_cast("int").alias("month"))
    return collect_distinct_values(months_df.filter(is_valid_month("month")), "month")


def month_partition_filter(months: list[int]) -> Column:
    """Return a partition-pruning filter that restricts staged rows to ``months``."""
    return F.expr("year * 100 + int(month)").isin(months)


def partition_label() -> Column:
    """A row's ``FOLDER_COLUMNS`` as a name like ``year=2021/month=03`` or ``rejected``."""
    month_path = F.concat(F.lit("year="), "year", F.lit("/month="), "month")
    return F.when(F.col("staged_as") == _VALID, month_path).otherwise("rejected")


@dataclass(frozen=True)
class MonthStage:
    """A month-partitioned staging table with this layout under ``<location>/<name>``::

        staged_as=valid/year=2021/month=03/               the staged table
        staged_as=rejected_<load>/year=none/month=none/   a load's rows without a valid month

    Valid and rejected rows share one partitioned write, so a load scans its source only once.
    """

    spark: SparkSession
    location: str
    name: str

    @property
    def folder(self) -> str:
        return child_folder(self.location, self.name)

    @property
    def table_folder(self) -> str:
        return f"{self.folder}/staged_as={_VALID}"

    def replace_months(
        self,
        df: DataFrame,
        month_column: str,
        load: str = "full",
        rebalance: bool = True,
    ) -> None:
        """Overwrite every month partition present in ``df``, regardless of its row count.

        Rejected rows overwrite those of a previous load with the same name. Disable ``rebalance``
        to skip the shuffle when the input is already partitioned by month.
        """
        staged_df = with_partition_columns(df, month_column, load)
        rejected_path = (
            f"{self.folder}/staged_as=rejected_{load}/year={_NONE}/month={_NONE}"
        )
        if Storage(self.spark, rejected_path).exists(rejected_path):
            replace_folder(df.limit(0), rejected_path)
        replace_partitions(staged_df, self.folder, PARTITION_COLUMNS, rebalance)

    def read(self, schema: StructType) -> DataFrame:
        """Read valid rows with the columns of ``schema``, then ``year`` and two-digit ``month``."""
        partition_schema = StructType().add("year", "integer").add("month", "string")
        return read_or_empty(
            self.spark, self.table_folder, StructType([*schema, *partition_schema])
        )

    def read_by_folder(self, schema: StructType) -> DataFrame:
        """Read both valid and rejected rows, with the partition label in a ``folder`` column."""
        partition_schema = StructType.fromDDL(
            ", ".join(f"{name} string" for name in PARTITION_COLUMNS)
        )
        staged_df = read_or_empty(
            self.spark, self.folder, StructType([*schema, *partition_schema])
        )
        return staged_df.select(
            partition_label().alias("folder"), *map(quoted, schema.names)
        )

    def months(self) -> list[int]:
        """List the months that have a partition folder."""
        paths = Storage(self.spark, self.folder).glob(
            f"{self.table_folder}/year=*/month=*"
        )
        return [int(re.sub(r".*year=(\d+)/month=", r"\1", path)) for path in paths]

    def register(self, database: str, schema: StructType) -> str:
        """Register or refresh the stage as a catalog table, using ``schema`` if it is empty."""
        fallback_schema = None if self.months() else self.read(schema).schema
        return register_folder(
            self.spark,
            database,
            self.name,
            self.table_folder,
            ("year", "month"),
            fallback_schema,
        )
