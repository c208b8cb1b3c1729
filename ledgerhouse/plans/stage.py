"""Load tables from the raw layer into the staging layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.sinks.folders import replace_folder
from ledgerhouse.sinks.month_stage import MonthStage
from ledgerhouse.sources.catalog import qualified_table_name
from ledgerhouse.storage import child_folder
from ledgerhouse.workspace import collect_distinct_values


def get_staged_table_name(raw_table: str) -> str:
    """Strip a raw table's layer prefix: ``latest_partner_info`` becomes ``partner_info``."""
    _, _, base_name = raw_table.partition("_")
    return base_name or raw_table


def stage_table(
    spark: SparkSession, database: str, table: str, output_location: str
) -> str:
    """Overwrite a table's staging folder with an exact copy of the table and return the path."""
    folder = child_folder(output_location, get_staged_table_name(table))
    replace_folder(spark.table(qualified_table_name(database, table)), folder)
    return folder


def stage_months(
    spark: SparkSession,
    database: str,
    table: str,
    month_column: str,
    output_location: str,
) -> MonthStage:
    """Overwrite the staged partitions for the months present in the source table."""
    stage = MonthStage(spark, output_location, get_staged_table_name(table))
    stage.replace_months(
        spark.table(qualified_table_name(database, table)), month_column
    )
    return stage


def stage_deliveries(
    stage: MonthStage, deliveries: DataFrame, month_column: str
) -> None:
    """Apply deliveries by ascending ``delivery_id``; each overwrites the months it contains."""
    for delivery_id in collect_distinct_values(deliveries, "delivery_id"):
        delivery = deliveries.filter(F.col("delivery_id") == delivery_id)
        stage.replace_months(delivery, month_column, load=f"delivery_{delivery_id}")
