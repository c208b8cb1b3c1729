"""Read source tables stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.workspace import map_concurrently


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables, listing their files and inferring their schemas concurrently."""
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return dict(zip(names, read_tables(spark, data_dir, *names)))
