"""Full and dynamic partition overwrites of Snappy-compressed Parquet folders.

All writes use Spark's commit protocol, so failed or retried tasks never duplicate rows, and
rerunning an interrupted job repairs its partial output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhouse.storage import Storage
from ledgerhouse.workspace import create_small_dataframe

COMPRESSION = "snappy"


def replace_folder(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the entire contents of ``folder`` and nothing outside it."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, "overwrite", list(partition_by), COMPRESSION)


def replace_and_count(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> int:
    """Call :func:`replace_folder` and return the row count observed during the write.

    Partitioned writes are rebalanced to limit the number of files per partition.
    """
    observation = Observation()
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    replace_folder(
        output_df.observe(observation, F.count("*").alias("rows")), folder, partition_by
    )
    return observation.get["rows"]


def replace_partitions(
    df: DataFrame, folder: str, partition_by: Sequence[str], rebalance: bool = True
) -> None:
    """Overwrite the partitions present in ``df``, leaving all other partitions untouched.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks. It
    costs a shuffle, which can be skipped when writing only one or two partitions.
    """
    output_df = df.hint("rebalance", *partition_by) if rebalance else df
    writer = output_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder, "overwrite", list(partition_by), COMPRESSION)


def read_with_schema_of(written_df: DataFrame, folder: str) -> DataFrame:
    """Read a folder using the schema of the DataFrame that was written to it."""
    return written_df.sparkSession.read.schema(written_df.schema).parquet(folder)


def read_or_empty(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it does not exist."""
    if Storage(spark, folder).exists(folder):
        return spark.read.schema(schema).parquet(folder)
    return create_small_dataframe(spark, [], schema)


@dataclass(frozen=True)
class QuarantineSplit:
    """Valid and quarantined rows, each stored in its own folder."""

    good: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame, location: str, valid_partition: str = "validated"
) -> QuarantineSplit:
    """Split rows with ``violations`` from valid rows in a single pass, overwriting both outputs.

    Writes ``destination=<valid_partition>`` and ``destination=quarantine`` under ``location``.
    """
    destination = F.when(F.size("violations") > 0, "quarantine").otherwise(
        valid_partition
    )
    routed_df = df.withColumn("destination", destination)
    replace_folder(routed_df, location, ["destination"])
    stored_df = read_with_schema_of(routed_df, location)
    return QuarantineSplit(
        good=stored_df.filter(F.col("destination") == valid_partition).drop(
            "destination", "violations"
        ),
        quarantined=stored_df.filter(F.col("destination") == "quarantine").drop(
            "destination"
        ),
    )
