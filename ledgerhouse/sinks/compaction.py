"""Small-file compaction for partitioned catalog tables, safe for concurrent readers.

Each partition is rewritten to a new folder, its row count is validated, and its catalog location
is then updated. Readers that query the table by name see either the old files or the new ones,
never both or neither, and an interrupted job can safely be rerun. Nothing is deleted, since readers
may still be using the old files; :func:`find_superseded_folders` lists the folders to clean up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.errors import SchemaError, ValidationError
from ledgerhouse.functions.columns import quoted, unique_column_name, text_literal
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.sinks.folders import replace_folder
from ledgerhouse.sources.catalog import (
    is_plain_parquet,
    partition_columns,
    get_table_location,
)
from ledgerhouse.storage import Storage
from ledgerhouse.workspace import materialize, unique_name

TARGET_FILE_BYTES = 128 << 20
_GENERATION_PREFIX = "_compacted"


def compact_table(
    spark: SparkSession,
    table: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    partitions: str = "true",
    before_switch: Callable[[Row], None] | None = None,
) -> int:
    """Compact partitions whose files average under half the target size, and return their count.

    ``partitions`` is a predicate on the partition columns and must exclude partitions that are
    still being written to. ``before_switch`` is a fault injection hook, called with each
    partition's values before its location is updated.
    """
    keys = partition_columns(spark, table)
    if not (keys and is_plain_parquet(spark, table)):
        raise SchemaError(table, ["is not a partitioned table of plain Parquet files"])
    rewritten = set()
    # Compacted files compress better, so they may still be too small after one pass.
    while True:
        spark.catalog.refreshTable(table)
        rows = spark.table(table).filter(partitions)
        plan = materialize(
            get_partition_sizes(rows, keys)
            .filter(F.col("files") > F.ceil(F.col("bytes") * 2 / target_file_bytes))
            .withColumn("new_files", F.ceil(F.col("bytes") / target_file_bytes))
        )
        if plan.isEmpty():
            return len(rewritten)
        generation_folder = (
            f"{get_table_location(spark, table)}/{unique_name(_GENERATION_PREFIX)}"
        )
        replace_folder(_repartition_by_plan(rows, keys, plan), generation_folder, keys)
        new_sizes = get_partition_sizes(
            spark.read.schema(rows.schema).parquet(generation_folder), keys
        )
        new_counts = new_sizes.selectExpr(
            "partition", "row_count AS new_count", "folder AS new_folder"
        )
        for entry in (
            plan.join(new_counts, "partition", "left")
            .orderBy("partition")
            .toLocalIterator()
        ):
            if entry.new_count != entry.row_count:
                raise ValidationError(
                    f"compaction of {table}, {entry.partition}", ["row_count"]
                )
            if before_switch:
                before_switch(entry.partition)
            _set_partition_location(
                spark, table, entry.partition, unquote(entry.new_folder)
            )
            rewritten.add(entry.partition)


def get_partition_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(partition, files, bytes, row_count, folder)`` for a file-backed DataFrame.

    Partition values are cast to strings.
    """
    metadata = rows.metadataColumn("_metadata")
    return (
        rows.groupBy(
            _partition(keys).alias("partition"),
            metadata["file_path"].alias("path"),
            metadata["file_size"].alias("size"),
        )
        .count()
        .groupBy("partition")
        .agg(
            F.count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.sum("count").alias("row_count"),
            F.regexp_extract(F.max("path"), "(.*)/", 1).alias("folder"),
        )
    )


def find_superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List folders whose partition is now read from a different location.

    These were replaced by compaction or orphaned by interrupted runs. Paths are relative to the
    table location.
    """
    location = get_table_location(spark, table)
    depth = len(partition_columns(spark, table))

    def parse_folder(folder: str) -> tuple[str, str]:
        """Return a folder's partition path and generation prefix (empty if it has none)."""
        parent, *segments = folder.split("/")[-depth - 1 :]
        return "/".join(segments), (
            f"{parent}/" if parent.startswith(_GENERATION_PREFIX) else ""
        )

    files = spark.table(table).inputFiles()
    active_generations = dict(
        parse_folder(unquote(file).rpartition("/")[0]) for file in files
    )
    storage = Storage(spark, location)
    partition_glob = "/".join(["*=*"] * depth)
    return [
        generation + partition
        for parent in (location, f"{location}/{_GENERATION_PREFIX}_*")
        for partition, generation in map(
            parse_folder, storage.glob(f"{parent}/{partition_glob}")
        )
        if active_generations.get(partition, generation) != generation
    ]


def _partition(keys: Sequence[str]) -> Column:
    return F.struct(*(F.col(quoted(key)).cast("string").alias(key) for key in keys))


def _repartition_by_plan(
    rows: DataFrame, keys: Sequence[str], plan: DataFrame
) -> DataFrame:
    """Select the planned partitions and salt their rows evenly into one bucket per output file."""
    partition_col, file_count_col, salt_col = (
        unique_column_name(name, rows) for name in ("_partition", "_files", "_lot")
    )
    partition_values = plan.agg(
        *(F.collect_set(F.col("partition")[key]) for key in keys)
    ).first()
    for key, values in zip(keys, partition_values):
        rows = rows.filter(
            F.col(quoted(key)).cast("string").isin(values) | F.isnull(quoted(key))
        )
    metadata = rows.metadataColumn("_metadata")
    salted_df = rows.withColumns(
        {
            partition_col: _partition(keys),
            salt_col: F.xxhash64(metadata["file_path"], metadata["row_index"]),
        }
    )
    file_counts = plan.select("partition", "new_files").toDF(
        partition_col, file_count_col
    )
    return (
        skew_safe_join(salted_df, file_counts, [partition_col])
        .repartition(partition_col, F.pmod(salt_col, file_count_col))
        .drop(partition_col, file_count_col, salt_col)
    )


def _set_partition_location(
    spark: SparkSession, table: str, partition: Row, folder: str
) -> None:
    spec = ", ".join(
        f"{quoted(key)} = {text_literal('__HIVE_DEFAULT_PARTITION__' if value is None else value)}"
        for key, value in partition.asDict().items()
    )
    spark.sql(
        f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {text_literal(folder)}"
    )
