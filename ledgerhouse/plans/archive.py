"""Read the snapshot archive, handling schema drift in column case, order and count."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import quoted
from ledgerhouse.functions.timestamps import timestamp_literal
from ledgerhouse.operators.conform import conform
from ledgerhouse.sinks.raw_layer import RawLayer
from ledgerhouse.workspace import (
    collect_control_rows,
    map_concurrently,
    create_small_dataframe,
)

_INVENTORY_SCHEMA = """
    table_name string, snapshot_at timestamp_ntz, row_count bigint, column_list string,
    null_cells bigint
"""
_SNAPSHOT_PATH_PATTERN = "(year=[^/]*/month=[^/]*/day=[^/]*/time=[^/]*)/[^/]*$"


def build_snapshot_inventory(raw_layer: RawLayer) -> DataFrame:
    """Return the row count, columns and null count of each snapshot.

    Counts are computed from the data files rather than taken from recorded metadata. Snapshots
    of the same table that share a schema are read in a single scan.
    """

    def profile_snapshots(schema_group: Row) -> DataFrame:
        reader = raw_layer.spark.read.schema(schema_group.columns).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*schema_group.folders)
        folder = F.regexp_extract(
            df.metadataColumn("_metadata")["file_path"], _SNAPSHOT_PATH_PATTERN, 1
        )
        timestamp_digits = F.left(F.regexp_replace("folder", "[^0-9]", ""), F.lit(14))
        non_null_count_sql = " + ".join(f"count({quoted(name)})" for name in df.columns)
        return (
            df.groupBy(folder.alias("folder"))
            .agg(
                F.count("*").alias("row_count"),
                F.expr(non_null_count_sql).alias("filled_cells"),
            )
            .select(
                F.lit(schema_group.table_name),
                F.to_timestamp_ntz(timestamp_digits, F.lit("yyyyMMddHHmmss")),
                "row_count",
                F.lit(",".join(df.columns)),
                F.col("row_count") * len(df.columns) - F.col("filled_cells"),
            )
        )

    folders = F.collect_list("folder").alias("folders")
    schema_groups = collect_control_rows(
        raw_layer.snapshots().groupBy("table_name", "columns").agg(folders), "layouts"
    )
    profile_dfs = map_concurrently(raw_layer.spark, profile_snapshots, schema_groups)
    return reduce(
        DataFrame.union,
        profile_dfs,
        create_small_dataframe(raw_layer.spark, [], _INVENTORY_SCHEMA),
    )


def restore_as_of(
    raw_layer: RawLayer, table_name: str, timestamps: Sequence[datetime], schema: str
) -> DataFrame:
    """Return the table as of each timestamp, with ``as_of``, ``run_id`` and the ``schema`` columns.

    Only the latest snapshot at or before each timestamp is read, and missing columns are filled
    with nulls. A timestamp before the first snapshot produces no rows.
    """
    restored_df = create_small_dataframe(
        raw_layer.spark, [], f"as_of timestamp_ntz, run_id bigint, {schema}"
    )
    for as_of in timestamps:
        if snapshot := raw_layer.last_snapshot(table_name, until=as_of):
            snapshot_df = conform(raw_layer.read(snapshot), schema)
            restored_df = restored_df.union(
                snapshot_df.select(
                    timestamp_literal(as_of), F.lit(snapshot.run_id), "*"
                )
            )
    return restored_df
