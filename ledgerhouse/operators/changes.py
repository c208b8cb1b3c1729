"""Upserts between table versions and change tracking across snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in either version, with non-key columns in structs ``old``/``new``.

    A struct is null if the key is missing from that version. Rows that share a key within a
    version must be exact duplicates; partial aggregation deduplicates them before the only shuffle.
    """
    values = F.struct(*(name for name in old_df.columns if name not in keys))
    return (
        old_df.select(*keys, values.alias("old"))
        .unionByName(
            new_df.select(*keys, values.alias("new")), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            *(
                F.any_value(side, ignoreNulls=True).alias(side)
                for side in ("old", "new")
            )
        )
    )


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` upserted with ``source``, with each row's outcome in ``merge_action``.

    A source row overwrites the entire target row, including with nulls. Target rows with no match
    in the source are retained.
    """
    merge_action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "retained")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged")
        .otherwise("updated")
    )
    return (
        join_versions(target, source, keys)
        .withColumn("merged", F.coalesce("new", "old"))
        .select(*keys, "merged.*", merge_action.alias("merge_action"))
    )


def build_state_intervals(
    snapshots: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    snapshot_no_col: str,
) -> DataFrame:
    """Collapse consecutive snapshots with the same state into one row per key and interval.

    ``snapshots`` must have at most one row per key and snapshot, with consecutive snapshot numbers,
    so a key's window partition is bounded by the number of snapshots. The result has the keys,
    ``version_no``, the state columns, ``first_no``, ``last_no`` and ``is_followed``, which is true
    if the key is still present in the snapshot right after the interval.
    """
    key_window = Window.partitionBy(*keys).orderBy(snapshot_no_col)
    snapshot_no = F.col(snapshot_no_col)
    state = F.struct(*state_cols)
    is_consecutive = F.lag(snapshot_no).over(key_window).eqNullSafe(snapshot_no - 1)
    is_unchanged = F.lag(state).over(key_window).eqNullSafe(state)
    return (
        snapshots.withColumns(
            {
                "_opens": ~(is_consecutive & is_unchanged),
                "_stays": F.lead(snapshot_no)
                .over(key_window)
                .eqNullSafe(snapshot_no + 1),
            }
        )
        .withColumn("version_no", F.count_if("_opens").over(key_window).cast("int"))
        .groupBy(*keys, "version_no", *state_cols)
        .agg(
            F.min(snapshot_no).alias("first_no"),
            F.max(snapshot_no).alias("last_no"),
            F.every("_stays").alias("is_followed"),
        )
    )
