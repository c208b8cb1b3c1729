"""Order-dependent calculations over groups of any size.

A window function processes a whole group in one task, which fails when one contract, table or job
has a third of the rows. These operators range-partition the rows evenly by (group, order), so a
large group spans many partitions. Each partition is scanned independently, and a group's aggregates
over preceding partitions are merged in from a table with at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import as_column
from ledgerhouse.workspace import collect_control_rows, materialize

_PARTITION_ID_COLUMN = "_slice"
# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results over two row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a cumulative sum that treats nulls as 0."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Define a cumulative count of all rows, or of those that satisfy ``condition``."""
    return running_sum(F.lit(1) if condition is None else condition.cast("int"))


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.min, F.least)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    *,
    include_current: bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group of ``keys``; ``order_cols`` must be unique in each group."""
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            _PARTITION_ID_COLUMN, F.spark_partition_id()
        )
    )
    local_window = (
        Window.partitionBy(_PARTITION_ID_COLUMN, *keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    local_aggs = partitioned.withColumns(
        {
            name: agg.aggregate(agg.value).over(local_window)
            for name, agg in aggregates.items()
        }
    ).alias("local")
    # Only a partition's first group can start earlier, so at most one row each is broadcast.
    preceding_aggs = F.broadcast(
        _aggregate_preceding_partitions(partitioned, keys, aggregates)
    ).alias("carried")
    join_conditions = [
        F.col(f"local.{key}").eqNullSafe(F.col(f"carried.{key}"))
        for key in (_PARTITION_ID_COLUMN, *keys)
    ]
    return local_aggs.join(preceding_aggs, join_conditions, "left").select(
        *(f"local.{name}" for name in df.columns),
        *(
            agg.merge(F.col(f"carried.{name}"), F.col(f"local.{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _aggregate_preceding_partitions(
    df: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each group that continues into a partition, aggregate its rows in all preceding ones."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(_PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(_PARTITION_ID_COLUMN, *keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            _PARTITION_ID_COLUMN,
            *keys,
            F.count("*").over(preceding).alias("_earlier_slices"),
            *(
                agg.aggregate(name).over(preceding).alias(name)
                for name, agg in aggregates.items()
            ),
        )
        .filter("_earlier_slices > 0")
    )


def with_row_numbers(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers from 1, sorted by ``order_cols``, which must be unique."""
    row_offset = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    partitioned = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {_PARTITION_ID_COLUMN: F.spark_partition_id(), output_col: row_offset}
        )
    )
    sizes = dict(
        collect_control_rows(
            partitioned.groupBy(_PARTITION_ID_COLUMN).count(), "slices"
        )
    )
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_start = F.expr(
        f"array({', '.join(f'{start}L' for start in starts)})[{_PARTITION_ID_COLUMN}]"
    )
    return partitioned.withColumn(output_col, partition_start + F.col(output_col)).drop(
        _PARTITION_ID_COLUMN
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the key's latest history row at or before each row's time, as the struct ``output_col``.

    Both inputs must have ``keys`` and ``time_col``. The struct contains ``time_col`` and the other
    history columns, whose greatest values break ties; it is null if there is no match. The inputs
    are unioned and scanned once in order, which avoids generating candidate pairs.
    """
    value_cols = [name for name in history.columns if name not in (*keys, time_col)]
    entries = history.groupBy(*keys, time_col).agg(
        F.max(F.struct(time_col, *value_cols)).alias("_entry")
    )
    probes = df.select(*keys, time_col, F.struct(*df.columns).alias("_row"))
    combined = entries.unionByName(probes, allowMissingColumns=True)
    order_cols = [time_col, F.asc_nulls_first("_row")]
    return (
        with_running_aggregates(
            combined, keys, order_cols, _latest=running_max("_entry")
        )
        .filter("_row IS NOT NULL")
        .select("_row.*", F.col("_latest").alias(output_col))
    )
