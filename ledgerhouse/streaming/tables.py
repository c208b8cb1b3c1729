"""Parquet tables with exactly-once batch writes whose cost scales with the batch size.

Duplicates and corrections can arrive arbitrarily late, so deduplication state can never expire. The
output table itself serves as that state, because a state store would grow into a second copy of it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators.conform import conform
from ledgerhouse.sinks.versions import CommitLog
from ledgerhouse.workspace import collect_control_rows, create_small_dataframe

# Number of layers compacted into one layer at the next level. Existing tables depend on this value.
FAN_IN = 4


@dataclass(frozen=True)
class LayeredTable:
    """A table that writes each batch as a layer (a folder) and merges layers by tiered compaction.

    After n batches there are O(log n) layers, and each row has been rewritten O(log n) times. The
    active layers depend only on n, so a compaction commits atomically with its batch.
    ``condense`` drops or aggregates superseded rows. It runs on both write and read, and its final
    result must not depend on how often it is applied or to which subsets of the rows.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()
    condense: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self) -> DataFrame:
        return self.condense(self._rows_of(self.layers()))

    def layers(self) -> list[str]:
        """Return the active layers. Layer L is stored in the subfolder ``layer=L``."""
        return _get_active_layers(self._commits.last()[0])

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata of the latest batch, including its ``batch_id``."""
        return self._commits.last()[1]

    def add(self, batch: DataFrame, batch_id: int, **metadata: Any) -> None:
        """Write a batch idempotently, skipping a replay of the last committed batch."""
        version, last_metadata = self._commits.last()
        if last_metadata.get("batch_id") == batch_id:
            return
        current_layers = set(_get_active_layers(version))
        next_layers = set(_get_active_layers(version + 1))
        [new_layer] = next_layers - current_layers
        merged_df = conform(batch, self.schema).unionByName(
            self._rows_of(sorted(current_layers - next_layers))
        )
        metadata["batch_id"] = batch_id
        self._commits.write(
            version + 1,
            self.condense(merged_df),
            f"layer={new_layer}",
            self.partition_by,
            **metadata,
        )

    def add_unseen(self, batch: DataFrame, batch_id: int, key: str) -> None:
        """Insert rows whose ``key`` is not in the table. Rows sharing a key must be exact duplicates.

        The lookup scans only the batch's partitions, each limited to the batch's key range in it.
        """
        bound_aggs = F.min(key).alias("lowest"), F.max(key).alias("highest")
        key_ranges = collect_control_rows(
            batch.groupBy(*self.partition_by).agg(*bound_aggs), "partitions in a batch"
        )
        range_predicates = (
            reduce(
                and_,
                (F.col(name) == key_range[name] for name in self.partition_by),
                F.col(key).between(key_range.lowest, key_range.highest),
            )
            for key_range in key_ranges
        )
        existing_keys_df = (
            self.read().filter(reduce(or_, range_predicates, F.lit(False))).select(key)
        )
        self.add(
            batch.dropDuplicates([key]).join(existing_keys_df, key, "left_anti"),
            batch_id,
        )

    @property
    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, self.folder)

    def _rows_of(self, layers: Sequence[str]) -> DataFrame:
        if not layers:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, layer string")
        folders = (f"{self.folder}/layer={layer}" for layer in layers)
        return conform(
            reader.option("basePath", self.folder).parquet(*folders), self.schema
        )


def _get_active_layers(num_batches: int) -> list[str]:
    """Return the active layers. Each base-``FAN_IN`` digit of ``num_batches`` is a level's layer count."""
    return [
        f"level{level}_{index}"
        for level in range(num_batches.bit_length())
        for index in range(num_batches // FAN_IN**level % FAN_IN)
    ]
