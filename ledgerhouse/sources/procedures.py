"""Read from stored procedures, the only access the source database allows.

Procedures do not support predicate pushdown or partitioned reads. Reads are instead parallelized
across calls, with one call per argument value (for example, per month).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.errors import ConfigurationError, SchemaError, SourceError
from ledgerhouse.functions.columns import quoted
from ledgerhouse.sources import procedure_client
from ledgerhouse.sources.procedure_client import (
    FETCHED_SCHEMA,
    ROW_OFFSET_BITS,
    Procedure,
    fetch_results,
)
from ledgerhouse.workspace import collect_control_rows, materialize_with_metrics

# Pickle the client module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(procedure_client)


@dataclass(frozen=True)
class ProcedureResult:
    """A full result set. ``rows`` has ``cells`` and a ``row_id`` that increases in fetch order."""

    column_names: Sequence[str]
    rows: DataFrame
    row_count: int

    @property
    def is_empty(self) -> bool:
        return not (self.column_names and self.row_count)

    def as_text(self, *passthrough_cols: str) -> DataFrame:
        """Select ``passthrough_cols`` followed by one string column per result column.

        Source column names are preserved and missing cells are null. Raises ``SchemaError`` on
        duplicate column names (case-insensitive).
        """
        counts = Counter(name.lower() for name in self.column_names)
        errors = [
            f"column {name} is repeated" for name, count in counts.items() if count > 1
        ]
        if errors:
            raise SchemaError("procedure result", errors)
        exprs = (
            f"get(cells, {i}) AS {quoted(name)}"
            for i, name in enumerate(self.column_names)
        )
        return self.rows.selectExpr(*passthrough_cols, *exprs)

    def rows_by_call(self) -> dict[int, int]:
        """Return the row count of each non-empty call, keyed by its argument list index."""
        counts_df = self.rows.groupBy(F.shiftright("row_id", ROW_OFFSET_BITS)).count()
        return dict(collect_control_rows(counts_df, "calls"))


@dataclass(frozen=True)
class ProcedureCall:
    """A single procedure run. ``fetch`` returns its result or raises ``SourceError``."""

    run_id: int
    call_text: str
    started_at: datetime
    fetch: Callable[[], ProcedureResult]


def call_procedure(
    spark: SparkSession,
    procedure: Procedure,
    argument_lists: Sequence[Sequence[Any]] = ((),),
    max_connections: int | None = None,
) -> ProcedureResult:
    """Call a procedure once per argument list in parallel tasks and combine the results.

    Rows are streamed to shared storage in batches, so results need not fit in memory and downstream
    steps never query the source again. The whole read fails if any call fails or if calls return
    different columns. Task retries repeat their calls, so the procedure must be read-only.
    Each call runs in its own task unless ``max_connections`` limits the number of tasks.
    """
    if not argument_lists:
        raise ConfigurationError("a procedure must be called at least once")
    calls = [tuple(arguments) for arguments in argument_lists]
    num_tasks = min(len(calls), max_connections or len(calls))

    def fetch_partition(
        task_id_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in task_id_batches:
            for task_id in batch["id"].to_pylist():
                yield from fetch_results(
                    procedure, list(enumerate(calls))[task_id::num_tasks]
                )

    header = F.when(F.col("is_header"), F.col("cells"))
    try:
        fetched_df, metrics = materialize_with_metrics(
            spark.range(0, num_tasks, 1, num_tasks).mapInArrow(
                fetch_partition, FETCHED_SCHEMA
            ),
            row_count=F.count_if(~F.col("is_header")),
            names=F.min(header),
            other_names=F.max(header),
        )
    except PythonException as error:
        raise SourceError(str(error).strip().splitlines()[-1]) from error
    names = list(metrics["names"])
    other_names = list(metrics["other_names"])
    if names != other_names:
        raise SchemaError(
            "procedure result", [f"calls returned {names} and {other_names}"]
        )
    rows_df = fetched_df.filter("NOT is_header").drop("is_header")
    return ProcedureResult(names, rows_df, metrics["row_count"])
