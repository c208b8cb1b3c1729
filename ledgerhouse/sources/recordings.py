"""Procedure calls recorded in two tables for later extraction or analysis."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.errors import SourceError
from ledgerhouse.functions.columns import quoted, text_literal
from ledgerhouse.operators.conform import cast_text_columns
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.sources.catalog import RESULT_PREFIX, DeclaredSchemas
from ledgerhouse.sources.procedures import ProcedureCall, ProcedureResult
from ledgerhouse.sources.tables import read_tables


def is_well_formed_run() -> Column:
    """Check that a run succeeded and has column names, with no duplicates (case-insensitive).

    A well-formed run with at least one row is eligible for storage; see :meth:`Recording.good`.
    """
    return F.expr("""error_text IS NULL AND coalesce(
            size(column_names) > 0
            AND size(array_distinct(transform(column_names, name -> lower(name))))
                = size(column_names),
            false)""")


@dataclass(frozen=True)
class Recording:
    """A source's recorded procedure calls, with their results and declared schemas.

    ``runs`` has one row per call: ``run_id``, ``table_name``, ``started_at``, ``call_text``,
    ``column_names`` and ``error_text``. ``rows`` has ``row_id``, ``run_id`` and ``cells``, which
    map to the run's column names by position.
    """

    runs: DataFrame
    rows: DataFrame
    catalog_columns: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Recording:
        table_names = ("procedure_runs", "procedure_rows", "catalog_columns")
        return cls(*read_tables(spark, data_dir, *table_names))

    @cached_property
    def schemas(self) -> DeclaredSchemas:
        return DeclaredSchemas.from_rows(self.catalog_columns)

    def of_tables(self, *table_names: str) -> Recording:
        return replace(
            self, runs=self.runs.filter(F.col("table_name").isin(*table_names))
        )

    def without(self, exclude_df: DataFrame) -> Recording:
        """Exclude runs whose ``run_id`` appears in ``exclude_df``."""
        return replace(
            self,
            runs=self.runs.join(exclude_df.select("run_id"), "run_id", "left_anti"),
        )

    def with_rows(self, rows_df: DataFrame) -> Recording:
        return replace(self, rows=rows_df)

    def sound(self) -> Recording:
        """Filter to well-formed runs. These have the same result rows as those in :meth:`good`."""
        return replace(self, runs=self.runs.filter(is_well_formed_run()))

    def counted_runs(self) -> DataFrame:
        """Return the runs with a ``row_count`` column."""
        counts = self.rows.groupBy("run_id").agg(F.count("*").alias("row_count"))
        return (
            self.runs.drop("row_count")
            .join(counts, "run_id", "left")
            .fillna({"row_count": 0})
        )

    def good(self) -> Recording:
        """Filter to well-formed, non-empty runs and add their ``row_count``."""
        return replace(self, runs=self.sound().counted_runs().filter("row_count > 0"))

    def run_columns(self) -> DataFrame:
        """Return a row per run and column: 0-based ``position`` and lowercase ``column_name``."""
        return self.runs.select(
            "run_id",
            "table_name",
            F.posexplode("column_names").alias("position", "column_name"),
        ).withColumn("column_name", F.lower("column_name"))

    def declared_columns(self) -> DataFrame:
        """Return catalog rows for procedure results, with the target table as ``table_name``."""
        return self.catalog_columns.filter(
            F.col("table_name").startswith(RESULT_PREFIX)
        ).withColumn(
            "table_name", F.substr("table_name", F.lit(len(RESULT_PREFIX) + 1))
        )

    def text_rows(
        self, table_name: str, aliases: Mapping[str, str], prefix: str = ""
    ) -> DataFrame:
        """Return the rows from all runs of a table, with cells extracted into string columns.

        ``aliases`` maps lowercase source column names to output names, and ``prefix`` is prepended
        to the existing column names. Column order and case may vary between runs, so positions are
        resolved once per run and joined to its rows. Duplicate names resolve to their first
        occurrence, and missing columns are null.
        """
        positions_expr = f"""transform(
            CAST(array({", ".join(map(text_literal, aliases))}) AS array<string>),
            wanted -> int(array_position(transform(column_names, name -> lower(name)), wanted)) - 1
        ) AS positions"""
        positions_df = self.of_tables(table_name).runs.selectExpr(
            "run_id", positions_expr
        )
        output_names = map(quoted, aliases.values())
        return skew_safe_join(self.rows, positions_df, ["run_id"]).selectExpr(
            *(f"{name} AS {prefix}{name}" for name in self.rows.columns),
            *(
                f"get(cells, positions[{i}]) AS {name}"
                for i, name in enumerate(output_names)
            ),
        )

    def typed_rows(self, table_name: str) -> DataFrame:
        """Return :meth:`text_rows` for the declared columns, cast to their declared types."""
        column_types = self.schemas.result_types(table_name)
        text_df = self.text_rows(table_name, {name: name for name in column_types})
        return cast_text_columns(text_df.drop("cells"), column_types)

    def calls(self) -> dict[str, list[ProcedureCall]]:
        """Return each table's calls in chronological order for sequential replay."""
        calls_by_table = defaultdict(list)
        for run in self.counted_runs().toLocalIterator():
            fetch = partial(self._play_back, run)
            calls_by_table[run.table_name].append(
                ProcedureCall(run.run_id, run.call_text, run.started_at, fetch)
            )
        sort_key = attrgetter("started_at", "run_id")
        return {
            table: sorted(calls, key=sort_key)
            for table, calls in calls_by_table.items()
        }

    def _play_back(self, run: Row) -> ProcedureResult:
        if run.error_text is not None:
            raise SourceError(run.error_text, rows_fetched=run.row_count)
        column_names = [
            name or f"unnamed_{i}" for i, name in enumerate(run.column_names or (), 1)
        ]
        rows_df = self.rows.filter(F.col("run_id") == run.run_id)
        return ProcedureResult(column_names, rows_df, run.row_count)
