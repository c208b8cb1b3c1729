"""Table lineage derived from the inputs listed in run start events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.monitoring.messages import with_event_fields
from ledgerhouse.operators.graph import dependency_levels, shortest_paths
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.operators.ordered import as_of_join
from ledgerhouse.workspace import materialize


def _extract_lineage_edges(job_log: DataFrame) -> DataFrame:
    """Return distinct ``(source, target)`` edges, with a null source for self-reads or no inputs."""
    return materialize(
        with_event_fields(job_log)
        .filter("event = 'start'")
        .select(F.explode_outer("inputs").alias("input"), "table_name")
        .selectExpr("nullif(input, table_name) AS source", "table_name AS target")
        .distinct()
    )


def trace_impact(job_log: DataFrame) -> DataFrame:
    """Return each table's transitive downstream tables and the minimum hop count to each."""
    edges = _extract_lineage_edges(job_log).dropna()
    derived_tables = edges.selectExpr("target AS source", "true AS reads").distinct()
    return skew_safe_join(
        shortest_paths(edges), derived_tables, ["source"], "left"
    ).selectExpr(
        "source AS upstream_table",
        "target AS downstream_table",
        "hops",
        "reads IS NULL AS upstream_is_source",
    )


def assign_refresh_waves(job_log: DataFrame) -> DataFrame:
    """Assign each table a refresh wave. Tables in or downstream of a cycle are marked blocked."""
    edges = _extract_lineage_edges(job_log)
    wave = F.when(F.col("input_count") == 0, 0).otherwise(F.col("level"))
    return (
        edges.selectExpr("stack(2, target, source, source, NULL) AS (node, input)")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.count("input").alias("input_count"))
        .join(dependency_levels(edges.dropna()), "node", "left")
        .select(
            F.col("node").alias("table_name"),
            wave.alias("wave"),
            wave.isNull().alias("is_blocked"),
            "input_count",
        )
    )


def find_stale_inputs(
    runs: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find successful runs with an input not successfully refreshed within ``max_age`` before start.

    Inputs that no run writes are treated as external sources and skipped.
    """
    runs = materialize(
        runs.select(
            "job_run_id", "table_name", "status", "started_at", "finished_at", "inputs"
        )
    )
    successful_runs = runs.filter("status = 'succeeded'")
    reads = successful_runs.selectExpr(
        "job_run_id",
        "explode(array_distinct(inputs)) AS input_table",
        "table_name",
        "started_at AS at",
    )
    output_tables = runs.selectExpr("table_name AS input_table").distinct()
    refreshes = successful_runs.selectExpr(
        "table_name AS input_table", "finished_at AS at", "job_run_id"
    )
    internal_reads = skew_safe_join(reads, output_tables, ["input_table"], "left_semi")
    return (
        as_of_join(internal_reads, refreshes, ["input_table"], "at", "refresh")
        .filter(
            F.col("refresh").isNull() | (F.col("refresh.at") + max_age < F.col("at"))
        )
        .selectExpr(
            "job_run_id",
            "input_table",
            "table_name",
            "refresh.job_run_id AS input_run_id",
            "refresh.at AS input_finished_at",
        )
    )
