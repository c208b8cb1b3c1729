"""Type inference and cast failure checks for the string cells of procedure results.

Cells are aggregated by run and position during the scan; column names are joined on afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.casting import DAY_PATTERN, can_fail, cast_fails_sql
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.sources.recordings import Recording
from ledgerhouse.workspace import materialize

# Regex for each candidate type. Only bigint and decimal overlap; bigint takes precedence.
TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]{1,18}",
    "decimal": "[+-]?[0-9]+(?:[.][0-9]+)?",
    "date": DAY_PATTERN,
    "timestamp": DAY_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?",
    "boolean": "(?i)true|false",
}
_RUN_POSITION_KEY = ["run_id", "position"]


def infer_types(recording: Recording, min_match_percent: int = 95) -> DataFrame:
    """Infer each column's type from the first pattern that matches enough non-blank cells."""
    text = F.col("text")
    matched_type = F.coalesce(
        *(
            F.when(text.rlike(rf"^(?:{regex})\z"), name)
            for name, regex in TYPE_PATTERNS.items()
        )
    )
    type_counts = (
        recording.rows.select("run_id", F.posexplode("cells").alias("position", "cell"))
        .withColumn("text", F.trim("cell"))
        .filter(text != "")
        .groupBy(*_RUN_POSITION_KEY, matched_type.alias("shape"))
        .count()
    )
    matches = {name: F.col("shape") == name for name in TYPE_PATTERNS}
    matches["decimal"] |= matches["bigint"]
    non_blank_count = F.col("filled_cells")
    candidates = (
        F.when(
            F.col(name) * 100 >= non_blank_count * min_match_percent,
            F.struct(
                F.lit(name).alias("type"),
                (non_blank_count - F.col(name)).alias("misfits"),
            ),
        )
        for name in TYPE_PATTERNS
    )
    return (
        recording.good()
        .run_columns()
        .join(type_counts, _RUN_POSITION_KEY, "left")
        .groupBy("table_name", "column_name")
        .agg(
            F.zeroifnull(F.sum("count")).alias("filled_cells"),
            *(
                F.sum(F.when(cond, F.col("count"))).alias(name)
                for name, cond in matches.items()
            ),
        )
        .withColumn("chosen", F.coalesce(*candidates))
        .selectExpr(
            "table_name",
            "column_name",
            "coalesce(chosen.type, 'string') AS inferred_type",
            "filled_cells",
            "coalesce(chosen.misfits, 0) AS misfit_cells",
        )
    )


def count_cast_failures(recording: Recording) -> DataFrame:
    """Count source nulls and cast failures per valid run and typed column.

    Floating-point columns are excluded because their values are inherently approximate.
    """
    fallible_types = filter(can_fail, recording.schemas.data_types())
    data_types = sorted(
        name for name in fallible_types if name.lower() not in ("float", "double")
    )
    typed_columns = materialize(
        recording.sound()
        .run_columns()
        .join(recording.declared_columns(), ["table_name", "column_name"])
        .filter(F.col("data_type").isin(data_types))
        .select(*_RUN_POSITION_KEY, "column_name", "data_type")
    )
    cells = recording.rows.select(
        "run_id", "row_id", F.posexplode("cells").alias("position", "text")
    ).filter("text IS NOT NULL")
    counts = (
        skew_safe_join(cells, typed_columns, _RUN_POSITION_KEY)
        .withColumn("failed", F.expr(cast_fails_sql("text", "data_type", data_types)))
        .groupBy(*_RUN_POSITION_KEY)
        .agg(
            F.count("*").alias("filled_cells"),
            F.count_if("failed").alias("failed_cells"),
            F.min(F.when(F.col("failed"), F.col("row_id"))).alias("row_id"),
        )
    )
    # Look up the failed text by row ID; aggregating strings would force a sort of all cells.
    counts = materialize(counts)
    failure_examples = recording.rows.join(counts, ["run_id", "row_id"]).selectExpr(
        *_RUN_POSITION_KEY, "cells[position] AS first_failed_text"
    )
    return (
        typed_columns.join(recording.good().runs, "run_id")
        .join(counts, _RUN_POSITION_KEY, "left")
        .join(failure_examples, _RUN_POSITION_KEY, "left")
        .selectExpr(
            "run_id",
            "column_name",
            "data_type",
            "row_count AS cell_count",
            "row_count - coalesce(filled_cells, 0) AS null_cells",
            "coalesce(failed_cells, 0) AS failed_cells",
            "first_failed_text",
        )
    )
