"""SQL transformations over aliased DataFrames and tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.functions.columns import quoted


def run_sql(
    spark: SparkSession, sql: str, aliases: Mapping[str, DataFrame | str]
) -> DataFrame:
    """Run a query with each alias bound to a DataFrame (e.g. an earlier result) or a catalog table.

    Aliases are CTEs scoped to this query, so rebinding one cannot change an earlier result, shadow
    one of the session's views or affect a job in another thread.
    """
    if not aliases:
        return spark.sql(sql)
    input_dfs = {
        f"input_{index}": spark.table(source) if isinstance(source, str) else source
        for index, source in enumerate(aliases.values())
    }
    ctes = ", ".join(
        f"{_escape_braces(quoted(alias))} AS (SELECT * FROM {{{placeholder}}})"
        for alias, placeholder in zip(aliases, input_dfs)
    )
    return spark.sql(
        f"WITH {ctes} (\n{_escape_braces(sql.strip().rstrip(';'))}\n)", **input_dfs
    )


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
