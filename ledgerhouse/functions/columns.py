"""Helpers for column names and composite keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so it can contain dots, spaces or quotes."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Suffix the lowercase temporary column ``name`` until it collides with none in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.array_remove(F.array(F.lit(""), *names), "")


def key_text(columns: Iterable[Column | str]) -> Column:
    """Format a composite key as a human-readable string, such as ``3|1|104``."""
    return F.concat_ws("|", *(as_column(column).cast("string") for column in columns))


def row_digest(columns: Iterable[str]) -> tuple[Column, Column]:
    """Return a 128-bit row hash as two 64-bit columns.

    Spark's hash skips nulls, so each value is preceded by a null flag. This ensures that the hash
    changes when a value moves to an adjacent column.
    """
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return F.expr(f"xxhash64('high', {hash_args})"), F.expr(
        f"xxhash64('low', {hash_args})"
    )
