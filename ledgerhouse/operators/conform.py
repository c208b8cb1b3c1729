"""Cast DataFrame columns to declared types and conform them to a schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhouse.functions.casting import (
    can_fail,
    truncates_fraction_sql,
    safe_cast_sql,
)
from ledgerhouse.functions.columns import matching_names, quoted

# Whole-stage codegen fuses a stage into one method, which the JVM won't JIT-compile if too large.
_MAX_FUSED_CASTS = 20


def cast_text_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns declared in ``column_types``, matching names case-insensitively.

    Column names, case and order are preserved: undeclared columns stay strings, and declared
    columns missing from ``df`` are not added. Values that cannot be parsed become null.
    """
    types_by_name = {
        name.lower(): data_type for name, data_type in column_types.items()
    }

    def build_cast(name: str, src_type: str) -> _SelectedColumn:
        data_type = (
            types_by_name.get(name.lower(), "string")
            if src_type == "string"
            else "string"
        )
        return _SelectedColumn(
            name, safe_cast_sql(quoted(name), data_type), can_fail(data_type)
        )

    return _select_typed(
        df, [build_cast(name, src_type) for name, src_type in df.dtypes]
    )


def cast_and_list_failures(
    df: DataFrame,
    column_types: Mapping[str, str],
    failures_col: str,
    whole_integers: bool = False,
) -> DataFrame:
    """Cast like :func:`cast_text_columns` and list the columns that failed in ``failures_col``.

    With ``whole_integers``, a cast to integer also fails if the value has a non-zero fraction.
    """
    types_by_name = {
        name.lower(): data_type for name, data_type in column_types.items()
    }
    fallible = [
        name
        for name in df.columns
        if can_fail(types_by_name.get(name.lower(), "string"))
    ]
    not_null_sql = ", ".join(f"{quoted(name)} IS NOT NULL" for name in fallible)
    failure_flags = {
        name: F.expr(f"{failures_col}[{index}] AND {quoted(name)} IS NULL")
        for index, name in enumerate(fallible)
    }
    pre_cast_exprs = {failures_col: F.expr(f"array({not_null_sql})")}
    for name in fallible if whole_integers else ():
        is_truncated = truncates_fraction_sql(quoted(name), types_by_name[name.lower()])
        pre_cast_exprs[name] = F.expr(f"if({is_truncated}, NULL, {quoted(name)})")
    typed_df = cast_text_columns(df.withColumns(pre_cast_exprs), column_types)
    return typed_df.withColumn(failures_col, matching_names(failure_flags))


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, ignoring case; missing ones are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    src_columns = {
        name.lower(): (quoted(name), data_type) for name, data_type in df.dtypes
    }

    def build_cast(name: str, data_type: str) -> _SelectedColumn:
        src_sql, src_type = src_columns.get(name.lower(), ("NULL", "void"))
        if src_type == data_type:
            return _SelectedColumn(name, src_sql, False)
        if src_type == "string":
            src_sql = safe_cast_sql(src_sql, data_type)
        reads_text = src_type == "string" and can_fail(data_type)
        return _SelectedColumn(name, f"try_cast({src_sql} AS {data_type})", reads_text)

    return _select_typed(
        df, [build_cast(f.name, f.dataType.simpleString()) for f in schema]
    )


class _SelectedColumn(NamedTuple):
    name: str
    sql: str
    reads_text: bool


def _select_typed(df: DataFrame, columns: Sequence[_SelectedColumn]) -> DataFrame:
    """Select the columns. If many parse strings, add a lambda to opt out of whole-stage codegen."""
    exprs = [column.sql for column in columns]
    cast_indexes = [index for index, column in enumerate(columns) if column.reads_text]
    if len(cast_indexes) > _MAX_FUSED_CASTS:
        exprs[cast_indexes[0]] = (
            f"transform(array({exprs[cast_indexes[0]]}), value -> value)[0]"
        )
    names = (quoted(column.name) for column in columns)
    return df.selectExpr(
        *(
            expr if expr == name else f"{expr} AS {name}"
            for expr, name in zip(exprs, names)
        )
    )
