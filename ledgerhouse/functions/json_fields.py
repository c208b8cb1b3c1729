"""Strictly typed JSON field extraction: ``"rows": "12"`` is a string, never an integer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, fields: Iterable[str]
) -> DataFrame:
    """Add a variant column exposing ``fields``; null unless the input is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the message
    is wrapped in an array with its own hash appended as a sentinel: it holds exactly one value only
    if the sentinel is parsed as the second element. The parser also rejects objects with duplicate
    keys, so those are parsed field by field, keeping the last value for each key.
    """
    sentinel = F.xxhash64(json_col)
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    field_values = (
        F.from_json(json_col, f"{key} variant", _STRICT_JSON_OPTIONS)[key].alias(key)
        for key in fields
    )
    fallback = F.array(
        F.to_variant_object(F.struct(*field_values)), sentinel.cast("variant")
    )
    has_sentinel = F.get(
        F.from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1
    ) == sentinel.cast("string")
    parsed = F.when(
        F.col(json_col).rlike(r"^\s*\{"),
        F.coalesce(
            F.try_parse_json(wrapped_json),
            F.when(has_sentinel, F.to_variant_object(fallback)),
        ),
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "bigint") == sentinel
    # explode() stops the optimizer from inlining the parse into every downstream filter and field.
    return df.withColumn(output_col, F.explode(F.array(parsed))).withColumn(
        output_col, F.when(is_single_value, F.col(output_col))
    )


def text_field(parsed_col: str, name: str) -> Column:
    return F.expr(_get_typed_field_sql(parsed_col, f"$[0].{name}", "STRING"))


def integer_field(parsed_col: str, name: str) -> Column:
    return F.expr(_get_typed_field_sql(parsed_col, f"$[0].{name}", "BIGINT"))


def text_list_field(parsed_col: str, name: str) -> Column:
    """Extract the string elements of an array field, dropping elements of any other type."""
    array_sql = f"try_variant_get({parsed_col}, '$[0].{name}', 'array<variant>')"
    element_sql = _get_typed_field_sql("entry", "$", "STRING")
    return F.expr(f"array_compact(transform({array_sql}, entry -> {element_sql}))")


def _get_typed_field_sql(variant: str, path: str, data_type: str) -> str:
    actual_type = f"schema_of_variant(try_variant_get({variant}, '{path}', 'variant'))"
    return f"if({actual_type} = '{data_type}', try_variant_get({variant}, '{path}', '{data_type}'), NULL)"
