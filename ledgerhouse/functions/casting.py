"""Safe casts from source strings to typed values.

A value that is malformed or out of range for its type becomes null and never fails a job. Leading
and trailing spaces are ignored, except in strings, which are left unchanged.

=========  =====================================================================================
integers   optional sign and ASCII digits; any fraction is truncated (``185.22`` becomes 185)
decimals   fixed-point or scientific notation without commas, rounded half away from zero
dates      a valid ``yyyy-MM-dd`` date; a trailing time is ignored
timestamps a valid date, optionally with a space, a valid ``HH:mm:ss`` and a fraction; no zone
binary     ``0x`` followed by pairs of hex digits; any other string is encoded as UTF-8
booleans   1, t, true, y, yes or 0, f, false, n, no, case-insensitive
=========  =====================================================================================

Spark's built-in casts are more lenient (``2021`` as a date, ``NaN`` as a number), so each cast is
guarded by a regex. Expressions are built as SQL strings because procedure results are wide, and one
parsed string per column is much cheaper than a dozen calls from Python into the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_INTEGER_PATTERN = "[+-]?[0-9]+(?:[.][0-9]*)?"
_FIXED_POINT_PATTERN = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
_NUMBER_PATTERN = f"{_FIXED_POINT_PATTERN}(?:[eE][+-]?[0-9]+)?"
_CALENDAR_DAY_PATTERN = f"(?!0000){DAY_PATTERN}"
_LENIENT_TIME_PATTERN = (
    "[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]+)?)?(?:Z| ?[+-][0-9:]{2,5})?"
)
_DATE_PATTERN = f"{_CALENDAR_DAY_PATTERN}(?:[ T]{_LENIENT_TIME_PATTERN})?"
_TIMESTAMP_PATTERN = f"{_CALENDAR_DAY_PATTERN}(?: {TIME_PATTERN}(?:[.][0-9]+)?)?"


def _matches_pattern_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE '^ *(?:{pattern}) *\\z'"


def _cast_integer_sql(text: str, data_type: str) -> str:
    integer_part = f"substring_index(trim({text}), '.', 1)"
    return f"if({_matches_pattern_sql(text, _INTEGER_PATTERN)}, try_cast({integer_part} AS {data_type}), NULL)"


def _cast_decimal_sql(text: str, data_type: str) -> str:
    # An extreme exponent overflows decimal arithmetic even in try_cast, so check magnitude first.
    magnitude = f"abs(try_cast({text} AS double))"
    value = f"try_cast({text} AS {data_type})"
    return f"""CASE
        WHEN {_matches_pattern_sql(text, _FIXED_POINT_PATTERN)} THEN {value}
        WHEN NOT {_matches_pattern_sql(text, _NUMBER_PATTERN)} THEN NULL
        WHEN {magnitude} < 1e-40 THEN CAST(0 AS {data_type})
        WHEN {magnitude} < 1e40 THEN {value}
    END"""


def _cast_float_sql(text: str, data_type: str) -> str:
    value = f"try_cast({text} AS {data_type})"
    is_finite = f"abs({value}) < double('Infinity')"
    return f"if({_matches_pattern_sql(text, _NUMBER_PATTERN)} AND {is_finite}, {value}, NULL)"


def _cast_date_sql(text: str, data_type: str) -> str:
    date_part = f"substring(trim({text}), 1, 10)"
    return f"if({_matches_pattern_sql(text, _DATE_PATTERN)}, try_cast({date_part} AS {data_type}), NULL)"


def _cast_timestamp_sql(text: str, _data_type: str) -> str:
    return f"if({_matches_pattern_sql(text, _TIMESTAMP_PATTERN)}, try_cast({text} AS timestamp_ntz), NULL)"


def _cast_boolean_sql(text: str, _data_type: str) -> str:
    return f"""CASE
        WHEN {_matches_pattern_sql(text, "(?i)1|t|true|y|yes")} THEN true
        WHEN {_matches_pattern_sql(text, "(?i)0|f|false|n|no")} THEN false
    END"""


def _cast_binary_sql(text: str) -> str:
    is_hex = rf"{text} RLIKE '^0x[0-9A-Fa-f]*\\z' AND length({text}) % 2 = 0"
    return f"if({is_hex}, unhex(substring({text}, 3)), CAST({text} AS binary))"


_INTEGER_TYPES = "tinyint|smallint|short|int|integer|bigint|long"
_CAST_BUILDERS = {
    _INTEGER_TYPES: _cast_integer_sql,
    r"decimal(\( *\d+ *(, *\d+ *)?\))?": _cast_decimal_sql,
    "float|double": _cast_float_sql,
    "date": _cast_date_sql,
    "timestamp(_ntz)?": _cast_timestamp_sql,
    "boolean": _cast_boolean_sql,
}


def can_fail(data_type: str) -> bool:
    """Return whether casting a string to ``data_type`` can fail."""
    return any(
        re.fullmatch(pattern, data_type, re.IGNORECASE) for pattern in _CAST_BUILDERS
    )


def safe_cast_sql(text: str, data_type: str) -> str:
    """Build SQL that casts the SQL expression ``text`` to the declared ``data_type``.

    For string and nested types, the expression is returned unchanged.
    """
    for pattern, build_cast in _CAST_BUILDERS.items():
        if re.fullmatch(pattern, data_type, re.IGNORECASE):
            return build_cast(text, data_type)
    return _cast_binary_sql(text) if data_type.lower() == "binary" else text


def truncates_fraction_sql(text: str, data_type: str) -> str:
    """Build a SQL predicate that checks if an integer cast would truncate a non-zero fraction."""
    is_integer = re.fullmatch(_INTEGER_TYPES, data_type, re.IGNORECASE)
    return (
        f"contains({text}, '.') AND {text} RLIKE '[.]0*[1-9]'"
        if is_integer
        else "false"
    )


def cast_fails_sql(text: str, type_column: str, data_types: Iterable[str]) -> str:
    """Build a SQL predicate that checks if a non-null ``text`` would be cast to null.

    The target type varies by row: it is read from ``type_column`` and is one of ``data_types``.
    """
    cases = [
        f"WHEN {type_column} = '{data_type}' THEN ({safe_cast_sql(text, data_type)}) IS NULL"
        for data_type in sorted(set(filter(can_fail, data_types)))
    ]
    return f"CASE WHEN {text} IS NULL THEN false {' '.join(cases)} ELSE false END"
