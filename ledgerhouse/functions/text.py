"""Cleansing of padded source strings. Only U+0020 is padding; other whitespace is preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def collapse_spaces(text: Column | str) -> Column:
    """Trim leading and trailing spaces and collapse repeated spaces into one."""
    return F.regexp_replace(F.trim(text), " {2,}", " ")
