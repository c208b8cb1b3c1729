"""Helpers for accounting months, represented as ``yyyymm`` integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import as_column


def is_valid_month(month: Column | str) -> Column:
    """Return whether ``month`` has six digits and ends in 01 to 12. Null input returns false."""
    month = as_column(month)
    return (
        month.isNotNull() & month.between(100001, 999912) & (month % 100).between(1, 12)
    )


def year_of(month: Column | str) -> Column:
    return F.floor(as_column(month) / 100).cast("int")


def month_digits(month: Column | str) -> Column:
    """Return the month of the year, zero-padded to two digits for directory names."""
    return F.lpad((as_column(month) % 100).cast("string"), 2, "0")


def previous_month(month: Column | str) -> Column:
    month = as_column(month)
    return F.when(month % 100 == 1, month - 89).otherwise(month - 1)


def next_month(month: Column | str) -> Column:
    month = as_column(month)
    return F.when(month % 100 == 12, month + 89).otherwise(month + 1)


def month_of_date(date: Column | str) -> Column:
    """Convert a date or timestamp to its ``yyyymm`` month."""
    return F.year(date) * 100 + F.month(date)


def month_index(month: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year_of(month) * 12 + as_column(month) % 100 - 1


def month_from_index(index: Column | str) -> Column:
    """Convert a :func:`month_index` value back to ``yyyymm``."""
    index = as_column(index)
    return (F.floor(index / 12) * 100 + index % 12 + 1).cast("int")


def months_spanned(first_month: int, last_month: int) -> int:
    """Count the months from ``first_month`` to ``last_month``, inclusive."""
    return (
        (last_month // 100 - first_month // 100) * 12
        + last_month % 100
        - first_month % 100
        + 1
    )
