"""Executor-side client for calling stored procedures in the source database."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing, suppress
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from typing import Any

import numpy as np
import pyarrow as pa

# Takes the procedure's arguments and streams its result set, with all columns as strings.
Procedure = Callable[..., pa.RecordBatchReader]

FETCHED_SCHEMA = "is_header boolean, row_id bigint, cells array<string>"
# A row ID is the call number followed by this many bits for the row's offset in the result set.
ROW_OFFSET_BITS = 40
_PRIMITIVE_TYPES = {str, bool, int, float, Decimal, date, datetime}


def fetch_results(
    procedure: Procedure, calls: Iterator[tuple[int, tuple[Any, ...]]]
) -> Iterator[pa.RecordBatch]:
    """Execute each numbered call, yielding a header row of column names, then its data batches."""
    for call_no, arguments in calls:
        reader = procedure(*arguments)
        row_id = call_no << ROW_OFFSET_BITS
        header = [pa.array([name], pa.string()) for name in reader.schema.names]
        yield _to_cells_batch(header, 1, row_id, is_header=True)
        for batch in reader:
            yield _to_cells_batch(
                batch.columns, batch.num_rows, row_id, is_header=False
            )
            row_id += batch.num_rows


def _to_cells_batch(
    columns: list[pa.Array], height: int, first_row_id: int, is_header: bool
) -> pa.RecordBatch:
    """Transpose column arrays into a record batch with one ``cells`` array per row."""
    width = len(columns)
    column_major = pa.concat_arrays(
        [column.cast(pa.string()) for column in columns or [pa.array([])]]
    )
    row_major = column_major.take(
        np.arange(width * height).reshape(width, height).T.ravel()
    )
    offsets = pa.array(np.arange(height + 1) * width, pa.int32())
    return pa.record_batch(
        {
            "is_header": np.full(height, is_header),
            "row_id": np.arange(first_row_id, first_row_id + height),
            "cells": pa.ListArray.from_arrays(offsets, row_major),
        }
    )


@dataclass(frozen=True)
class DatabaseProcedure:
    """A stored procedure called through any Python DB-API driver, e.g. ``EXEC feed.list_lines ?``.

    ``connect`` is called inside the task, so it can look up credentials on the executor. Set
    ``columnar`` for drivers such as ADBC that return Arrow batches via ``fetch_record_batch``,
    which avoids converting strings to Python objects.
    """

    connect: Callable[[], Any]
    statement: str
    fetch_size: int = 10_000
    columnar: bool = False

    def __call__(self, *arguments: Any) -> pa.RecordBatchReader:
        stream = self._schema_then_batches(arguments)
        return pa.RecordBatchReader.from_batches(next(stream), stream)

    def _schema_then_batches(self, arguments: tuple[Any, ...]) -> Iterator[Any]:
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(self.statement, arguments)
            # A procedure may return row counts from its inner statements before its result set.
            while (
                cursor.description is None
                and hasattr(cursor, "nextset")
                and cursor.nextset()
            ):
                pass
            schema = pa.schema(
                [(column[0], pa.string()) for column in cursor.description or ()]
            )
            yield schema
            for columns in self._text_batches(cursor) if schema.names else ():
                yield pa.record_batch(columns, schema=schema)

    def _text_batches(self, cursor: Any) -> Iterator[list[pa.Array]]:
        if self.columnar:
            for batch in cursor.fetch_record_batch():
                yield list(map(_arrow_to_string_array, batch.columns))
        else:
            while rows := cursor.fetchmany(self.fetch_size):
                yield list(map(_values_to_string_array, zip(*rows)))


def _arrow_to_string_array(column: pa.Array) -> pa.Array:
    """Convert an Arrow array to strings, using the same formatting as row-based fetches."""
    if column.type in (pa.string(), pa.large_string()) or pa.types.is_integer(
        column.type
    ):
        return column.cast(pa.string())
    return _values_to_string_array(tuple(column.to_pylist()))


def _values_to_string_array(values: tuple[Any, ...]) -> pa.Array:
    """Convert values to strings: vectorized for a single primitive type, otherwise per value."""
    value_types = set(map(type, values)) - {type(None)}
    if len(value_types) <= 1 and value_types <= _PRIMITIVE_TYPES:
        with suppress(pa.ArrowException, OverflowError, TypeError):
            column = pa.array(values)
            return (column.cast(pa.int8()) if value_types == {bool} else column).cast(
                pa.string()
            )
    return pa.array(map(_to_string, values), pa.string())


def _to_string(value: Any) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "1" if value else "0"
    if isinstance(value, datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, Decimal):
        return format(value, "f")
    if isinstance(value, bytes | bytearray | memoryview):
        return f"0x{value.hex().upper()}"
    return str(value)
