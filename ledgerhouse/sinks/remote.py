"""Bulk loads into a warehouse database outside Spark.

Executors stage the rows as Parquet files in shared storage, and the warehouse copies them from
there. The database connection runs only a few statements, in a single transaction: create the
table if it is missing, delete the rows being replaced, and copy. The load is atomic for readers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame

from ledgerhouse.errors import ConfigurationError, ValidationError
from ledgerhouse.sinks.ddl import build_create_table_statement, identifier
from ledgerhouse.sinks.folders import read_with_schema_of, replace_and_count
from ledgerhouse.sinks.warehouse import with_warehouse_types
from ledgerhouse.workspace import MAX_CONTROL_ROWS, collect_distinct_values, new_folder


@dataclass(frozen=True)
class RemoteWarehouse:
    """A warehouse database accessed through a Python DB-API driver.

    ``connect`` must open a connection in autocommit mode, as transactions use an explicit ``BEGIN``.
    ``copy_statement`` takes a table and a folder and returns the database-specific statement that
    loads the folder's ``part-*.parquet`` files.
    """

    connect: Callable[[], Any]
    copy_statement: Callable[[str, str], str]

    def load_dimension(self, df: DataFrame, table: str) -> int:
        """Replace all rows of ``table`` and return the number of rows loaded."""
        typed_df = with_warehouse_types(df, decode_binary=True)
        folder = new_folder(df.sparkSession, "bulk_load")
        row_count = replace_and_count(typed_df, folder)
        self._swap_rows(typed_df, folder, row_count, table, "TRUE")
        return row_count

    def load_fact(
        self,
        df: DataFrame,
        table: str,
        month_column: str,
        rebuilt_months: Iterable[int] = (),
    ) -> int:
        """Replace the months in ``df`` plus ``rebuilt_months``; return the number of rows loaded."""
        typed_df = with_warehouse_types(df)
        folder = new_folder(df.sparkSession, "bulk_load")
        row_count = replace_and_count(typed_df, folder)
        months = {
            *rebuilt_months,
            *collect_distinct_values(
                read_with_schema_of(typed_df, folder), month_column
            ),
        }
        if None in months:
            raise ValidationError(table, ["null_month"])
        months_sql = ", ".join(str(int(month)) for month in months)
        replace_where = (
            f"{identifier(month_column)} IN ({months_sql})" if months else "FALSE"
        )
        self._swap_rows(typed_df, folder, row_count, table, replace_where)
        return row_count

    def execute(self, sql: str) -> None:
        with closing(self.connect()) as connection:
            connection.cursor().execute(sql)

    def query(self, sql: str, limit: int = MAX_CONTROL_ROWS) -> Sequence[Sequence[Any]]:
        """Run a control query, such as counts per month. Raise if it exceeds ``limit`` rows."""
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(sql)
            rows = cursor.fetchmany(limit + 1)
        if len(rows) > limit:
            raise ConfigurationError(f"a control query returned more than {limit} rows")
        return rows

    def _swap_rows(
        self, df: DataFrame, folder: str, row_count: int, table: str, replace_where: str
    ) -> None:
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute("BEGIN")
            try:
                cursor.execute(build_create_table_statement(table, df.schema))
                # TRUNCATE commits implicitly in some warehouses, so full reloads also use DELETE.
                cursor.execute(f"DELETE FROM {table} WHERE {replace_where}")
                if row_count:
                    columns = ", ".join(map(identifier, df.columns))
                    cursor.execute(self.copy_statement(f"{table} ({columns})", folder))
                cursor.execute(f"SELECT count(*) FROM {table} WHERE {replace_where}")
                if cursor.fetchall()[0][0] != row_count:
                    raise ValidationError(table, ["row_count"])
            except BaseException:
                cursor.execute("ROLLBACK")
                raise
            cursor.execute("COMMIT")


def create_embedded_warehouse(path: str) -> RemoteWarehouse:
    """Create an in-process warehouse backed by a DuckDB file, for test runs without a server.

    It can only load from shared storage that is mounted as a local path.
    """
    try:
        import duckdb
    except ImportError as error:
        raise ConfigurationError(
            "the embedded warehouse needs the duckdb package"
        ) from error

    def build_copy_statement(table: str, folder: str) -> str:
        file_glob = f"{_to_local_path(folder)}/part-*.parquet".replace("'", "''")
        return f"COPY {table} FROM '{file_glob}' (FORMAT PARQUET)"

    return RemoteWarehouse(
        lambda: duckdb.connect(_to_local_path(path)), build_copy_statement
    )


def _to_local_path(location: str) -> str:
    parsed_url = urlparse(location)
    if parsed_url.scheme not in ("", "file"):
        raise ConfigurationError(f"the embedded warehouse cannot reach {location}")
    return parsed_url.path
