"""Helpers for building small test inputs. All values are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerhouse.ledger import (
    CONTRACT_KEY,
    DELIVERY_SCHEMA,
    LEDGER_SCHEMA,
    ORIGINAL_KEY,
)
from ledgerhouse.monitoring.messages import JOB_LOG_SCHEMA
from ledgerhouse.sources.recordings import Recording
from ledgerhouse.workspace import create_small_dataframe


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping] = ()
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Missing columns are set to null."""
    parsed_schema = StructType.fromDDL(schema)
    records = (
        row if isinstance(row, Mapping) else dict(zip(parsed_schema.names, row))
        for row in rows
    )
    return create_small_dataframe(spark, records, parsed_schema)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.selectExpr(*columns or "*").collect()]


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""

    def to_multiset(rows: Iterable[Sequence]) -> Counter:
        return Counter(
            tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
        )

    assert to_multiset(df.collect()) == to_multiset(expected)


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder.removeprefix("file:")).rglob("part-*.parquet"))


def timestamp_at_minute(minutes: float) -> datetime:
    return datetime(2022, 8, 1) + timedelta(minutes=minutes)


def contract(number: int | None, **overrides: Any) -> dict[str, Any]:
    return {**dict(zip(CONTRACT_KEY, (1, 1, 10, 1, number, 2020))), **overrides}


def original(number: int | None) -> dict[str, Any]:
    return dict(zip(ORIGINAL_KEY, contract(number).values()))


def line(line_id: int, **changes: Any) -> dict[str, Any]:
    """Build a ledger line with valid defaults, overridden by ``changes``."""
    defaults = contract(
        1,
        line_id=line_id,
        transaction_id=line_id,
        posted_at=datetime(2022, 8, 1),
        process_month=202103,
        account_id=1,
        account_version=1,
        transaction_type=1,
        transaction_nature="IN",
        customer_id="C1",
        currency_id=1,
        balance_currency_id=1,
        amount_tech=Decimal(10),
        amount_balance=Decimal(10),
    )
    return defaults | changes


def ledger(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, LEDGER_SCHEMA, lines)


def deliveries(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, DELIVERY_SCHEMA, lines)


def event(
    run: int, minutes: float, name: str, table: str = "t", **fields: Any
) -> dict[str, Any]:
    """Build a job log row with a deterministic ``log_id`` based on the run, time and event name."""
    return {
        "log_id": (run * 10**7 + round(minutes * 60)) * 2 + (name == "start"),
        "job_run_id": run,
        "job_name": "load",
        "table_name": table,
        "logged_at": timestamp_at_minute(minutes),
        "message": json.dumps({"event": name, **fields}),
    }


def job_log(spark: SparkSession, events: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, JOB_LOG_SCHEMA, events)


def recording(
    spark: SparkSession, column_types: Mapping[str, str], *runs: Mapping
) -> Recording:
    """Build a recording for table ``t`` from each run's ``rows``. Runs are numbered from 1, a minute apart."""
    calls = [
        {
            "run_id": run_id,
            "table_name": "t",
            "started_at": timestamp_at_minute(run_id),
            "call_text": "EXEC t",
            **run,
        }
        for run_id, run in enumerate(runs, 1)
    ]
    result_rows = [
        (call["run_id"], cells) for call in calls for cells in call.get("rows", ())
    ]
    return Recording(
        create_df(
            spark,
            """run_id bigint, table_name string, started_at timestamp_ntz, call_text string,
               column_names array<string>, error_text string""",
            calls,
        ),
        create_df(
            spark,
            "row_id bigint, run_id bigint, cells array<string>",
            [(row_id, *row) for row_id, row in enumerate(result_rows)],
        ),
        create_df(
            spark,
            "table_name string, column_no int, column_name string, data_type string",
            [
                ("latest_t", column_no, *column)
                for column_no, column in enumerate(column_types.items(), 1)
            ],
        ),
    )
