"""Generate edge-case copies of the source tables with nulls, extreme values, hot keys and duplicates.

Only the source constraints are preserved: IDs are non-null, and rows sharing an ID are exact duplicates.
All values below, including the malformed text and JSON, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerhouse.ledger import CONTRACT_KEY


class TableConstraints(NamedTuple):
    ids: tuple[str, ...] = ()
    filled: tuple[str, ...] = ()
    is_unique: bool = False
    hot: tuple[str, ...] = ()


_LINE_CONSTRAINTS = {
    "filled": ("posted_at", "transaction_id"),
    "hot": (*CONTRACT_KEY, "customer_id"),
}
TABLES = {
    "transaction_data": TableConstraints(("line_id",), **_LINE_CONSTRAINTS),
    "transaction_reloads": TableConstraints(
        ("delivery_id", "line_id", "process_month"), **_LINE_CONSTRAINTS
    ),
    "account_info": TableConstraints(filled=("account_id", "account_version")),
    "exchange_rates": TableConstraints(filled=("currency_id", "rate_month")),
    "customer_data": TableConstraints(hot=("customer_name", "country_id")),
    "special_customer_data": TableConstraints(),
    "partner_info": TableConstraints(hot=("partner_id",)),
    "product_info": TableConstraints(("product_id",), is_unique=True),
    "procedure_runs": TableConstraints(
        ("run_id", "table_name", "call_text", "started_at"), (), True
    ),
    "procedure_rows": TableConstraints(
        ("row_id",), ("run_id", "cells"), is_unique=True
    ),
    "catalog_columns": TableConstraints(
        ("table_name", "column_name", "column_no", "data_type"), (), True
    ),
    "job_log": TableConstraints(
        ("log_id",),
        ("job_name", "job_run_id", "logged_at", "table_name"),
        hot=("table_name",),
    ),
}

_EDGE_CASE_STRINGS = [
    "",
    "  ",
    "\t",
    " x  ",
    "NULL",
    "n/a",
    'a,"b"\\\'',
    "a\r\nb\rc\n",
    "￮",
    "𝔘é",
]
_CELLS = [
    None,
    "",
    " ",
    "\t7",
    "7\n",
    "+7",
    "-0.9",
    "7.",
    "1e3",
    "1,5",
    "NaN",
    "٣",
    "9" * 25,
]
_CELLS += [
    "2021-02-29",
    "2021-3-1",
    "2022-03-13 02:30:00",
    "2021-03-31 24:00:00",
    "YES",
    "0.005",
]
_EDGE_CASES_BY_COLUMN = {
    "process_month": [0, -202101, 202100, 202113, 201812, 202212, 2**31 - 1, -(2**31)],
    "rate_month": [0, 202100, 201906, 2**31 - 1],
    "exchange_rate": [Decimal("0"), Decimal("-1.5"), Decimal("999.9999")],
    "logged_at": [
        datetime(2022, 8, 22),
        datetime(2022, 8, 9, 1, 15),
        datetime(2022, 3, 13, 2, 30),
    ],
    "cover_codes": [[], [None], ["", 'a"b']],
    "message": [
        "",
        "[]",
        "{}",
        '{"event":"start"} and more',
        '{"event":"start"},{"event":"finish"}',
        ' {"event":"finish"} ',
        '{"event":"finish","status":5,"rows":"12","error":{"a":1}}',
        '{"event":"finish","status":"succeeded","rows":1.5}',
        '{"event":"finish","status":"failed","error":"  it\'s 1\\n\'a\\nb\'  \\u00e9 "}',
        '{"event":"st\\u0061rt","attempt":true,"workers":0,"inputs":[null,"a","a",""]}',
        '{"event":"start","inputs":"a","inner":{"event":"finish"}}',
        "2022-02-30 01:00:00,000: INFO: no such day",
        "2022-03-13 02:30:00,001: ERROR: a: b\nc",
    ],
}
_EDGE_CASES_BY_TYPE = {
    "int16": [0, -1, 2**15 - 1],
    "int32": [0, -1, 2**31 - 1],
    "int64": [0, -1, 2**63 - 1, -(2**63) + 1],
    "decimal128(18, 2)": [
        Decimal(text) for text in ("0", "-0.01", "9999999999999999.99")
    ],
    "date32[day]": [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2020, 2, 29),
        date(9999, 12, 31),
    ],
    "timestamp[us]": [
        datetime(1899, 12, 31, 0, 0, 0, 999_999),
        datetime(2022, 3, 13, 2, 30),
    ],
    "string": _EDGE_CASE_STRINGS,
    "binary": [b"", b"\xff\xfe", b"a\xe2\x82", b"\x00"],
}


def write_edge_case_copy(source_dir: str, target_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    for name, constraints in TABLES.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = _inject_edge_cases(table, constraints, rng)
        if name == "transaction_data":
            rows += _generate_duplicate_lines(rng.sample(rows, 40), rng)
        if not constraints.is_unique:
            rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * min(
                len(rows) // 4, 40
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    for name in TABLES:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)


def _inject_edge_cases(
    table: pa.Table, constraints: TableConstraints, rng: random.Random
) -> list[dict]:
    rows = table.to_pylist()
    if constraints.ids:
        rows = list(
            {tuple(row[name] for name in constraints.ids): row for row in rows}.values()
        )
    hot_key_values = {name: rows[0][name] for name in constraints.hot}
    for row in rows:
        if rng.random() < 1 / 3:
            row.update(hot_key_values)
        for field in table.schema:
            random_value = 1 if field.name in constraints.ids else rng.random()
            if random_value < 0.02 and field.name not in constraints.filled:
                row[field.name] = None
            elif random_value < (0.2 if field.name in ("cells", "message") else 0.04):
                row[field.name] = _pick_edge_case_value(field, row[field.name], rng)
    return rows


def _generate_duplicate_lines(lines: list[dict], rng: random.Random) -> list[dict]:
    return [
        {
            **line,
            "line_id": -index,
            "transaction_id": rng.choice([line["transaction_id"], -1, -2]),
            "posted_at": line["posted_at"]
            + timedelta(minutes=rng.choice([0, 5, 10, 11, 20])),
            "amount_tech": line["amount_tech"]
            and line["amount_tech"] * rng.choice([1, 1, -1]),
        }
        for index, line in enumerate(lines * 3, 1)
    ]


def _pick_edge_case_value(field: pa.Field, value: Any, rng: random.Random) -> Any:
    if field.name == "cells":
        cells = [rng.choice(_CELLS) if rng.random() < 0.05 else cell for cell in value]
        return rng.choices([cells, cells[:-2], [*cells, "surplus"], []], [30, 5, 5, 1])[
            0
        ]
    return rng.choice(
        _EDGE_CASES_BY_COLUMN.get(field.name)
        or _EDGE_CASES_BY_TYPE.get(str(field.type), [value])
    )
