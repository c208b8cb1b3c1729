"""Reference SQL statements (DuckDB dialect) used to verify query results in tests.

Each statement is stored as ``sql/<name>.sql`` in its query's package. A ``${other}`` placeholder
expands to the statement in another file as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_FILES)


def statement(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    return expand_subqueries(_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])}\n)", sql)
