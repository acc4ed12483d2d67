"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is DuckDB SQL over the tables registered as
views under their own names. Tests run it next to the Spark query and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
