"""Reference SQL for the reports, one ``.sql`` file per report in ``sql/``.

Each statement states in plain SQL what its report returns, over views named
after the raw tables.  The test suite runs them on DuckDB and compares the
Spark results with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
