"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``.sql`` file in the ``sql`` folder beside this module is named after
the report it restates and reads the tables as views of the same names.
They are independent restatements used to test the Spark reports.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def by_query() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
