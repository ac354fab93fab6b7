"""Independent SQL statements of what some reports return, for checking them.

Each ``sql/<report>.sql`` file states one report over the raw tables
registered as views under their own names; DuckDB runs them in the tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql() -> dict[str, str]:
    """Report name → SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
