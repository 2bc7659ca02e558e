"""Reference SQL of the jobs, for DuckDB over the same tables.

Each ``operators/sql/<job>.sql`` states in plain SQL what one job returns,
with the tables as views under their own names. Tests run both and compare;
jobs whose result SQL cannot state simply (canonical URLs, robots parsing,
recursive expansion, estimates, streams) have no file and are tested against
brute-force versions and properties instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
