"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` reads the raw tables as views named after them and
returns the job's rows; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
