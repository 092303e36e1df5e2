"""DuckDB SQL that states what some queries return, over views named after the tables.

The files sit in ``sql/`` beside this module, one per query, named for what it computes.
They are written for DuckDB (``dayofweek`` is already Sunday = 0, ``make_timestamp``
takes microseconds) and serve as an independent statement of the expected rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
