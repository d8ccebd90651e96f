"""Reference SQL, one ``.sql`` file per query in ``sql/`` beside this module, written for
DuckDB over the input tables registered as views under their names. Each states what its
query returns in plain SQL, so the Spark job can be checked against it."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
