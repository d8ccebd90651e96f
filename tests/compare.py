"""Compare a Spark DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
from pathlib import Path

TABLES = ["crash_extract", "fatality_extract", "person_deliveries", "baskets", "report_lines", "season_names"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(df, folder: str, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (floats to 6 places)."""
    got = sorted(spark_rows(df), key=_key)
    want = sorted(duckdb_rows(folder, sql, df.columns), key=_key)
    if got == want:
        return True, ""
    missing = [r for r in want if r not in got][:5]
    extra = [r for r in got if r not in want][:5]
    return False, f"spark {len(got)} rows, sql {len(want)} rows; only in sql: {missing}; only in spark: {extra}"
