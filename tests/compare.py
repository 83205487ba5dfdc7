"""Compare a Spark DataFrame with the result of reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb


def data_dir(scale: str) -> Path:
    """The folder of one scale of the test tables, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def duckdb_rows(sql: str, folder: Path) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(folder.glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, round(v, 9) + 0.0)
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def normalised(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, folder: Path, ordered_columns: bool = True) -> None:
    """The Spark result equals the SQL result as a multiset of rows, with the same column names."""
    cols, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    a, b = normalised(got), normalised(expected)
    if a != b:
        sa, sb = set(a), set(b)
        only_got = [r for r in a if r not in sb][:5]
        only_exp = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark: {only_got}; only in SQL: {only_exp}")
