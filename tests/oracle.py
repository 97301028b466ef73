"""Helpers that run a query's SQL statement in DuckDB over the same Parquet tables
and compare the rows with a Spark result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("f", float(f"{float(v):.12g}")) if v != v.to_integral_value() or abs(v) > 2**53 else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and a[0] == "f" and isinstance(b, int):
        return math.isclose(a[1], b, rel_tol=1e-9)
    if isinstance(b, tuple) and b[0] == "f" and isinstance(a, int):
        return math.isclose(b[1], a, rel_tol=1e-9)
    return False


def diff_rows(spark_rows, oracle_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they agree."""
    left, right = normalised(spark_rows), normalised(oracle_rows)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs oracle {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != oracle {b}")
            if len(problems) >= limit:
                break
    return problems


def assert_matches(df, sql: str, source_dir: str) -> None:
    columns, expected = duckdb_rows(sql, source_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns], (df.columns, columns)
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)
