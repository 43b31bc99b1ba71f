"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets.  Instants are normalized to naive UTC, nested
rows to tuples, and floating-point values are matched with a relative
tolerance after the rows are paired by their other values.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row) -> str:
    return repr(tuple("<float>" if isinstance(x, float) else x for x in row))


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(sql: str, data_dir: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """True when ``a`` and ``b`` hold the same rows; else a short description."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa = sorted(a, key=_key)
    sb = sorted(b, key=_key)
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} vs {rb}"
            elif x != y:
                return False, f"{ra} vs {rb}"
    return True, ""


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, tables: list[str], rel: float = 1e-9) -> None:
    ok, why = same_rows(spark_rows(df), duck_rows(sql, data_dir, tables), rel)
    assert ok, why
