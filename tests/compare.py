"""Helpers to compare a Spark result with the reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

LANDED = ("hourly_bars", "price_payloads", "sentiment_payloads", "asset_catalog", "run_audit")


def duckdb_result(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the landed tables below ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _decimals(x: float) -> int:
    text = repr(x)
    return len(text.split(".")[1]) if "." in text and "e" not in text else 17


def close(x: float, y: float, rel: float, abs_: float) -> bool:
    """Equal within tolerance, or one unit apart in the last place of a rounded value."""
    if math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
        return True
    places = max(_decimals(x), _decimals(y))
    return places <= 8 and abs(x - y) <= 1.001 * 10.0 ** (-places)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(values) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in values]


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 3) if isinstance(x, float) else str(x))) for x in row)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-6, abs_: float = 1e-6) -> list[str]:
    """Differences between two row multisets, floats compared with tolerance."""
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not close(x, y, rel, abs_):
                    problems.append(f"{a} != {b}")
                    break
            elif x != y and not (isinstance(x, (int, float)) and isinstance(y, (int, float)) and math.isclose(x, y, rel_tol=rel, abs_tol=abs_)):
                problems.append(f"{a} != {b}")
                break
        if len(problems) > 10:
            break
    return problems
