"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "medicines",
    "hospital_bills",
    "insurance_claims",
    "loan_applicants",
    "loan_details",
    "loan_history",
    "social_posts",
    "sentiment_lexicon",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, __import__("decimal").Decimal):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((2, 0.0, ""))
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out.append((0, round(float(x), 6), ""))
        else:
            out.append((1, 0.0, str(x)))
    return tuple(out)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, tol=1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, (float, int)) and isinstance(y, (float, int)) and not isinstance(y, bool) and not isinstance(x, bool):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), f"row {i} col {j}: {a} != {e}"
            else:
                assert x == y, f"row {i} col {j}: {a} != {e}"


def compare(df, root: str, sql: str, ordered: bool = False):
    names, expected = duckdb_rows(root, sql)
    actual = df.toPandas()
    assert list(actual.columns) == names, f"columns {list(actual.columns)} != {names}"
    assert_same_rows(rows_of(actual), expected, ordered=ordered)
