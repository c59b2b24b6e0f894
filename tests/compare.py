"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "policies",
    "policy_updates",
    "claims",
    "claim_transactions",
    "claims_truth",
    "claim_lifecycles",
    "payment_schedules",
    "claim_reopens",
    "line_assumptions",
]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, money_places: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), money_places)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_df, sql: str, folder: str, money_places: int = 2, cent_tolerance: float = 0.0):
    """Assert the Spark DataFrame and the SQL return the same rows, in any order."""
    cols, expected = duckdb_rows(sql, folder)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = [tuple(_norm(v, money_places) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v, money_places) for v in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if g == w:
            continue
        for gv, wv, c in zip(g, w, cols):
            if gv == wv:
                continue
            if isinstance(gv, float) and isinstance(wv, float):
                if math.isclose(gv, wv, rel_tol=1e-7, abs_tol=max(cent_tolerance, 1e-9)):
                    continue
            raise AssertionError(f"column {c}: spark {gv!r} vs sql {wv!r}\nspark row {g}\nsql row {w}")
