"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("account_extracts", "ledger_entries", "fx_rates", "seed_lines", "partner_rate_lines", "orders", "customer", "lineitem",
          "nation", "region", "events", "ledger_corrections", "part", "supplier")


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _split(row):
    """Exact part (everything but floats) and float part of a row."""
    exact = tuple("<f>" if isinstance(v, float) else _norm(v) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and
               (math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(x) and math.isnan(y))))
               for x, y in zip(a, b))


def assert_same(spark_df, sql: str, folder: str, columns=None):
    """Both sides hold the same multiset of rows; floats compare with a relative tolerance."""
    cols = columns or spark_df.columns
    got_rows = [tuple(r) for r in spark_df.select(*cols).collect()]
    dcols, drows = duck_rows(sql, folder)
    idx = [dcols.index(c) for c in cols]
    want_rows = [tuple(r[i] for i in idx) for r in drows]
    groups = {}
    for r in want_rows:
        e, f = _split(r)
        groups.setdefault(e, []).append(f)
    extra = []
    for r in got_rows:
        e, f = _split(r)
        cands = groups.get(e, [])
        for i, c in enumerate(cands):
            if _close(f, c):
                cands.pop(i)
                break
        else:
            extra.append(r)
    missing = [(e, f) for e, fs in groups.items() for f in fs]
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} unexpected; "
        f"missing e.g. {missing[:3]}, unexpected e.g. {extra[:3]}")
