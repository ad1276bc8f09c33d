"""Generated people batches for snapshot tests (made up for the tests).

For ids 1-20: ``name`` is user_01..user_20 (renaming appends ``_v2``);
``some_date`` has month 1 + id % 12, day id and time id:15:30; the year is
1976 for ids 1-2, 1977 + id for 3-10, 2009 for 11-12 and 1997 + id for 13-20.
"""

from __future__ import annotations

import datetime as dt

SCHEMA = "id bigint, name string, some_date timestamp_ntz"
WIDE_SCHEMA = SCHEMA + ", last_initial string"


def _year(i: int) -> int:
    if i <= 2:
        return 1976
    if i <= 10:
        return 1977 + i
    if i <= 12:
        return 2009
    return 1997 + i


def _date(i: int, hours: int = 0) -> dt.datetime:
    return dt.datetime(_year(i), 1 + i % 12, i, i % 24, 15, 30) + dt.timedelta(hours=hours)


def row(i: int, hours: int = 0, renamed: bool = False, wide: bool = False):
    name = f"user_{i:02d}" + ("_v2" if renamed else "")
    r = (i, name, _date(i, hours))
    return r + (chr(64 + i),) if wide else r


def batch(kind: str):
    if kind == "base":
        return [row(i) for i in range(1, 11)], SCHEMA
    if kind == "added":
        return [row(i) for i in range(1, 21)], SCHEMA
    if kind == "later":
        return [row(i, 1 if i > 10 else 0) for i in range(1, 21)], SCHEMA
    if kind == "renamed":
        return [row(i, 1 if i > 10 else 0, renamed=i <= 10) for i in range(1, 21)], SCHEMA
    if kind == "wide":
        return [row(i, wide=True) for i in range(1, 11)], WIDE_SCHEMA
    if kind == "wide_later":
        return [row(i, 1, wide=True) for i in range(1, 11)], WIDE_SCHEMA
    if kind == "wide_renamed":
        return [row(i, renamed=True, wide=True) for i in range(1, 11)], WIDE_SCHEMA
    raise KeyError(kind)


def frame(spark, kind: str):
    rows, schema = batch(kind)
    return spark.createDataFrame(rows, schema)
