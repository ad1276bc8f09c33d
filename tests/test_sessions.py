"""Sessions that run past midnight, repeated events and days, and stopped runs."""

import datetime as dt

import pytest

from same_rows import assert_same
from tablekit.operators.relations import RunInterrupted
from tablekit.plans.sessions import USER_SESSIONS_SQL, extend_sessions, user_sessions_incremental


def at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


# Made-up events: user 1 stays from the first day into the third, user 2 pauses for exactly two hours and then for longer.
EVENTS = [(1, 1, at(1, 22), "view"), (2, 1, at(1, 23, 50), None), (2, 1, at(2, 0, 10), "view"), (3, 1, at(2, 0, 10), "purchase"),
          *[(10 + h, 1, at(2, h), "view") for h in range(1, 24)], (40, 1, at(3, 0, 30), "view"), (3, 1, at(3, 0, 40), "view"),
          (50, 2, at(1, 22, 30), "Purchase"), (51, 2, at(2, 0, 30), "view"), (51, 2, at(2, 0, 30), "view"), (52, 2, at(2, 2, 31), "view"),
          (60, None, at(2, 1), "view"), (61, 3, at(1, 9), "purchase")]


def held(ws):
    return sorted(tuple(r) for r in ws.table("s").drop("end_date").collect())


def test_sessions_go_on_past_midnight(spark, ws):
    events = spark.createDataFrame([(*e, e[2].date()) for e in EVENTS],
                                   "event_id bigint, user_id bigint, ts timestamp_ntz, event_type string, event_date date")
    extend_sessions(ws, "s", events, dt.date(2026, 3, 1))
    assert held(ws) == [(1, at(1, 22), at(1, 23, 50), 2, False), (2, at(1, 22, 30), at(1, 22, 30), 1, False), (3, at(1, 9), at(1, 9), 1, True)]
    with pytest.raises(RunInterrupted):
        extend_sessions(ws, "s", events, dt.date(2026, 3, 2), stop_after="prepared")
    for _ in range(2):
        extend_sessions(ws, "s", events, dt.date(2026, 3, 2))
    others = [(2, at(1, 22, 30), at(2, 0, 30), 2, False), (2, at(2, 2, 31), at(2, 2, 31), 1, False), (3, at(1, 9), at(1, 9), 1, True)]
    assert held(ws) == [(1, at(1, 22), at(2, 23), 26, True), *others]
    closed = ws.table("s").where("end_date = '2026-03-01'").inputFiles()
    extend_sessions(ws, "s", events, dt.date(2026, 3, 3))
    assert held(ws) == [(1, at(1, 22), at(3, 0, 40), 27, True), *others]
    assert ws.table("s").where("end_date = '2026-03-01'").inputFiles() == closed


def test_sessions_equal_one_build_over_all_events(spark, small):
    assert_same(user_sessions_incremental(spark, small), USER_SESSIONS_SQL, small)
