"""Running balances: late, moved and withdrawn entries, replays and stopped runs."""

import datetime as dt
from decimal import Decimal

import pytest

from same_rows import assert_same
from tablekit.operators.relations import RunInterrupted
from tablekit.plans import balances
from tablekit.plans.ledger import landing_table

SCHEMA = ("entry_id bigint, account_id bigint, entry_ts timestamp_ntz, loaded_at timestamp_ntz, load_date string,"
          " amount decimal(18,2), currency string, status string")


def entry(entry_id, account, day, loaded, amount, status="settled", currency="USD"):
    return (entry_id, account, dt.datetime(2026, 3, day, 9), dt.datetime(2026, 3, loaded, 12), f"2026-03-{loaded:02d}",
            None if amount is None else Decimal(amount), currency, status)


# Made-up entries: a late one, one that moves to another day and account, one that is reversed, and one without an amount.
LANDED = [entry(1, 7, 1, 1, 10), entry(2, 7, 3, 3, 5), entry(3, 8, 3, 3, 1), entry(4, 7, 2, 4, 100),
          entry(2, 8, 4, 5, 5, currency=" usd"), entry(3, 8, 3, 5, 1, status="reversed"), entry(5, 9, 5, 5, None), entry(1, 7, 1, 6, 11)]


def held(ws):
    rows = ws.table("b").select("account_id", "currency", "entry_date", "day_amount", "running_amount").collect()
    return sorted((r[0], r[1], r[2].day, int(r[3]), int(r[4])) for r in rows)


def test_late_moved_and_reversed_entries_correct_later_days(spark, ws):
    landed = landing_table(ws, spark.createDataFrame(LANDED, SCHEMA))
    for day in ("2026-03-01", "2026-03-03", "2026-03-04"):
        balances.land_balances(ws, "b", landed, day)
    assert held(ws) == [(7, "USD", 1, 10, 10), (7, "USD", 2, 100, 110), (7, "USD", 3, 5, 115), (8, "USD", 3, 1, 1)]
    first_day = ws.table("b").where("entry_date = '2026-03-01'").inputFiles()
    with pytest.raises(RunInterrupted):
        balances.land_balances(ws, "b", landed, "2026-03-05", stop_after="prepared")
    for _ in range(2):
        balances.land_balances(ws, "b", landed, "2026-03-05")
    assert held(ws) == [(7, "USD", 1, 10, 10), (7, "USD", 2, 100, 110), (8, "USD", 4, 5, 5)]
    assert ws.table("b").where("entry_date = '2026-03-01'").inputFiles() == first_day
    balances.land_balances(ws, "b", landed, "2026-03-06")
    assert held(ws) == [(7, "USD", 1, 11, 11), (7, "USD", 2, 100, 111), (8, "USD", 4, 5, 5)]


def test_balances_equal_one_full_build(spark, small):
    assert_same(balances.account_running_balances(spark, small), balances.ACCOUNT_RUNNING_BALANCES_SQL, small)
