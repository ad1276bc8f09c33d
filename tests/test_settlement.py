"""Credits and debits matched oldest first, against a replay cent by cent."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from same_rows import assert_same
from tablekit.plans.settlement import LEDGER_OPEN_ITEMS_SQL, ledger_open_items, settle_oldest_first

SCHEMA = "entry_id bigint, account_id bigint, currency string, entry_ts timestamp_ntz, amount decimal(18,2)"
ENTRY = st.tuples(st.integers(1, 2), st.sampled_from(["EUR", "USD"]), st.integers(0, 300), st.integers(-9, 9).filter(bool))


def cent_by_cent(rows):
    """The n-th cent debited uses the n-th cent credited."""
    lines = {}
    for entry_id, account, currency, _, amount in sorted(rows, key=lambda r: (r[3], r[0])):
        lines.setdefault((account, currency), ([], []))[amount < 0].extend([entry_id] * abs(int(amount * 100)))
    shared = Counter()
    for key, (credits, debits) in lines.items():
        for i in range(max(len(credits), len(debits))):
            shared[(*key, credits[i] if i < len(credits) else None, debits[i] if i < len(debits) else None)] += 1
    return shared


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ENTRY, max_size=25))
def test_equals_a_replay_of_every_cent(spark, entries):
    start = dt.datetime(2026, 3, 1)
    rows = [(i, account, currency, start + dt.timedelta(minutes=minute), Decimal(cents) / 100)
            for i, (account, currency, minute, cents) in enumerate(entries)]
    got = settle_oldest_first(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({tuple(r)[:4] for r in got}) == len(got)
    assert {tuple(r)[:4]: int(r["amount"] * 100) for r in got} == cent_by_cent(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_open_items_match_sql(spark, data_dir, scale):
    assert_same(ledger_open_items(spark, f"{data_dir}/{scale}"), LEDGER_OPEN_ITEMS_SQL, f"{data_dir}/{scale}")
