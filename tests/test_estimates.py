"""Estimated results stay within their stated error bounds of the exact values."""

import os

import pytest

from same_rows import duck_rows
from tablekit.plans import quality


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_accounts_per_day_within_five_percent(spark, folder):
    _, exact = duck_rows("SELECT CAST(entry_ts AS DATE), count(DISTINCT account_id) FROM ledger_entries GROUP BY 1",
                         folder)
    want = dict(exact)
    got = {r.entry_date: r.approx_accounts for r in quality.approx_distinct_accounts_per_day(spark, folder).collect()}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, folder):
    _, rows = duck_rows("""
        WITH c AS (SELECT * FROM ledger_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1)
        SELECT upper(trim(currency)), list(amount ORDER BY amount) FROM c
        WHERE status = 'settled' AND amount IS NOT NULL AND currency IS NOT NULL GROUP BY 1""", folder)
    sorted_amounts = dict(rows)
    got = {r.currency: r for r in quality.approx_amount_quantiles(spark, folder).collect()}
    assert set(got) == set(sorted_amounts)
    for cur, values in sorted_amounts.items():
        n = len(values)
        r = got[cur]
        assert r.n_entries == n
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not an amount of {cur}"
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * n)


def test_table_profile_estimates(spark, folder):
    got = {r.column_name: r for r in quality.approx_table_profile(spark, folder).collect()}
    cols = list(got)
    select = ", ".join(f"count(*) - count({c}), count(DISTINCT {c})" for c in cols)
    _, rows = duck_rows(f"SELECT count(*), {select} FROM ledger_entries", folder)
    total, *pairs = rows[0]
    for i, c in enumerate(cols):
        n_null, n_distinct = pairs[2 * i], pairs[2 * i + 1]
        assert got[c].n_rows == total and got[c].n_null == n_null
        if n_distinct < 100:
            assert got[c].approx_distinct == n_distinct
        else:
            assert abs(got[c].approx_distinct - n_distinct) <= 0.05 * n_distinct
