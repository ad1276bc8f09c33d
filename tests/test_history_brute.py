"""Account history jobs against the plain-Python replay."""

import os

import pytest

from brute import COLS, replay_timestamp
from tablekit.plans import accounts

HIST = COLS + ["scd_updated_at", "scd_valid_from", "scd_valid_to", "scd_id"]


def _rows(df):
    return sorted((tuple(r[c] for c in HIST) for r in df.collect()), key=repr)


def _brute(rows):
    return sorted((tuple(r[c] for c in HIST) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def test_hard_deletes(spark, folder):
    want = replay_timestamp(os.path.join(folder, "account_extracts.parquet"), hard_deletes=True)
    assert _rows(accounts.account_snapshot_hard_deletes(spark, folder)) == _brute(want)


def test_merge_apply_and_rerun_equal_hard_deletes(spark, folder):
    want = _brute(replay_timestamp(os.path.join(folder, "account_extracts.parquet"), hard_deletes=True))
    assert _rows(accounts.snapshot_merge_apply(spark, folder)) == want
    assert _rows(accounts.snapshot_rerun_noop(spark, folder)) == want


def test_version_counts(spark, folder):
    hist = replay_timestamp(os.path.join(folder, "account_extracts.parquet"), hard_deletes=True)
    want = {}
    for h in hist:
        n, o, f, c = want.get(h["account_id"], (0, 0, None, None))
        vf, vt = h["scd_valid_from"], h["scd_valid_to"]
        want[h["account_id"]] = (n + 1, o + (vt is None), vf if f is None or (vf is not None and vf < f) else f,
                                 vt if c is None or (vt is not None and vt > c) else c)
    got = {r.account_id: (r.n_versions, r.n_open, r.first_valid_from, r.last_closed)
           for r in accounts.account_version_counts(spark, folder).collect()}
    assert got == want


def test_change_set(spark, folder):
    path = os.path.join(folder, "account_extracts.parquet")
    before = replay_timestamp(path, hard_deletes=True, upto=5)
    after = replay_timestamp(path, hard_deletes=True)
    got = {(r.scd_change_type, r.scd_id) for r in accounts.snapshot_change_set(spark, folder).collect()}
    closed = {h["scd_id"] for h in before if h["scd_valid_to"] is None} - {
        h["scd_id"] for h in after if h["scd_valid_to"] is None}
    assert {i for t, i in got if t in ("update", "delete")} == closed
    new_ids = {h["scd_id"] for h in after} - {h["scd_id"] for h in before}
    assert new_ids <= {i for t, i in got if t == "insert"}


def test_partitioned_equals_timestamp(spark, folder):
    want = _brute(replay_timestamp(os.path.join(folder, "account_extracts.parquet")))
    df = accounts.account_snapshot_partitioned(spark, folder)
    assert _rows(df) == want
    assert df.where("signup_year <> year(signup_at)").count() == 0
    assert df.columns[-1] == "signup_year"


def test_add_columns_equals_four_runs(spark, folder):
    want = _brute(replay_timestamp(os.path.join(folder, "account_extracts.parquet"), upto=4))
    df = accounts.snapshot_add_columns(spark, folder)
    assert df.columns[-1] == "referral_code"
    assert _rows(df) == want


def test_tier_movements_add_up(spark, folder):
    history = accounts.snapshot_check_cols_hard_deletes(spark, folder).collect()
    dumps = sorted({r[0] for r in spark.read.parquet(os.path.join(folder, "account_extracts.parquet")).select("extracted_at").distinct().collect()})
    at = [{r.account_id: r.tier.strip(" ").lower() for r in history if r.scd_valid_from <= t and (r.scd_valid_to is None or t < r.scd_valid_to)} for t in dumps]
    want, seen = set(), set()
    for t, before, now in zip(dumps, [{}, *at], at):
        for tier in {*before.values(), *now.values()}:
            old, new = ({a for a, x in state.items() if x == tier} for state in (before, now))
            want.add((t, tier, len(old), len(new - seen), len((new & seen) - before.keys()), len((new & before.keys()) - old),
                      len((old & now.keys()) - new), len(old - now.keys()), len(new)))
        seen |= now.keys()
    assert {tuple(r) for r in accounts.tier_movements(spark, folder).collect()} == want
