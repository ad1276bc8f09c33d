"""Properties of snapshot history over generated batch sequences (made-up rows)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablekit.operators.relations import Workspace
from tablekit.operators.snapshot import snapshot_run, timestamp_strategy

SCHEMA = "id bigint, name string, updated_at timestamp_ntz"
BASE = dt.datetime(2026, 1, 1)

batch = st.dictionaries(st.integers(1, 6), st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5)),
                        min_size=1, max_size=6)


def rows(b):
    return [(k, name, BASE + dt.timedelta(hours=h)) for k, (name, h) in sorted(b.items())]


def snapshot(ws):
    return {r.scd_id: r.asDict() for r in ws.table("h").collect()}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(batch, min_size=2, max_size=3))
def test_history_invariants(spark, batches):
    ws = Workspace.fresh(spark, "prop")
    strategy = timestamp_strategy("updated_at")
    before = {}
    for i, b in enumerate(batches):
        snapshot_run(ws, "h", spark.createDataFrame(rows(b), SCHEMA), "id", strategy, BASE + dt.timedelta(days=i))
        now = snapshot(ws)
        for sid, r in before.items():
            assert sid in now
            if r["scd_valid_to"] is not None:
                assert now[sid] == r
        opens = [r["id"] for r in now.values() if r["scd_valid_to"] is None]
        assert len(opens) == len(set(opens))
        before = now
    by_key = {}
    for r in before.values():
        by_key.setdefault(r["id"], []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["scd_valid_from"])
        for a, b in zip(versions, versions[1:]):
            assert a["scd_valid_to"] == b["scd_valid_from"]
        assert versions[-1]["scd_valid_to"] is None
    last = len(batches) - 1
    snapshot_run(ws, "h", spark.createDataFrame(rows(batches[-1]), SCHEMA), "id", strategy,
                 BASE + dt.timedelta(days=last))
    assert snapshot(ws) == before
