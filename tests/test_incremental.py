import datetime as dt

import pytest

from tablekit.operators import incremental, relations
from tablekit.operators.incremental import NullKeyRejected, append_new, merge_into, replace_partitions
from tablekit.operators.relations import Layout, PartitionColumn, list_partitions
from tablekit.plans import ledger

BY_P = Layout(partitioned_by=(PartitionColumn("p"),))
SCHEMA = "k bigint, v string, p string, ts timestamp_ntz"
T0 = dt.datetime(2026, 1, 1)


def df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_replaces_and_inserts(spark, ws):
    merge_into(ws, "t", df(spark, [(1, "a", "x", T0), (2, "b", "x", T0)]), "k")
    merge_into(ws, "t", df(spark, [(2, "B", "x", T0), (3, "c", "x", T0)]), "k")
    assert sorted((r.k, r.v) for r in ws.table("t").collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_merge_moves_rows_and_drops_emptied_partitions(spark, ws):
    merge_into(ws, "t", df(spark, [(1, "a", "x", T0), (2, "b", "y", T0)]), "k", layout=BY_P)
    merge_into(ws, "t", df(spark, [(1, "a2", "y", T0)]), "k", layout=BY_P)
    assert [p["p"] for p in list_partitions(ws, "t")] == ["y"]
    assert sorted((r.k, r.v, r.p) for r in ws.table("t").collect()) == [(1, "a2", "y"), (2, "b", "y")]


def test_merge_newer_only_makes_replays_harmless(spark, ws):
    later = T0 + dt.timedelta(hours=1)
    merge_into(ws, "t", df(spark, [(1, "new", "x", later)]), "k", newer_than="ts")
    merge_into(ws, "t", df(spark, [(1, "old", "x", T0)]), "k", newer_than="ts")
    merge_into(ws, "t", df(spark, [(1, "new", "x", later)]), "k", newer_than="ts")
    assert [(r.k, r.v) for r in ws.table("t").collect()] == [(1, "new")]


def test_merge_rejects_null_keys(spark, ws):
    merge_into(ws, "t", df(spark, [(1, "a", "x", T0)]), "k")
    with pytest.raises(NullKeyRejected):
        merge_into(ws, "t", df(spark, [(None, "a", "x", T0)]), "k")
    assert ws.table("t").count() == 1


def test_append_new_adds_only_later_rows(spark, ws):
    b1 = df(spark, [(1, "a", "x", T0), (1, "a", "x", T0)])
    b2 = df(spark, [(2, "b", "x", T0 + dt.timedelta(hours=1))])
    for b in (b1, b2, b2, b1):
        append_new(ws, "t", b, "ts")
    assert ws.table("t").count() == 3


def test_three_batches_equal_one_rebuild(spark, ws):
    rows = [(k, f"v{k}", "x" if k % 2 else "y", T0 + dt.timedelta(hours=k)) for k in range(9)]
    for i in range(3):
        merge_into(ws, "inc", df(spark, rows[i * 3:(i + 1) * 3]), "k", layout=BY_P)
    assert sorted(map(tuple, ws.table("inc").select("k", "v", "p", "ts").collect())) == sorted(rows)


def test_replace_partitions_keeps_untouched(spark, ws):
    replace_partitions(ws, "t", df(spark, [(1, "a", "x", T0), (2, "b", "y", T0)]), BY_P)
    files_x = set(ws.table("t").where("p = 'x'").inputFiles())
    replace_partitions(ws, "t", df(spark, [(3, "c", "y", T0)]), BY_P)
    assert set(ws.table("t").where("p = 'x'").inputFiles()) == files_x
    assert sorted(r.k for r in ws.table("t").collect()) == [1, 3]


def test_replaced_partitions_are_not_split_into_a_file_per_task(spark, ws):
    rows = [(i, "a", "xy"[i % 2], T0) for i in range(64)]
    for frozen in (False, False, True):
        replace_partitions(ws, "t", df(spark, rows).repartition(8), BY_P, frozen=frozen)
        assert len(ws.table("t").inputFiles()) == 2


def test_merge_into_a_table_clustered_by_key_shuffles_only_the_batch(spark, ws, monkeypatch):
    layout = BY_P.with_(clustered_by=("k",), buckets=4)
    merge_into(ws, "t", df(spark, [(i, "old", "xyz"[i % 3], T0) for i in range(60)]), "k", layout=layout, newer_than="ts")
    plans = []
    write = incremental.insert_into

    def noted(ws, name, rows, **kw):
        if name == "t":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            assert kw["layout"] is None
        write(ws, name, rows, **kw)

    monkeypatch.setattr(incremental, "insert_into", noted)
    merge_into(ws, "t", df(spark, [(0, "new", "y", T0 + dt.timedelta(hours=1)), (3, "older", "x", T0 - dt.timedelta(hours=1)), (99, "new", "w", T0)]),
               "k", layout=layout, newer_than="ts")
    assert len(plans) == 1 and "Exchange" not in plans[0]
    changed = {(0, "new", "y"), (99, "new", "w")}
    assert {(r.k, r.v, r.p) for r in ws.table("t").collect()} == {(i, "old", "xyz"[i % 3]) for i in range(1, 60)} | changed
    assert ws.table("t").count() == 61


def test_rebuilt_event_days_leave_stored_rows_in_their_buckets(spark, ws, monkeypatch):
    def landed(ids, day, hour):
        return spark.createDataFrame([(i, dt.datetime(2026, 1, day), dt.datetime(2026, 1, 9, hour)) for i in ids],
                                     "entry_id bigint, entry_ts timestamp_ntz, loaded_at timestamp_ntz")

    for day in (1, 2):
        ledger.overwrite_event_days(ws, "t", landed(range(day * 10, day * 10 + 5), day, 1))
    plans, write = [], incremental.insert_into

    def noted(ws, name, rows, **kw):
        plans.append(relations._layout_rows(rows, kw["layout"])._jdf.queryExecution().executedPlan().toString())
        write(ws, name, rows, **kw)

    monkeypatch.setattr(incremental, "insert_into", noted)
    ledger.overwrite_event_days(ws, "t", landed([14, 15], 1, 2))
    assert plans[0].count("Exchange") == 1
    assert sorted((r.entry_id, r.loaded_at.hour) for r in ws.table("t").collect()) == [
        (10, 1), (11, 1), (12, 1), (13, 1), (14, 2), (15, 2), *[(i, 1) for i in range(20, 25)]]
