"""Merges that find old rows through an index of where keys stand."""

import datetime as dt

import pytest

from tablekit.operators import places
from tablekit.operators.incremental import full_refresh, merge_into
from tablekit.operators.relations import Layout, PartitionColumn, list_partitions

BY_P = Layout(partitioned_by=(PartitionColumn("p"),))
T0 = dt.datetime(2026, 1, 1)


def merge(spark, ws, rows, **kw):
    frame = spark.createDataFrame([(k, v, p, T0 + dt.timedelta(hours=h)) for k, v, p, h in rows], "k bigint, v string, p string, ts timestamp_ntz")
    return merge_into(ws, "t", frame, "k", layout=BY_P, newer_than="ts", keys_per_block=10, **kw)


def held(ws):
    return sorted((r.k, r.v, r.p) for r in ws.table("t").collect())


def test_moved_rows_leave_their_old_partition_and_others_keep_their_files(spark, ws):
    merge(spark, ws, [(1, "a", "x", 0), (2, "b", "y", 0), (25, "c", "z", 0), (26, "n", None, 0)])
    untouched = ws.table("t").where("p = 'z'").inputFiles()
    merge(spark, ws, [(1, "a2", "y", 1)])
    merge(spark, ws, [(1, "a3", "x", 2), (30, "d", "x", 2)])
    merge(spark, ws, [(1, "a3", "x", 2), (30, "d", "x", 2)])
    assert held(ws) == [(1, "a3", "x"), (2, "b", "y"), (25, "c", "z"), (26, "n", None), (30, "d", "x")]
    assert ws.table("t").where("p = 'z'").inputFiles() == untouched
    merge(spark, ws, [(26, "m", "z", 3)])
    assert [p["p"] for p in list_partitions(ws, "t")] == ["x", "y", "z"]


def test_index_outlives_a_stop_and_is_built_anew_for_a_rebuilt_table(spark, ws, monkeypatch):
    merge(spark, ws, [(1, "a", "x", 0)])

    def stopped(*args, **kw):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr("tablekit.operators.incremental._choose", stopped)
        with pytest.raises(RuntimeError):
            merge(spark, ws, [(1, "b", "y", 1)])
    merge(spark, ws, [(1, "c", "z", 2)])
    assert held(ws) == [(1, "c", "z")]
    full_refresh(ws, "t", spark.createDataFrame([(1, "r", "w", T0)], "k bigint, v string, p string, ts timestamp_ntz"), BY_P)
    assert places.INDEXED not in ws.properties("t")
    merge(spark, ws, [(1, "s", "x", 5)])
    assert held(ws) == [(1, "s", "x")]
