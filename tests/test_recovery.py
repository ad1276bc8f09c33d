"""Stopped, repeated and faulty runs leave tables whole; results don't depend on time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablekit.functions.scalar import constant
from tablekit.operators import incremental, relations, snapshot
from tablekit.operators.relations import Layout, PartitionColumn
from tablekit.session import scoped_settings


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_append_after_a_stopped_rebuild_keeps_all_rows(spark, ws):
    relations.publish_table(ws, "t", spark.range(10))
    with pytest.raises(relations.RunInterrupted):
        relations.publish_table(ws, "t", spark.range(10), stop_after="backed_up")
    assert ids(incremental.append_new(ws, "t", spark.range(13), "id")) == list(range(13))
    with pytest.raises(relations.RunInterrupted):
        relations.publish_table(ws, "t", spark.range(2), stop_after="backed_up")
    table, made = relations.materialize_table(ws, "t", spark.range(1))
    assert not made and ids(table) == list(range(13))


def test_append_heeds_rows_of_other_writers(spark, ws):
    incremental.append_new(ws, "t", spark.range(3), "id")
    relations.insert_into(ws, "t", spark.range(3, 5))
    assert ids(incremental.append_new(ws, "t", spark.range(7), "id")) == list(range(7))


def test_overwrite_with_a_bad_value_leaves_the_old_rows(spark, ws):
    relations.publish_table(ws, "t", spark.range(2))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        relations.bulk_overwrite(ws, "t", spark.createDataFrame([("5",), ("five",)], "id string"))
    assert ids(ws.table("t")) == [0, 1]


def test_merge_refuses_repeated_keys(spark, ws):
    repeated = spark.range(3).union(spark.range(1))
    with pytest.raises(incremental.RepeatedKeyRejected):
        incremental.merge_into(ws, "t", repeated, "id")
    incremental.merge_into(ws, "t", spark.range(3), "id")
    with pytest.raises(incremental.RepeatedKeyRejected):
        incremental.merge_into(ws, "t", repeated, "id")
    assert ids(ws.table("t")) == [0, 1, 2]


def test_partition_filter_holds_thousands_of_partitions(spark):
    rows = spark.range(4000).select(F.col("id").cast("int").alias("a"), (F.col("id") % 7).alias("b")).union(spark.sql("select null, null"))
    assert rows.where(relations.partition_match([{"a": i} for i in range(3000)] + [{"a": None}], ["a"])).count() == 3001
    pairs = [{"a": i, "b": i % 7} for i in range(1000)] + [{"a": None, "b": None}, {"a": 1, "b": 5}]
    assert rows.where(relations.partition_match(pairs, ["a", "b"])).count() == 1001
    assert rows.where(relations.partition_match([], ["a"])).count() == 0


def test_descriptions_survive_a_rebuild(spark, ws):
    relations.publish_table(ws, "t", spark.range(1), Layout(comment="what it is", column_comments={"id": "key"}, properties={"team": "x"}))
    relations.publish_table(ws, "t", spark.range(2))
    layout = relations.table_layout(ws, "t")
    assert (layout.comment, layout.column_comments, layout.properties["team"]) == ("what it is", {"id": "key"}, "x")


def test_time_literals_ignore_the_session_zone(spark):
    for zone in ("UTC", "America/New_York"):
        with scoped_settings(spark, {"spark.sql.session.timeZone": zone}):
            row = spark.range(1).select(constant(dt.datetime(2026, 3, 8, 2, 30)).cast("string").alias("t")).first()
            assert row["t"] == "2026-03-08 02:30:00"


def test_merge_rewrites_partitioned_tables(spark, ws):
    layout = Layout(partitioned_by=(PartitionColumn("day", "int"),))
    rows = spark.range(400).select("id", (F.col("id") % 200).cast("int").alias("day"))
    incremental.merge_into(ws, "t", rows, "id", layout=layout)
    moved = rows.withColumn("day", F.lit(500))
    assert {r["day"] for r in incremental.merge_into(ws, "t", moved, "id", layout=layout).collect()} == {500}
    assert ids(ws.table("t")) == list(range(400))


def test_a_rebuild_keeps_the_layout_but_not_the_progress(spark, ws):
    rows = spark.range(60).select("id", (F.col("id") % 5).alias("account"), (F.col("id") % 3).cast("int").alias("day"))
    layout = Layout(partitioned_by=(PartitionColumn("day", "int"),), clustered_by=("account",), sorted_by=("account", "id desc"), buckets=4,
                    properties={"tablekit.last_run": "2026-03-05T02:00:00", "team": "x"})
    relations.publish_table(ws, "t", rows, layout)
    relations.publish_table(ws, "t", rows.where("id > 3"))
    kept = relations.table_layout(ws, "t")
    assert (kept.partition_names, kept.clustered_by, kept.sorted_by, kept.buckets) == (["day"], ("account",), ("account", "id desc"), 4)
    assert kept.properties == {"team": "x"}
    relations.publish_table(ws, "r", rows, Layout(range_clustered_by=("id",), sorted_by=("id",)))
    relations.publish_table(ws, "r", rows)
    assert relations.table_layout(ws, "r").range_clustered_by == ("id",)
    relations.publish_table(ws, "t", rows.select("id"))
    assert not relations.table_layout(ws, "t").arranged


def dump(spark, day):
    """Made-up accounts: every third one changes each day, one key conflicts and one is missing."""
    changed = dt.datetime(2026, 3, day)
    rows = [(i, f"v{day if i % 3 == 0 else 0}", changed if i % 3 == 0 else dt.datetime(2026, 1, 1), i % 4) for i in range(1, 25)]
    rows += [(99, "a", changed, 1), (99, "b", changed, 1), (None, "c", changed, 1)]
    return spark.createDataFrame(rows, "id long, name string, at timestamp_ntz, part int")


def replay(spark, ws, name, days, **kw):
    for day in days:
        snapshot.snapshot_run(ws, name, dump(spark, day), "id", snapshot.timestamp_strategy("at"), dt.datetime(2026, 3, day), **kw)


@pytest.mark.parametrize("layout, stop", [(None, "staged"), (None, "backed_up"), (Layout(partitioned_by=(PartitionColumn("part", "int"),)), "partition")])
def test_history_continues_after_a_stop_as_if_there_was_none(spark, ws, layout, stop):
    replay(spark, ws, "whole", (1, 2, 3), layout=layout)
    replay(spark, ws, "stopped", (1,), layout=layout)
    with pytest.raises(relations.RunInterrupted):
        replay(spark, ws, "stopped", (2,), layout=layout, stop_after=stop)
    done = snapshot.last_run(ws, "stopped")
    assert done == dt.datetime(2026, 3, 2 if stop == "partition" else 1)
    assert not ws.exists("stopped__rewrite")
    replay(spark, ws, "stopped", range(done.day + 1, 4), layout=layout)
    for suffix in ("", "__quarantine"):
        whole, stopped = (sorted(map(str, ws.table(name + suffix).select(*ws.table("whole" + suffix).columns).collect())) for name in ("whole", "stopped"))
        assert whole == stopped
    assert len(stopped) == 9  # three rows a run, not doubled by the second try


def test_new_partitions_that_are_incomplete_are_dropped(spark, ws):
    layout = Layout(partitioned_by=(PartitionColumn("part", "int"),))
    replay(spark, ws, "h", (1,), layout=layout)
    before = sorted(map(str, ws.table("h").collect()))
    relations.stage(ws, "h__rewrite", ws.table("h").limit(3))  # never marked as complete
    assert snapshot.last_run(ws, "h") == dt.datetime(2026, 3, 1)
    assert sorted(map(str, ws.table("h").collect())) == before and not ws.exists("h__rewrite")


def test_history_rebuilt_empty_takes_its_dumps_in_again(spark, ws):
    replay(spark, ws, "h", (1, 2))
    rows = ws.table("h").count()
    relations.publish_table(ws, "h", ws.table("h").limit(0))
    assert snapshot.last_run(ws, "h") is None
    replay(spark, ws, "h", (1, 2))
    assert ws.table("h").count() == rows
