import datetime as dt

import pytest
from pyspark.sql import functions as F

from people import frame
from tablekit.operators.relations import Layout, PartitionColumn
from tablekit.operators.snapshot import (
    SchemaChangeRefused,
    check_strategy,
    snapshot_run,
    timestamp_strategy,
    widened_type,
)
from pyspark.sql import types as T

T0 = dt.datetime(2030, 1, 1)


def run_batches(spark, ws, kinds, strategy, layout=None, partition_exprs=None):
    sizes = []
    for i, kind in enumerate(kinds):
        snapshot_run(ws, "people_history", frame(spark, kind), "id", strategy, T0 + dt.timedelta(days=i),
                     layout=layout, partition_exprs=partition_exprs)
        sizes.append(ws.table("people_history").count())
    return sizes


def open_per_key(ws):
    return {r[0]: r[1] for r in ws.table("people_history").where("scd_valid_to IS NULL")
            .groupBy("id").count().collect()}


@pytest.mark.parametrize("strategy,expected", [
    (timestamp_strategy("some_date"), [10, 20, 30, 30]),
    (check_strategy(), [10, 20, 30, 40]),
    (check_strategy(["name"]), [10, 20, 20, 30]),
    (check_strategy(["some_date"]), [10, 20, 30, 30]),
])
def test_history_sizes_over_four_batches(spark, ws, strategy, expected):
    assert run_batches(spark, ws, ["base", "added", "later", "renamed"], strategy) == expected
    assert set(open_per_key(ws).values()) == {1}


@pytest.mark.parametrize("kinds,strategy,expected", [
    (["base", "wide", "wide_later"], timestamp_strategy("some_date"), [10, 10, 20]),
    (["base", "wide", "wide_renamed"], check_strategy(), [10, 20, 30]),
    (["base", "wide", "wide_renamed"], check_strategy(["name"]), [10, 10, 20]),
    (["base", "wide", "wide_renamed"], check_strategy(["some_date"]), [10, 10, 10]),
])
def test_history_sizes_with_a_new_column(spark, ws, kinds, strategy, expected):
    assert run_batches(spark, ws, kinds, strategy) == expected
    hist = ws.table("people_history")
    assert "last_initial" in hist.columns
    assert hist.where("scd_valid_from < '2000-01-01' AND last_initial IS NOT NULL AND scd_valid_to IS NOT NULL").count() == 0


def test_versions_close_where_the_next_begins(spark, ws):
    run_batches(spark, ws, ["base", "added", "later"], timestamp_strategy("some_date"))
    rows = ws.table("people_history").where("id = 11").orderBy("scd_valid_from").collect()
    assert len(rows) == 2
    assert rows[0]["scd_valid_to"] == rows[1]["scd_valid_from"] == rows[1]["some_date"]
    assert rows[1]["scd_valid_to"] is None


def test_history_values_and_ids(spark, ws):
    import hashlib

    run_batches(spark, ws, ["base"], timestamp_strategy("some_date"))
    r = ws.table("people_history").where("id = 3").first()
    text = f"3|{r['some_date']:%Y-%m-%d %H:%M:%S}"
    assert r["scd_id"] == hashlib.md5(text.encode()).hexdigest()
    assert r["scd_valid_from"] == r["scd_updated_at"] == r["some_date"]


def test_partitioned_by_year(spark, ws):
    layout = Layout(partitioned_by=(PartitionColumn("year", "int"),))
    exprs = {"year": F.year("some_date").cast("int")}
    strategy = timestamp_strategy("some_date")
    counts = []
    for i, kind in enumerate(["base", "added", "later"]):
        snapshot_run(ws, "people_history", frame(spark, kind), "id", strategy, T0 + dt.timedelta(days=i),
                     layout=layout, partition_exprs=exprs)
        by_year = {r[0]: r[1] for r in ws.table("people_history").groupBy("year").count().collect()}
        counts.append((by_year.get(1976), by_year.get(2009)))
    assert counts == [(2, None), (2, 2), (2, 4)]
    assert ws.partition_columns("people_history") == ["year"]


def test_untouched_partitions_keep_their_files(spark, ws):
    layout = Layout(partitioned_by=(PartitionColumn("year", "int"),))
    exprs = {"year": F.year("some_date").cast("int")}
    strategy = timestamp_strategy("some_date")
    snapshot_run(ws, "people_history", frame(spark, "added"), "id", strategy, T0, layout=layout, partition_exprs=exprs)
    files_1976 = set(ws.spark.table(ws.qualify("people_history")).where("year = 1976").inputFiles())
    snapshot_run(ws, "people_history", frame(spark, "later"), "id", strategy, T0 + dt.timedelta(days=1),
                 layout=layout, partition_exprs=exprs)
    assert set(ws.table("people_history").where("year = 1976").inputFiles()) == files_1976
    assert ws.table("people_history").count() == 30


def test_stale_update_is_not_a_change(spark, ws):
    strategy = timestamp_strategy("some_date")
    snapshot_run(ws, "people_history", frame(spark, "base"), "id", strategy, T0)
    stale = frame(spark, "base").withColumn(
        "name", F.when(F.col("id") == 1, F.lit("renamed")).otherwise(F.col("name"))).withColumn(
        "some_date", F.when(F.col("id") == 1, F.col("some_date") - F.expr("INTERVAL 1 HOUR")).otherwise(F.col("some_date")))
    snapshot_run(ws, "people_history", stale, "id", strategy, T0 + dt.timedelta(days=1))
    assert ws.table("people_history").count() == 10
    assert ws.table("people_history").where("id = 1").first()["name"] == "user_01"


def test_hard_delete_and_return(spark, ws):
    strategy = timestamp_strategy("some_date", hard_deletes=True)
    sizes, opens = [], []
    for i, df in enumerate([frame(spark, "base"), frame(spark, "base").where("id <= 8"), frame(spark, "base")]):
        snapshot_run(ws, "people_history", df, "id", strategy, T0 + dt.timedelta(days=i))
        h = ws.table("people_history")
        sizes.append(h.count())
        opens.append(h.where("scd_valid_to IS NULL").count())
    assert sizes == [10, 10, 10]
    assert opens == [10, 8, 8]
    closed = ws.table("people_history").where("id = 9").first()
    assert closed["scd_valid_to"] == T0 + dt.timedelta(days=1)


def test_return_with_a_later_time_reopens(spark, ws):
    strategy = timestamp_strategy("some_date", hard_deletes=True)
    later = frame(spark, "base").withColumn("some_date", F.col("some_date") + F.expr("INTERVAL 1 HOUR"))
    for i, df in enumerate([frame(spark, "base"), frame(spark, "base").where("id <= 8"), later]):
        snapshot_run(ws, "people_history", df, "id", strategy, T0 + dt.timedelta(days=i))
    h = ws.table("people_history")
    assert h.where("id = 9").count() == 2
    assert h.where("scd_valid_to IS NULL").count() == 10


def test_bad_keys_are_set_aside_and_do_not_count_as_deleted(spark, ws):
    strategy = timestamp_strategy("some_date", hard_deletes=True)
    snapshot_run(ws, "people_history", frame(spark, "base"), "id", strategy, T0)
    base = frame(spark, "base")
    # id 2 arrives twice with different names; one row has no key (made up for the test)
    dirty = base.unionByName(base.where("id = 2").withColumn("name", F.lit("other"))).unionByName(
        base.where("id = 3").withColumn("id", F.lit(None).cast("bigint")))
    later = dirty.withColumn("some_date", F.col("some_date") + F.expr("INTERVAL 1 HOUR"))
    snapshot_run(ws, "people_history", later, "id", strategy, T0 + dt.timedelta(days=1))
    h = ws.table("people_history")
    assert h.where("id = 2").count() == 1 and h.where("id = 2 AND scd_valid_to IS NULL").count() == 1
    assert h.where("id IS NULL").count() == 0
    q = ws.table("people_history__quarantine")
    assert sorted(r[0] for r in q.select("reason").collect()) == ["conflicting_key", "conflicting_key", "null_key"]


def test_null_transitions_make_versions(spark, ws):
    strategy = check_strategy(["name"])
    base = frame(spark, "base")
    nulled = base.withColumn("name", F.when(F.col("id") == 1, F.lit(None)).otherwise(F.col("name")))
    for i, df in enumerate([base, nulled, nulled, base]):
        snapshot_run(ws, "people_history", df, "id", strategy, T0 + dt.timedelta(days=i))
    assert ws.table("people_history").where("id = 1").count() == 3


def test_dropped_column_reads_null_in_new_versions(spark, ws):
    strategy = timestamp_strategy("some_date")
    snapshot_run(ws, "people_history", frame(spark, "wide"), "id", strategy, T0)
    later = frame(spark, "base").withColumn("some_date", F.col("some_date") + F.expr("INTERVAL 1 HOUR"))
    snapshot_run(ws, "people_history", later, "id", strategy, T0 + dt.timedelta(days=1))
    h = ws.table("people_history")
    assert h.where("scd_valid_to IS NULL AND last_initial IS NULL").count() == 10
    assert h.where("scd_valid_to IS NOT NULL AND last_initial IS NOT NULL").count() == 10


def test_partition_move(spark, ws):
    layout = Layout(partitioned_by=(PartitionColumn("year", "int"),))
    exprs = {"year": F.year("some_date").cast("int")}
    strategy = timestamp_strategy("some_date")
    snapshot_run(ws, "people_history", frame(spark, "base"), "id", strategy, T0, layout=layout, partition_exprs=exprs)
    moved = frame(spark, "base").withColumn(
        "some_date", F.when(F.col("id") == 1, F.lit(dt.datetime(2020, 5, 5)).cast("timestamp_ntz")).otherwise(F.col("some_date")))
    snapshot_run(ws, "people_history", moved, "id", strategy, T0 + dt.timedelta(days=1), layout=layout, partition_exprs=exprs)
    rows = {r["year"]: r for r in ws.table("people_history").where("id = 1").collect()}
    assert rows[1976]["scd_valid_to"] == dt.datetime(2020, 5, 5)
    assert rows[2020]["scd_valid_to"] is None


def test_replaying_a_run_changes_nothing(spark, ws):
    strategy = timestamp_strategy("some_date", hard_deletes=True)
    snapshot_run(ws, "people_history", frame(spark, "base"), "id", strategy, T0)
    snapshot_run(ws, "people_history", frame(spark, "later").where("id <= 8"), "id", strategy, T0 + dt.timedelta(days=1))
    before = sorted(map(tuple, ws.table("people_history").collect()))
    snapshot_run(ws, "people_history", frame(spark, "later").where("id <= 8"), "id", strategy, T0 + dt.timedelta(days=1))
    assert sorted(map(tuple, ws.table("people_history").collect())) == before


def test_widening_rules():
    assert widened_type(T.DecimalType(16, 2), T.DecimalType(18, 2)) == T.DecimalType(18, 2)
    assert widened_type(T.IntegerType(), T.LongType()) == T.LongType()
    assert widened_type(T.VarcharType(5), T.VarcharType(9)) == T.VarcharType(9)
    assert widened_type(T.LongType(), T.LongType()) is None
    decimal = T.DecimalType
    for old, new in [(T.LongType(), T.IntegerType()), (decimal(18, 2), decimal(16, 2)), (decimal(18, 2), decimal(20, 4)), (decimal(18, 2), decimal(20, 1)),
                     (T.DoubleType(), T.FloatType()), (T.StringType(), T.VarcharType(9)), (T.LongType(), T.StringType()), (T.StringType(), decimal(10, 2))]:
        with pytest.raises(SchemaChangeRefused):
            widened_type(old, new)
