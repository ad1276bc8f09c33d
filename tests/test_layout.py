import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from tablekit.operators.relations import Layout, PartitionColumn, publish_table
from tablekit.plans.ledger import expire_partitions


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def ledgerish(spark, n=4000):
    # made-up rows; account 7 is hot
    return spark.range(n).select(
        F.col("id").alias("entry_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 97).alias("account_id"),
        (F.lit(dt.datetime(2026, 3, 1)).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id") * 37)).alias("entry_ts"))


def test_buckets_one_file_each_and_no_shuffle_join(spark, ws):
    layout = Layout(clustered_by=("account_id",), sorted_by=("account_id", "entry_ts"), buckets=8)
    publish_table(ws, "a", ledgerish(spark), layout)
    publish_table(ws, "b", ledgerish(spark, 1000), layout)
    files = ws.table("a").inputFiles()
    assert len(files) <= 8
    per_file = ws.table("a").select(F.input_file_name().alias("f"), "account_id").distinct()
    assert per_file.groupBy("account_id").count().where("count > 1").count() == 0
    with_broadcast_off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    from tablekit.session import scoped_settings

    with scoped_settings(spark, with_broadcast_off):
        plan = plan_text(ws.table("a").join(ws.table("b"), "account_id"))
    assert "Exchange" not in plan
    assert ws.table("a").count() == 4000


def test_range_clustering_gives_disjoint_files(spark, ws):
    layout = Layout(range_clustered_by=("entry_ts",), sorted_by=("entry_ts", "entry_id"), files=4)
    publish_table(ws, "r", ledgerish(spark), layout)
    spans = (ws.table("r").groupBy(F.input_file_name().alias("f"))
             .agg(F.min("entry_ts").alias("lo"), F.max("entry_ts").alias("hi")).orderBy("lo").collect())
    assert len(spans) > 1
    for a, b in zip(spans, spans[1:]):
        assert a.hi < b.lo


def test_partition_filter_reads_only_its_partitions(spark, ws):
    layout = Layout(partitioned_by=(PartitionColumn("entry_date", "date"),))
    publish_table(ws, "p", ledgerish(spark).withColumn("entry_date", F.to_date("entry_ts")), layout)
    q = ws.table("p").where(F.col("entry_date") == F.lit(dt.date(2026, 3, 1)))
    plan = plan_text(q)
    assert "PartitionFilters: [isnotnull(entry_date" in plan
    assert all("entry_date=2026-03-01" in f for f in q.inputFiles())
    assert dict(ws.table("p").dtypes)["entry_date"] == "date"


def test_lifecycle_expiry_drops_whole_partitions(spark, ws):
    days = spark.range(10).select(F.date_format(F.date_add(F.lit("2026-03-20"), F.col("id").cast("int")),
                                                "yyyy-MM-dd").alias("load_date"), F.col("id"))
    layout = Layout(partitioned_by=(PartitionColumn("load_date"),), lifecycle=5)
    publish_table(ws, "l", days, layout)
    expired = expire_partitions(ws, "l", "load_date", dt.date(2026, 3, 30))
    assert sorted(p["load_date"] for p in expired) == ["2026-03-20", "2026-03-21", "2026-03-22", "2026-03-23", "2026-03-24"]
    assert ws.table("l").agg(F.min("load_date")).first()[0] == "2026-03-25"


def test_newest_rows_stand_first_in_each_bucket(spark, ws):
    layout = Layout(clustered_by=("account_id",), sorted_by=("account_id", "entry_ts desc"), buckets=4)
    table = publish_table(ws, "n", ledgerish(spark), layout)
    per_file = table.select(F.input_file_name().alias("file"), "account_id").distinct()
    assert per_file.groupBy("account_id").count().where("count > 1").count() == 0
    for path in table.inputFiles():
        rows = [(r.account_id, r.entry_ts) for r in spark.read.parquet(path).collect()]
        assert rows == sorted(sorted(rows, key=lambda r: r[1], reverse=True), key=lambda r: r[0])
