import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tablekit.plans.accounts import TIMESTAMP_HARD_DELETES, replay_history
from tablekit.plans.common import extracts
from tablekit.sources.schemas import LEDGER_ENTRIES
from tablekit.sources.tables import dump_times
from tablekit.streaming import ledger as stream
from tablekit.streaming.accounts import snapshot_stream


def landed(spark, day, n, start):
    # made-up ledger rows of one landing day; every tenth row is delivered twice
    base = dt.datetime.fromisoformat(day)
    rows = []
    for i in range(n):
        eid = start + i
        r = (eid, 7, base, base + dt.timedelta(minutes=5), day, " Charge" if i % 7 == 0 else "charge",
             None if i % 11 == 0 else Decimal("1.00"), "usd", "settled", None, None)
        rows.append(r)
        if i % 10 == 0:
            rows.append(r)
    return spark.createDataFrame(rows, LEDGER_ENTRIES)


def test_ingest_survives_restart_without_loss_or_doubles(spark, ws):
    landing, target, quarantine, cps = ws.path("landing"), ws.path("out"), ws.path("bad"), ws.path("cp")
    days = ["2026-03-01", "2026-03-02", "2026-03-03"]
    expected = 0
    for i, day in enumerate(days):
        df = landed(spark, day, 40, i * 1000)
        expected += df.where("amount IS NOT NULL").count()
        df.coalesce(1).write.parquet(f"{landing}/day-{day}")
        stream.ingest(spark, landing, target, quarantine, cps)
    out = stream.read_sink(spark, target)
    assert out.count() == expected
    assert out.where("kind <> 'charge' OR currency <> 'USD'").count() == 0
    assert stream.read_sink(spark, quarantine, None).count() > 0


def test_dedup_keeps_first_copy_only(spark, ws):
    landing, target, late, cps = (ws.path(p) for p in ("landing", "out", "late", "cp"))
    for i, day in enumerate(["2026-03-01", "2026-03-02"]):
        landed(spark, day, 30, i * 1000).coalesce(1).write.parquet(f"{landing}/day-{day}")
        stream.dedup(spark, landing, target, late, cps)
    out = stream.read_sink(spark, target)
    assert out.count() == 60
    assert out.groupBy("entry_id", "loaded_at").count().where("count > 1").count() == 0
    assert stream.read_sink(spark, late).isEmpty()


def test_dedup_keeps_rows_behind_the_watermark(spark, ws):
    landing, target, late, cps = (ws.path(p) for p in ("landing", "out", "late", "cp"))
    # the second file of the first day comes ten days late, twice, and repeats rows of the first one
    first = landed(spark, "2026-03-01", 30, 0)
    waves = [first, landed(spark, "2026-03-11", 30, 1000), landed(spark, "2026-03-12", 5, 2000), landed(spark, "2026-03-01", 40, 0), first]
    for i, rows in enumerate(waves):
        rows.coalesce(1).write.parquet(f"{landing}/file-{i}")
        stream.dedup(spark, landing, target, late, cps)
    both = stream.read_sink(spark, target).unionByName(stream.read_sink(spark, late))
    assert stream.read_sink(spark, late).count() == 10
    assert both.count() == both.select("entry_id", "loaded_at").distinct().count() == 75


def test_snapshot_stream_waits_for_all_files_of_a_dump(spark, ws, small):
    landing, cps = ws.path("landing"), ws.path("cp")
    rows = extracts(spark, small)
    times = dump_times(rows)[:3]
    # every dump lands in three parts; the stream stops and restarts in the middle of the second one
    part = F.pmod(F.xxhash64("account_id"), F.lit(3))
    parts = [(t, i) for t in times for i in range(3)]
    for wave in (parts[:4], parts[4:]):
        for t, i in wave:
            rows.where((F.col("extracted_at") == F.lit(t)) & (F.coalesce(part, F.lit(0)) == i)).write.parquet(
                f"{landing}/{t:%Y%m%d%H%M}-{i}")
        snapshot_stream(spark, landing, ws, "streamed", TIMESTAMP_HARD_DELETES, cps)
    snapshot_stream(spark, landing, ws, "streamed", TIMESTAMP_HARD_DELETES, cps, complete_through=times[-1])
    want = replay_history(ws, "direct", rows, TIMESTAMP_HARD_DELETES, times)
    got = ws.table("streamed")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want.select(got.columns)).isEmpty()
