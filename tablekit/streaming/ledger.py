"""Streaming ledger jobs: ingest, de-duplicate and upsert from a landing folder.

Each job reads the landing folder with the declared schema (no inference),
keeps its progress in a checkpoint folder and can be stopped and started
again: a restart resumes after the last committed micro-batch.

* ``ingest``: normalise codes and write kept rows to a Parquet sink
  partitioned by ``load_date``; a second query writes quarantined rows with a
  reason.  File sinks commit each micro-batch exactly once.
* ``dedup``: drop exact re-deliveries, keeping state bounded by a watermark on
  ``loaded_at``; rows behind the watermark go to a folder of their own.
* ``merge``: upsert each micro-batch into a table keyed by ``entry_id``; a
  replayed micro-batch changes nothing because only newer rows replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.scalar import constant
from tablekit.operators.incremental import merge_into
from tablekit.operators.relations import Layout, Workspace
from tablekit.plans.common import LEDGER_COLUMNS, LEDGER_PARTITIONED_COLUMNS, current_entries
from tablekit.plans.ledger import ENTRIES_BY_LOAD_DATE, by_entry, normalise_codes, quarantine_reason
from tablekit.sources.schemas import LEDGER_ENTRIES


def read_landing(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of ledger rows, oldest files first."""
    return (spark.readStream.schema(LEDGER_ENTRIES).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(landing))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest(spark: SparkSession, landing: str, target: str, quarantine: str, checkpoints: str,
           files_per_batch: int = 1) -> None:
    """Ingest everything that has landed so far, then stop.

    Kept rows go to ``target`` and rows with a NULL amount or currency to
    ``quarantine``, both partitioned by ``load_date``.
    """
    rows = read_landing(spark, landing, files_per_batch)
    tagged = normalise_codes(rows).withColumn("reason", quarantine_reason(rows))
    kept = tagged.where(F.col("reason").isNull()).select(*LEDGER_PARTITIONED_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select(*LEDGER_PARTITIONED_COLUMNS[:-1], "reason", "load_date")
    for df, path, name in ((kept, target, "kept"), (bad, quarantine, "quarantine")):
        q = (df.writeStream.format("parquet").partitionBy("load_date")
             .option("checkpointLocation", f"{checkpoints}/{name}").trigger(availableNow=True).start(path))
        _run(q)


def dedup(spark: SparkSession, landing: str, target: str, late: str, checkpoints: str, delay: str = "1 day",
          files_per_batch: int = 1) -> None:
    """Emit each (entry_id, loaded_at) the first time it is seen; later copies are dropped.

    ``loaded_at`` is part of the key and carries the watermark, so state for
    keys older than the watermark is evicted.  The state can't tell whether an
    older row is new, so it drops them all; those that ``target`` lacks are
    written to ``late``.  Together both folders hold every key once.
    """
    rows = read_landing(spark, landing, files_per_batch)
    # Watermarks need a zoned timestamp; the derived column is a function of
    # loaded_at, so keying on it too changes nothing but lets state expire.
    marked = rows.withColumn("__event_time", F.col("loaded_at").cast("timestamp"))
    firsts = (marked.withWatermark("__event_time", delay)
              .dropDuplicates(["entry_id", "loaded_at", "__event_time"]).drop("__event_time"))
    q = (firsts.writeStream.format("parquet").option("checkpointLocation", f"{checkpoints}/dedup")
         .trigger(availableNow=True).start(target))
    _run(q)
    _keep_late_rows(spark, landing, target, late, checkpoints, delay)


def _keep_late_rows(spark: SparkSession, landing: str, target: str, late: str, checkpoints: str, delay: str) -> None:
    """Write landed rows that ``target`` lacks to ``late``.

    Only rows older than the newest one by more than ``delay`` can be missing,
    and they are looked up among stored rows of their own time range.  A
    replayed batch finds its rows in ``late`` and adds nothing.
    """
    key = ["entry_id", "loaded_at"]
    spark.createDataFrame([], LEDGER_ENTRIES).write.mode("ignore").parquet(late)

    def add_missing(batch: DataFrame, batch_id: int) -> None:
        kept = read_sink(spark, target).select(*key)
        newest = kept.agg(F.max("loaded_at")).first()[0]
        if newest is None:
            return
        old = batch.where(F.col("loaded_at") <= constant(newest) - F.expr(f"INTERVAL {delay}"))
        low, high = old.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        if low is None:
            return
        known = kept.unionByName(read_sink(spark, late).select(*key)).where(F.col("loaded_at").between(constant(low), constant(high)))
        old.dropDuplicates(key).join(known, key, "left_anti").select(*LEDGER_COLUMNS).write.mode("append").parquet(late)

    q = (spark.readStream.schema(LEDGER_ENTRIES).option("recursiveFileLookup", "true").parquet(landing)
         .writeStream.foreachBatch(add_missing).option("checkpointLocation", f"{checkpoints}/late").trigger(availableNow=True).start())
    _run(q)


def merge_stream(spark: SparkSession, landing: str, ws: Workspace, name: str, checkpoints: str,
                 files_per_batch: int = 1, layout: Layout | None = ENTRIES_BY_LOAD_DATE) -> None:
    """Upsert each micro-batch into ``name``: the latest row per entry, replacing only older rows.

    With the default layout the target is partitioned by landing day, so a
    micro-batch rewrites only the days it touches, and clustered by entry, so it
    shuffles only its own rows.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = current_entries(by_entry(batch.select(*LEDGER_COLUMNS)))
        merge_into(ws, name, latest, "entry_id", layout=layout, newer_than="loaded_at")

    q = (read_landing(spark, landing, files_per_batch).writeStream.foreachBatch(upsert)
         .option("checkpointLocation", f"{checkpoints}/merge").trigger(availableNow=True).start())
    _run(q)


def read_sink(spark: SparkSession, path: str, schema=LEDGER_ENTRIES) -> DataFrame:
    """Rows committed by a file sink (its log decides which files count), with the declared schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
