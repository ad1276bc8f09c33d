"""Streaming account history: one snapshot run per complete account dump in a landing folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tablekit.operators.relations import Workspace
from tablekit.operators.snapshot import Strategy
from tablekit.plans.accounts import replay_history
from tablekit.sources.schemas import ACCOUNT_EXTRACTS
from tablekit.sources.tables import dump_times


def snapshot_stream(spark: SparkSession, landing: str, ws: Workspace, name: str, strategy: Strategy,
                    checkpoints: str, complete_through: dt.datetime | None = None) -> None:
    """Take in every file that has landed so far and apply the complete dumps as snapshot runs, then stop.

    A dump may arrive in any number of files and over several calls.  It counts
    as complete once rows of a later dump have landed, or when it is not later
    than ``complete_through``; until then its rows wait.  Files of a dump must
    therefore land before those of the next one.

    The stream copies each file exactly once into a folder beside its
    checkpoint, and the history records the last dump applied, so a restart
    neither loses nor repeats one.
    """
    landed = f"{checkpoints}/landed"
    q = (spark.readStream.schema(ACCOUNT_EXTRACTS).option("recursiveFileLookup", "true").parquet(landing)
         .writeStream.format("parquet").option("checkpointLocation", f"{checkpoints}/snapshot")
         .trigger(availableNow=True).start(landed))
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    rows = spark.read.schema(ACCOUNT_EXTRACTS).parquet(landed)
    times = dump_times(rows)
    complete = [t for t in times if t < times[-1] or complete_through is not None and t <= complete_through]
    if complete:
        replay_history(ws, name, rows, strategy, complete)
