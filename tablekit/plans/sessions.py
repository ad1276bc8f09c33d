"""User sessions, kept current as each day's events arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.scalar import constant
from tablekit.operators.relations import (PROGRESS, Layout, PartitionColumn, RunInterrupted, Workspace, create_table, drop_partitions,
                                          insert_into, list_partitions, publish_table, stage)
from tablekit.plans.common import job_workspace
from tablekit.sources.tables import read_landed

#: A longer pause ends a session.  Events of one clock hour always belong together, so it can't be under an hour.
PAUSE = dt.timedelta(hours=2)
SESSIONS = ("user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint, purchased boolean, end_date date")
SEEN = "user_id bigint, session_start timestamp_ntz, event_id bigint, event_date date"
BY_END_DATE = Layout(partitioned_by=(PartitionColumn("end_date", "date"),))
BY_EVENT_DATE = Layout(partitioned_by=(PartitionColumn("event_date", "date"),))
#: The last day whose events a session table holds.
DAY = PROGRESS + "day"


def finish_day(ws: Workspace, name: str) -> None:
    """Put a prepared day in place, also that of a run that stopped; doing it twice is harmless."""
    ready = name + "__next"
    if not ws.exists(ready):
        return
    day = ws.properties(ready).get(DAY)
    if day is not None:
        before = dt.date.fromisoformat(day) - dt.timedelta(days=1)
        insert_into(ws, name, ws.table(ready), overwrite=True, dynamic=True, layout=BY_END_DATE)
        if ws.table(ready).where(F.col("end_date") == constant(before)).isEmpty():
            drop_partitions(ws, name, [{"end_date": before}])
        ws.set_property(name, DAY, day)
    ws.drop(ready)


def extend_sessions(ws: Workspace, name: str, events: DataFrame, day: dt.date, stop_after: str | None = None) -> DataFrame:
    """Take one day's events into the session table ``name``; a day that it holds already changes nothing.

    ``events`` has ``event_id``, ``user_id``, ``ts``, ``event_type`` and
    ``event_date``.  Only sessions that end within the pause before midnight can
    go on, so a day reads and writes its own partition and the one before.
    Events of one user and hour are combined before they are ordered, so a user with a third
    of all events is a few rows there.  ``<name>__seen`` keeps the event ids of sessions that may go on, since a repeated id
    counts once in a session.  ``stop_after="prepared"`` stops the run on purpose before anything is replaced.
    """
    finish_day(ws, name)
    seen = name + "__seen"
    for table, schema, layout in ((name, SESSIONS, BY_END_DATE), (seen, SEEN, BY_EVENT_DATE)):
        if not ws.exists(table):
            create_table(ws, table, ws.spark.createDataFrame([], schema).schema, layout)
    if ws.properties(name).get(DAY, "") >= day.isoformat():
        return ws.table(name)
    midnight = dt.datetime.combine(day, dt.time())
    may_go_on = F.col("session_end") >= constant(midnight - PAUSE)
    stored = ws.table(name).where(F.col("end_date") == constant(day - dt.timedelta(days=1)))
    oldest = stored.where(may_go_on).agg(F.min(F.to_date("session_start"))).first()[0] or day
    drop_partitions(ws, seen, [{"event_date": dt.date.fromisoformat(p["event_date"])} for p in list_partitions(ws, seen)
                               if p["event_date"] < oldest.isoformat()])

    today = (events.where((F.col("event_date") == constant(day)) & F.col("user_id").isNotNull())
             .withColumn("hour", F.date_trunc("hour", "ts").cast("timestamp_ntz")))
    hours = today.groupBy("user_id", "hour").agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                                                 F.coalesce(F.bool_or(F.col("event_type") == "purchase"), F.lit(False)).alias("purchased"))
    earlier = stored.where(may_go_on).select("user_id", F.col("session_start").alias("first"), F.col("session_end").alias("last"),
                                             "purchased", "n_events")
    in_order = Window.partitionBy("user_id").orderBy("first")
    pause = F.col("first") - F.lag("last").over(in_order)
    pieces = (hours.unionByName(earlier, allowMissingColumns=True)
              .withColumn("starts", F.when(pause.isNull() | (pause > F.lit(PAUSE)), F.col("first")))
              .withColumn("session_start", F.max("starts").over(in_order)))

    # Ids are looked up among those of the stored sessions, so an id counts once however often it comes.
    in_session = today.join(pieces.select("user_id", "hour", "session_start"), ["user_id", "hour"])
    ids = in_session.select("user_id", "session_start", "event_id").distinct()
    known = ws.table(seen).where(F.col("event_date") < constant(day)).drop("event_date")
    new_ids = stage(ws, name + "__ids", ids.join(known, ["user_id", "session_start", "event_id"], "left_anti"))
    counted = new_ids.groupBy("user_id", "session_start").agg(F.count(F.lit(1)).alias("n_new"))
    whole = (pieces.groupBy("user_id", "session_start")
             .agg(F.max("last").alias("session_end"), F.sum("n_events").alias("n_events"), F.bool_or("purchased").alias("purchased"))
             .join(counted, ["user_id", "session_start"], "left")
             .withColumn("n_events", F.coalesce("n_events", F.lit(0)) + F.coalesce("n_new", F.lit(0))).drop("n_new")
             .withColumn("end_date", F.to_date("session_end")))
    ready = stage(ws, name + "__next", whole.unionByName(stored.where(~may_go_on)))
    going_on = ready.where(F.col("session_end") >= constant(midnight + dt.timedelta(days=1) - PAUSE)).select("user_id", "session_start")
    insert_into(ws, seen, new_ids.join(going_on, ["user_id", "session_start"], "left_semi").withColumn("event_date", constant(day)),
                overwrite=True, dynamic=True, layout=BY_EVENT_DATE)
    ws.set_property(name + "__next", DAY, day.isoformat())
    if stop_after == "prepared":
        raise RunInterrupted(f"stopped before replacing sessions of {name}")
    finish_day(ws, name)
    ws.drop(name + "__ids")
    return ws.table(name)


def user_sessions_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of all users after every day's events, taken in one day at a time."""
    ws = job_workspace(spark, "sessions")
    rows = read_landed(spark, folder, "events").where("ts IS NOT NULL").select("event_id", "user_id", F.col("ts").cast("timestamp_ntz").alias("ts"), "event_type")
    events = publish_table(ws, "events_by_day", rows.withColumn("event_date", F.to_date("ts")), BY_EVENT_DATE)
    for part in sorted(list_partitions(ws, "events_by_day"), key=lambda p: p["event_date"]):
        extend_sessions(ws, "user_sessions", events, dt.date.fromisoformat(part["event_date"]))
    return ws.table("user_sessions").drop("end_date")


USER_SESSIONS_SQL = """
WITH e AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR ts - before > INTERVAL 2 HOUR)
                OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS n_events,
       coalesce(bool_or(event_type = 'purchase'), false) AS purchased
FROM s GROUP BY user_id, session
"""
