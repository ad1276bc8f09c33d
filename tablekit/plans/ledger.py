"""Ledger jobs: landing ingest, incremental loads, layouts and retention.

``ledger_entries`` lands in ``loaded_at`` order, one landing day
(``load_date``) at a time; a later row with the same ``entry_id`` restates
the entry.  Incremental jobs are offered one landing day per run, in order,
and each run touches only what its batch needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.incremental import append_new, full_refresh, merge_into, replace_partitions
from tablekit.operators.relations import (
    Layout,
    PartitionColumn,
    RunInterrupted,
    Workspace,
    create_table,
    drop_partitions,
    insert_into,
    list_partitions,
    partition_match,
    publish_table,
    restore_leftover,
)
from tablekit.plans.common import (
    LEDGER_COLUMNS,
    LEDGER_PARTITIONED_COLUMNS,
    current_entries,
    job_workspace,
    ledger,
    norm_currency,
    norm_kind,
)
from tablekit.session import unique_suffix
from tablekit.sources.tables import landing_days, partition_range

BY_LOAD_DATE = Layout(partitioned_by=(PartitionColumn("load_date"),))
BY_ENTRY_DATE = Layout(partitioned_by=(PartitionColumn("entry_date", "date"),))
#: Buckets of entries in ledger tables that are merged or rebuilt by entry, so that stored rows stay where they are.
ENTRY_BUCKETS = 16
ENTRIES = Layout(clustered_by=("entry_id",), buckets=ENTRY_BUCKETS)
ENTRIES_BY_LOAD_DATE = ENTRIES.with_(partitioned_by=BY_LOAD_DATE.partitioned_by)
ENTRIES_BY_ENTRY_DATE = ENTRIES.with_(partitioned_by=BY_ENTRY_DATE.partitioned_by)


def day_batch(rows: DataFrame, day: str) -> DataFrame:
    """The rows of one landing day (a partition filter on ``load_date``)."""
    return rows.where(F.col("load_date") == F.lit(day))


def by_entry(rows: DataFrame) -> DataFrame:
    """Rows dealt by entry as the buckets of the ledger tables are, so that a merge moves them only once."""
    return rows.repartition(ENTRY_BUCKETS, "entry_id")


def landing_table(ws: Workspace, rows: DataFrame, name: str = "ledger_landing") -> DataFrame:
    """The landed rows as a table partitioned by ``load_date``, exactly as received.

    Incremental runs read one landing day each; with this layout that read
    touches one partition instead of scanning every landed file.
    """
    restore_leftover(ws, name)
    if not ws.exists(name):
        publish_table(ws, name, rows, BY_LOAD_DATE)
    return ws.table(name)


# ---------------------------------------------------------------------------
# landing
# ---------------------------------------------------------------------------

def normalise_codes(rows: DataFrame) -> DataFrame:
    """``kind`` lower case and ``currency`` upper case, surrounding spaces removed."""
    return rows.withColumns({"kind": norm_kind(), "currency": norm_currency()})


def quarantine_reason(rows: DataFrame):
    return (F.when(F.col("amount").isNull(), F.lit("null_amount"))
            .when(F.col("currency").isNull(), F.lit("null_currency")))


def ingest_landing(ws: Workspace, rows: DataFrame, name: str = "ledger") -> DataFrame:
    """Land ledger rows into a table partitioned by landing day.

    Codes are normalised; rows with a NULL amount or currency go to
    ``<name>__quarantine`` with a reason; every other row is kept, repeats
    included.  Both tables take a dynamic partition overwrite, so loading a
    landing day again replaces that day instead of adding to it; a table that
    gets none of the day's rows this time loses the old ones.  Landed files
    never change, so the two writes read them directly.
    """
    tagged = normalise_codes(rows).withColumn("reason", quarantine_reason(rows))
    written = {}
    for target, cond, cols in ((name, F.col("reason").isNull(), LEDGER_PARTITIONED_COLUMNS),
                               (name + "__quarantine", F.col("reason").isNotNull(),
                                LEDGER_PARTITIONED_COLUMNS[:-1] + ["reason", "load_date"])):
        part = tagged.where(cond).select(*cols)
        restore_leftover(ws, target)
        if not ws.exists(target):
            create_table(ws, target, part.schema, BY_LOAD_DATE)
        seen = Observation(f"days_{unique_suffix()}")
        insert_into(ws, target, part, overwrite=True, dynamic=True, layout=BY_LOAD_DATE, observe=seen,
                    checks={"days": F.collect_set("load_date")})
        written[target] = set(seen.get["days"])
    for target, days in written.items():
        drop_partitions(ws, target, [{"load_date": day} for day in sorted(set().union(*written.values()) - days)])
    return ws.table(name)


def ledger_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every landed row, then reload the last landing day to show it replaces."""
    ws = job_workspace(spark, "ledger_ing")
    rows = ledger(spark, folder)
    ingest_landing(ws, rows)
    ingest_landing(ws, day_batch(rows, landing_days(rows)[-1]))
    return ws.table("ledger").select(*LEDGER_PARTITIONED_COLUMNS)


LANDING_FROM, LANDING_TO = "2026-03-10", "2026-03-12"


def landing_partition_scan(spark: SparkSession, folder: str, low: str = LANDING_FROM, high: str = LANDING_TO) -> DataFrame:
    """Read landed rows by table name, restricted to a range of landing partitions."""
    ws = job_workspace(spark, "ledger_scan")
    publish_table(ws, "ledger_entries", ledger(spark, folder), BY_LOAD_DATE)
    return ws.table("ledger_entries").where(partition_range("load_date", low, high)).select(*LEDGER_COLUMNS)


# ---------------------------------------------------------------------------
# incremental loads
# ---------------------------------------------------------------------------

def ledger_incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each landing day's rows later than the newest row in the target; no dedup.

    The last day is offered twice to show a replay adds nothing.
    """
    ws = job_workspace(spark, "ledger_app")
    rows = landing_table(ws, ledger(spark, folder))
    days = landing_days(rows)
    for day in days + days[-1:]:
        append_new(ws, "ledger", day_batch(rows, day), "loaded_at")
    return ws.table("ledger").select(*LEDGER_COLUMNS)


def overwrite_event_days(ws: Workspace, name: str, batch: DataFrame) -> DataFrame:
    """Rebuild the event days a landing batch touches and keep every other day.

    A touched day's new contents are the latest row per ``entry_id`` among
    the day's stored rows and the batch; days the batch does not touch keep
    their files (dynamic partition overwrite).  The batch is one partition of
    the landing table, which never changes, so it is read directly.  Stored
    rows lie in buckets of their entry already, so only the batch is shuffled.
    """
    rows = by_entry(batch).withColumn("entry_date", F.to_date("entry_ts"))
    restore_leftover(ws, name)
    if not ws.exists(name):
        return publish_table(ws, name, current_entries(rows), ENTRIES_BY_ENTRY_DATE)
    days = [r.asDict() for r in batch.select(F.to_date("entry_ts").alias("entry_date")).distinct().collect()]
    stored = ws.table(name).where(partition_match(days, ["entry_date"]))
    rebuilt = current_entries(stored.unionByName(rows.select(*stored.columns)))
    return replace_partitions(ws, name, rebuilt, ENTRIES_BY_ENTRY_DATE, frozen=True)


def ledger_insert_overwrite_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger partitioned by event day, kept current by overwriting only touched days."""
    ws = job_workspace(spark, "ledger_iod")
    rows = landing_table(ws, ledger(spark, folder))
    for day in landing_days(rows):
        overwrite_event_days(ws, "ledger_by_day", day_batch(rows, day))
    return ws.table("ledger_by_day").select(*LEDGER_COLUMNS, "entry_date")


def merge_day(ws: Workspace, name: str, rows: DataFrame, day: str, layout: Layout | None = None,
              stop_after: str | None = None) -> DataFrame:
    """One merge run: collapse the day's batch to its latest row per entry and upsert it."""
    batch = current_entries(by_entry(day_batch(rows, day)))
    return merge_into(ws, name, batch, "entry_id", layout=layout, newer_than="loaded_at", stop_after=stop_after)


def ledger_merge_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each landing day into a table keyed by entry_id and partitioned by load_date.

    A restatement moves its entry to a newer landing partition; partitions
    left empty are dropped.
    """
    ws = job_workspace(spark, "ledger_mrg")
    rows = landing_table(ws, ledger(spark, folder))
    for day in landing_days(rows):
        merge_day(ws, "ledger_latest", rows, day, ENTRIES_BY_LOAD_DATE)
    return ws.table("ledger_latest").select(*LEDGER_COLUMNS)


def ledger_full_refresh(ws: Workspace, name: str, rows: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Ignore the target's rows and rebuild it from the whole source."""
    return full_refresh(ws, name, current_entries(rows), layout)


def incremental_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a few incremental merges, then rebuild the table from the whole source on request."""
    ws = job_workspace(spark, "ledger_fr")
    rows = landing_table(ws, ledger(spark, folder))
    for day in landing_days(rows)[:3]:
        merge_day(ws, "ledger_latest", rows, day, BY_LOAD_DATE)
    return ledger_full_refresh(ws, "ledger_latest", rows, BY_LOAD_DATE).select(*LEDGER_COLUMNS)


def _state_table(name: str) -> str:
    return name + "__state"


def record_loaded_day(ws: Workspace, name: str, day: str) -> None:
    """Remember the last landing day merged into ``name``."""
    row = ws.spark.createDataFrame([(day, dt.datetime.now().replace(microsecond=0))],
                                   "last_load_date string, recorded_at timestamp_ntz")
    state = _state_table(name)
    if not ws.exists(state):
        create_table(ws, state, row.schema)
    insert_into(ws, state, row, overwrite=True)


def last_loaded_day(ws: Workspace, name: str) -> str | None:
    state = _state_table(name)
    if not ws.exists(state):
        return None
    got = ws.table(state).agg(F.max("last_load_date")).first()
    return got[0] if got else None


def catch_up(ws: Workspace, name: str, rows: DataFrame, layout: Layout | None = None) -> int:
    """Merge every landing day after the recorded one, oldest first, until none is left."""
    runs = 0
    while True:
        last = last_loaded_day(ws, name)
        pending = rows if last is None else rows.where(F.col("load_date") > F.lit(last))
        nxt = pending.agg(F.min("load_date")).first()[0]
        if nxt is None:
            return runs
        merge_day(ws, name, rows, nxt, layout)
        record_loaded_day(ws, name, nxt)
        runs += 1


CATCHUP_BUILT_UNTIL = "2026-03-10"


def incremental_catchup_batches(spark: SparkSession, folder: str, built_until: str = CATCHUP_BUILT_UNTIL) -> DataFrame:
    """A target built up to one landing day catches up one merge per missing day."""
    ws = job_workspace(spark, "ledger_cu")
    rows = landing_table(ws, ledger(spark, folder))
    publish_table(ws, "ledger_latest", current_entries(rows.where(F.col("load_date") <= F.lit(built_until))), ENTRIES_BY_LOAD_DATE)
    record_loaded_day(ws, "ledger_latest", built_until)
    catch_up(ws, "ledger_latest", rows, ENTRIES_BY_LOAD_DATE)
    return ws.table("ledger_latest").select(*LEDGER_COLUMNS)


def incremental_restart_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Stop one merge run after it moved the target aside, then run the remaining days again."""
    ws = job_workspace(spark, "ledger_rs")
    rows = landing_table(ws, ledger(spark, folder))
    days = landing_days(rows)
    stop = len(days) // 2
    for day in days[:stop]:
        merge_day(ws, "ledger_latest", rows, day, ENTRIES)
    try:
        merge_day(ws, "ledger_latest", rows, days[stop], ENTRIES, stop_after="backed_up")
    except RunInterrupted:
        pass
    restore_leftover(ws, "ledger_latest")
    for day in days[stop - 1:]:
        merge_day(ws, "ledger_latest", rows, day, ENTRIES)
    return ws.table("ledger_latest").select(*LEDGER_COLUMNS)


# ---------------------------------------------------------------------------
# writes into existing tables
# ---------------------------------------------------------------------------

SPLIT_DAY = "2026-03-16"


def append_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Append a batch that lacks memo and attrs; those columns are stored as NULL."""
    from tablekit.operators.relations import append_rows

    ws = job_workspace(spark, "ledger_amc")
    rows = ledger(spark, folder)
    publish_table(ws, "ledger", rows.where(F.col("load_date") < F.lit(SPLIT_DAY)))
    later = rows.where(F.col("load_date") >= F.lit(SPLIT_DAY)).select(
        "status", "currency", "amount", "kind", "load_date", "loaded_at", "entry_ts", "account_id", "entry_id")
    append_rows(ws, "ledger", later)
    return ws.table("ledger").select(*LEDGER_COLUMNS)


def create_table_like_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clone ledger_entries' columns into an empty table partitioned by load_date; report its columns."""
    from tablekit.operators.relations import create_table_like
    from tablekit.plans.common import register_landed

    ws = job_workspace(spark, "ledger_like")
    register_landed(ws, folder, "ledger_entries")
    create_table_like(ws, "ledger_like", "ledger_entries", BY_LOAD_DATE)
    cols = ws.columns("ledger_like")
    meta = [(i, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(meta, "column_index int, column_name string, data_type string, is_partition boolean")


def insert_into_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two appends into an empty partitioned table, each with its columns in another order."""
    from tablekit.operators.relations import create_table_like
    from tablekit.plans.common import register_landed

    ws = job_workspace(spark, "ledger_ins")
    register_landed(ws, folder, "ledger_entries")
    create_table_like(ws, "ledger", "ledger_entries", BY_LOAD_DATE)
    rows = ledger(spark, folder)
    first = rows.where(F.col("load_date") < F.lit(SPLIT_DAY))
    second = rows.where(F.col("load_date") >= F.lit(SPLIT_DAY))
    insert_into(ws, "ledger", first.select(*reversed(first.columns)))
    insert_into(ws, "ledger", second.select(*sorted(second.columns)))
    return ws.table("ledger").select(*LEDGER_PARTITIONED_COLUMNS)


def insert_overwrite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a partitioned table with all rows, then overwrite it with the later landing days."""
    ws = job_workspace(spark, "ledger_ovw")
    rows = ledger(spark, folder)
    publish_table(ws, "ledger", rows, BY_LOAD_DATE)
    later = rows.where(F.col("load_date") >= F.lit(SPLIT_DAY))
    insert_into(ws, "ledger", later.select(*sorted(later.columns)), overwrite=True)
    return ws.table("ledger").select(*LEDGER_PARTITIONED_COLUMNS)


# ---------------------------------------------------------------------------
# layouts and retention of current rows
# ---------------------------------------------------------------------------

def partitioned_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows partitioned by event day (declared ``date``); writing twice gives the same table."""
    ws = job_workspace(spark, "ledger_pt")
    rows = current_entries(ledger(spark, folder)).withColumn("entry_date", F.to_date("entry_ts"))
    for _ in range(2):
        publish_table(ws, "ledger_by_day", rows, BY_ENTRY_DATE)
    return ws.table("ledger_by_day").select(*LEDGER_COLUMNS, "entry_date")


CLUSTERED = Layout(clustered_by=("account_id",), sorted_by=("account_id", "entry_ts"), buckets=64)
RANGE_CLUSTERED = Layout(range_clustered_by=("entry_ts",), sorted_by=("entry_ts", "entry_id"))


def clustered_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows hash-clustered by account into 64 buckets, sorted inside each bucket."""
    ws = job_workspace(spark, "ledger_ct")
    return publish_table(ws, "ledger_by_account", current_entries(ledger(spark, folder)), CLUSTERED).select(*LEDGER_COLUMNS)


NEWEST_FIRST = Layout(clustered_by=("account_id",), sorted_by=("account_id", "entry_ts desc"), buckets=64)


def account_ledger_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows clustered by account, each account's newest entry first within its file."""
    ws = job_workspace(spark, "ledger_nf")
    return publish_table(ws, "ledger_newest_first", current_entries(ledger(spark, folder)), NEWEST_FIRST).select(*LEDGER_COLUMNS)


def range_clustered_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows range-clustered by entry time, so files cover disjoint time ranges."""
    ws = job_workspace(spark, "ledger_rt")
    return publish_table(ws, "ledger_by_time", current_entries(ledger(spark, folder)), RANGE_CLUSTERED).select(*LEDGER_COLUMNS)


def expire_partitions(ws: Workspace, name: str, date_col: str, as_of: dt.date) -> list[dict]:
    """Drop whole partitions older than the table's lifecycle (in days) as of ``as_of``.

    The lifecycle is read from the ``lifecycle`` table property; partitions are
    listed from the catalog, so no data file is read.
    """
    days = int(ws.properties(name)["lifecycle"])
    cutoff = (as_of - dt.timedelta(days=days)).isoformat()
    expired = [p for p in list_partitions(ws, name) if p[date_col] is not None and p[date_col] < cutoff]
    drop_partitions(ws, name, expired)
    return expired


RETENTION_AS_OF = dt.date(2026, 4, 5)


def lifecycle_retention_expire(spark: SparkSession, folder: str, as_of: dt.date = RETENTION_AS_OF) -> DataFrame:
    """Ledger by landing day with a 14-day lifecycle; expire partitions older than the window."""
    ws = job_workspace(spark, "ledger_lc")
    publish_table(ws, "ledger", ledger(spark, folder), BY_LOAD_DATE.with_(lifecycle=14))
    expire_partitions(ws, "ledger", "load_date", as_of)
    return ws.table("ledger").select(*LEDGER_PARTITIONED_COLUMNS)


# ---------------------------------------------------------------------------
# plain reports over the landed rows
# ---------------------------------------------------------------------------

def ledger_dedup_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (entry_id, loaded_at): exact re-deliveries go, restatements stay."""
    return ledger(spark, folder).dropDuplicates(["entry_id", "loaded_at"])


def late_rows_by_entry_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: rows, rows landed on a later day, and the longest delay in whole seconds."""
    return (ledger(spark, folder)
            .groupBy(F.to_date("entry_ts").alias("entry_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.to_date("loaded_at") > F.to_date("entry_ts")).alias("n_late"),
                 F.max(F.timestamp_diff("SECOND", F.col("entry_ts"), F.col("loaded_at"))).alias("max_delay_seconds")))


def top_accounts_by_rows(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most landed rows (ties by smaller id), ranked 1..k.

    The count is map-side combined, so the house account adds one partial row
    per input partition instead of a hot shuffle partition.
    """
    from pyspark.sql import Window

    top = (ledger(spark, folder).where(F.col("account_id").isNotNull())
           .groupBy("account_id").agg(F.count(F.lit(1)).alias("n_rows"))
           .orderBy(F.col("n_rows").desc(), F.col("account_id").asc()).limit(k))
    return top.select(F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("account_id").asc()))
                      .cast("int").alias("rank"), "account_id", "n_rows")


RUN_TS = dt.datetime(2026, 4, 8, 6, 0, 0)


def run_time_stamp(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Stamp each landed row with one run time and typed constants."""
    from tablekit.functions.scalar import run_timestamp, typed_literal

    ts = run_timestamp(run_ts)
    return ledger(spark, folder).select(
        "entry_id", "loaded_at", typed_literal(ts, "timestamp_ntz").alias("run_ts"),
        typed_literal("ledger", "string").alias("batch_label"), typed_literal("0.0125", "decimal(5,4)").alias("fee_rate"))


def timestamp_add_units(spark: SparkSession, folder: str) -> DataFrame:
    """Shift each entry's current time by every calendar and clock unit the time helper accepts."""
    from tablekit.functions.scalar import timestamp_add

    cur = current_entries(ledger(spark, folder).select("entry_id", "entry_ts", "loaded_at"))
    ts = F.col("entry_ts")
    return cur.select(
        "entry_id", "entry_ts",
        timestamp_add(ts, 1, "year").alias("plus_1_year"),
        timestamp_add(ts, 1, "mm").alias("plus_1_month"),
        timestamp_add(ts, 1, "day").alias("plus_1_day"),
        timestamp_add(ts, 1, "hour").alias("plus_1_hour"),
        timestamp_add(ts, 90, "mi").alias("plus_90_minutes"),
        timestamp_add(ts, 30, "ss").alias("plus_30_seconds"),
        timestamp_add(ts, -1, "dd").alias("minus_1_day"),
    )


# ---------------------------------------------------------------------------
# SQL statements of the same results
# ---------------------------------------------------------------------------

LEDGER_CURRENT_SQL = """
SELECT * FROM ledger_entries
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1
"""
LEDGER_ALL_SQL = "SELECT * FROM ledger_entries"
LEDGER_LANDING_INGEST_SQL = """
SELECT * REPLACE (lower(trim(kind)) AS kind, upper(trim(currency)) AS currency)
FROM ledger_entries WHERE amount IS NOT NULL AND currency IS NOT NULL
"""
LANDING_PARTITION_SCAN_SQL = "SELECT * FROM ledger_entries WHERE load_date BETWEEN '2026-03-10' AND '2026-03-12'"
LEDGER_BY_DAY_SQL = f"SELECT *, CAST(entry_ts AS DATE) AS entry_date FROM ({LEDGER_CURRENT_SQL})"
APPEND_MISSING_COLUMNS_SQL = """
SELECT * REPLACE (CASE WHEN load_date < '2026-03-16' THEN memo END AS memo,
                  CASE WHEN load_date < '2026-03-16' THEN attrs END AS attrs)
FROM ledger_entries
"""
INSERT_OVERWRITE_SQL = "SELECT * FROM ledger_entries WHERE load_date >= '2026-03-16'"
LIFECYCLE_RETENTION_SQL = "SELECT * FROM ledger_entries WHERE load_date >= '2026-03-22'"
LEDGER_DEDUP_SQL = """
SELECT * FROM ledger_entries QUALIFY row_number() OVER (PARTITION BY entry_id, loaded_at) = 1
"""
LATE_ROWS_SQL = """
SELECT CAST(entry_ts AS DATE) AS entry_date, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) > CAST(entry_ts AS DATE)) AS n_late,
       max(CAST(floor(epoch_us(loaded_at - entry_ts) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM ledger_entries GROUP BY 1
"""
TOP_ACCOUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, account_id) AS INTEGER) AS rank, account_id, n_rows
FROM (SELECT account_id, count(*) AS n_rows FROM ledger_entries WHERE account_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""
RUN_TIME_STAMP_SQL = """
SELECT entry_id, loaded_at, TIMESTAMP '2026-04-08 06:00:00' AS run_ts, 'ledger' AS batch_label,
       CAST(0.0125 AS DECIMAL(5,4)) AS fee_rate FROM ledger_entries
"""
TIMESTAMP_ADD_UNITS_SQL = f"""
SELECT entry_id, entry_ts, entry_ts + INTERVAL 1 YEAR AS plus_1_year, entry_ts + INTERVAL 1 MONTH AS plus_1_month,
       entry_ts + INTERVAL 1 DAY AS plus_1_day, entry_ts + INTERVAL 1 HOUR AS plus_1_hour,
       entry_ts + INTERVAL 90 MINUTE AS plus_90_minutes, entry_ts + INTERVAL 30 SECOND AS plus_30_seconds,
       entry_ts - INTERVAL 1 DAY AS minus_1_day
FROM ({LEDGER_CURRENT_SQL})
"""
CREATE_TABLE_LIKE_SQL = """
SELECT CAST(column_index AS INTEGER) AS column_index, column_name, data_type, column_name = 'load_date' AS is_partition
FROM (VALUES (0, 'entry_id', 'bigint'), (1, 'account_id', 'bigint'), (2, 'entry_ts', 'timestamp_ntz'),
             (3, 'loaded_at', 'timestamp_ntz'), (4, 'kind', 'string'), (5, 'amount', 'decimal(18,2)'),
             (6, 'currency', 'string'), (7, 'status', 'string'), (8, 'memo', 'string'), (9, 'attrs', 'string'),
             (10, 'load_date', 'string')) t(column_index, column_name, data_type)
"""
