"""Account jobs: validate and land the dumps, keep type-2 history, upsert current accounts.

The source ``accounts`` table arrives as full dumps (``account_extracts``, one
``extracted_at`` per dump).  History jobs replay the dumps in order as
snapshot runs; each run reads only its dump (a pushed-down filter on
``extracted_at``), sets NULL and conflicting keys aside and publishes history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.scalar import constant
from tablekit.operators.incremental import merge_into
from tablekit.operators.relations import (
    Layout,
    select_for,
    PartitionColumn,
    RunInterrupted,
    Workspace,
    create_table,
    drop_partitions,
    insert_into,
    publish_table,
    restore_leftover,
    stage,
)
from tablekit.operators.rows import split_valid_keys
from tablekit.operators.snapshot import (
    CHANGE_TYPE,
    SCD_COLUMNS,
    SCD_ID,
    SCD_VALID_FROM,
    SCD_VALID_TO,
    Strategy,
    apply_changes,
    as_of,
    change_set,
    check_strategy,
    current_versions,
    evolve_history,
    last_run,
    set_aside,
    snapshot_run,
    timestamp_strategy,
)
from tablekit.plans.common import ACCOUNT_COLUMNS, EXTRACT_COLUMNS, extracts, job_workspace
from tablekit.session import unique_suffix
from tablekit.sources.tables import account_dump, dump_times

KEY = "account_id"
HISTORY_COLUMNS = ACCOUNT_COLUMNS + list(SCD_COLUMNS)
TIMESTAMP = timestamp_strategy("updated_at")
TIMESTAMP_HARD_DELETES = timestamp_strategy("updated_at", hard_deletes=True)
CHECK_TIER_EMAIL = check_strategy(["tier", "email"])
CHECK_TIER_EMAIL_HARD_DELETES = check_strategy(["tier", "email"], hard_deletes=True)
CHECK_ALL = check_strategy()



def replay_history(ws: Workspace, name: str, rows: DataFrame, strategy: Strategy,
                   dumps: Sequence[dt.datetime] | None = None, layout: Layout | None = None,
                   partition_exprs=None, stop_at: dt.datetime | None = None, stop_after: str = "backed_up") -> DataFrame:
    """Apply account dumps in order as snapshot runs, skipping those that history already holds.

    A run that was stopped is finished or undone first, so a restarted job
    resumes at the first dump not applied yet.  ``stop_at`` stops the run for
    that dump at the point ``stop_after``, as a crash would.
    """
    done = last_run(ws, name)
    for t in dumps if dumps is not None else dump_times(rows):
        if done is None or t > done:
            snapshot_run(ws, name, account_dump(rows, t), KEY, strategy, t, layout=layout,
                         partition_exprs=partition_exprs, stop_after=stop_after if t == stop_at else None)
    return ws.table(name)


def _out(history: DataFrame) -> DataFrame:
    """History in the published column order; a column no dump has carried yet reads as NULL."""
    return select_for(history, HISTORY_COLUMNS, fill_missing=True)


def _history_job(spark: SparkSession, folder: str, strategy: Strategy, prefix: str, upto: int | None = None):
    ws = job_workspace(spark, prefix)
    rows = extracts(spark, folder)
    dumps = dump_times(rows)
    history = replay_history(ws, "account_history", rows, strategy, dumps[:upto] if upto else dumps)
    return ws, rows, dumps, history


def account_snapshot_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 account history, timestamp strategy on ``updated_at``, over every dump."""
    return _history_job(spark, folder, TIMESTAMP, "acct_ts")[3].transform(_out)


def account_snapshot_check_cols(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 account history, check strategy on ``tier`` and ``email``."""
    return _history_job(spark, folder, CHECK_TIER_EMAIL, "acct_cc")[3].transform(_out)


def account_snapshot_check_all(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 account history, check strategy on every column, including one added later."""
    return _history_job(spark, folder, CHECK_ALL, "acct_ca")[3].transform(_out)


def account_snapshot_hard_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp history that also closes versions of accounts that left the source."""
    return _history_job(spark, folder, TIMESTAMP_HARD_DELETES, "acct_hd")[3].transform(_out)


def snapshot_check_cols_hard_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Check history on ``tier`` and ``email`` that also closes versions of accounts that left the source."""
    return _history_job(spark, folder, CHECK_TIER_EMAIL_HARD_DELETES, "acct_cc_hd")[3].transform(_out)


def attribute_changes(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per attribute in which a version differs from the account's version before it, with both values as text."""
    w = Window.partitionBy(KEY).orderBy(SCD_VALID_FROM)
    both = history.select(KEY, SCD_VALID_FROM, *columns, F.row_number().over(w).alias("version"),
                          F.lag(F.struct(*columns)).over(w).alias("before"))
    changes = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.struct(
        F.lit(c).alias("column_name"), F.col(f"before.{c}").cast("string").alias("old_value"), F.col(c).cast("string").alias("new_value")))
        for c in columns])
    return (both.where("version > 1").select(KEY, F.col(SCD_VALID_FROM).alias("changed_at"), F.explode(changes).alias("change"))
            .where("change is not null").select(KEY, "changed_at", "change.*"))


def account_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Audit log: which attribute of which account changed, when, and from what to what."""
    return attribute_changes(account_snapshot_check_all(spark, folder), ACCOUNT_COLUMNS[1:])


def movements(history: DataFrame, moments: Sequence[dt.datetime], group: Column) -> DataFrame:
    """How the number of accounts in each group changed from one moment to the next, and why.

    Each account gives one row per moment at which a version of it was valid;
    its neighbours in time say whether it joined, returned, moved or departed.
    """
    times = F.array(*[F.struct(F.lit(i).alias("i"), constant(t).alias("extracted_at")) for i, t in enumerate(moments)])
    valid = F.filter(times, lambda t: (F.col(SCD_VALID_FROM) <= t.extracted_at)
                     & (F.col(SCD_VALID_TO).isNull() | (t.extracted_at < F.col(SCD_VALID_TO))))
    states = history.select(KEY, group.alias("tier"), F.explode(valid).alias("at")).select(KEY, "tier", "at.i")
    w = Window.partitionBy(KEY).orderBy("i")
    states = states.select("i", "tier", *[f(F.struct("i", "tier")).over(w).alias(name) for name, f in (("before", F.lag), ("after", F.lead))])
    seen, stays = F.col("before.i") == F.col("i") - 1, F.col("after.i") == F.col("i") + 1
    closing = states.select(
        "i", "tier", F.lit(1).alias("closing"), F.col("before").isNull().alias("joined"), (~seen).alias("returned"),
        (seen & ~F.col("before.tier").eqNullSafe(F.col("tier"))).alias("moved_in"))
    opening = states.where(F.col("i") < len(moments) - 1).select(
        (F.col("i") + 1).alias("i"), "tier", F.lit(1).alias("opening"), (~F.coalesce(stays, F.lit(False))).alias("departed"),
        (stays & ~F.col("after.tier").eqNullSafe(F.col("tier"))).alias("moved_out"))
    counts = ("opening", "joined", "returned", "moved_in", "moved_out", "departed", "closing")
    return (closing.unionByName(opening, allowMissingColumns=True).groupBy("i", "tier")
            .agg(*[F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).alias(c) for c in counts])
            .select(times[F.col("i")].extracted_at.alias("extracted_at"), "tier", *counts))


def tier_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts per tier at every dump: those before, joined, returned, moved in and out, departed, and those after."""
    history = snapshot_check_cols_hard_deletes(spark, folder)
    return movements(history, dump_times(extracts(spark, folder)), F.lower(F.trim("tier")))


def by_signup_year() -> dict:
    """Arguments that keep history partitioned by the year in which an account signed up."""
    return {"layout": Layout(partitioned_by=(PartitionColumn("signup_year", "int"),)),
            "partition_exprs": {"signup_year": F.year("signup_at").cast("int")}}


def account_snapshot_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp history partitioned by sign-up year; runs rewrite only partitions they change."""
    ws = job_workspace(spark, "acct_part")
    history = replay_history(ws, "account_history", extracts(spark, folder), TIMESTAMP, **by_signup_year())
    return select_for(history, HISTORY_COLUMNS + ["signup_year"], fill_missing=True)


def account_history_partitioned_restart(spark: SparkSession, folder: str, stop_at: dt.datetime | None = None) -> DataFrame:
    """Stop the run for one dump when it has replaced one of its partitions, then start the job again."""
    ws = job_workspace(spark, "acct_part_restart")
    rows = extracts(spark, folder)
    try:
        replay_history(ws, "account_history", rows, TIMESTAMP, stop_at=stop_at or RESTART_DUMP, stop_after="partition", **by_signup_year())
    except RunInterrupted:
        pass
    history = replay_history(ws, "account_history", rows, TIMESTAMP, **by_signup_year())
    return select_for(history, HISTORY_COLUMNS + ["signup_year"], fill_missing=True)


def snapshot_initial(spark: SparkSession, folder: str) -> DataFrame:
    """First snapshot run: each valid row of the first dump becomes an open version."""
    return _history_job(spark, folder, TIMESTAMP, "acct_init", upto=1)[3].transform(_out)


def snapshot_current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The open versions of timestamp history: the current state of each tracked account."""
    return current_versions(_history_job(spark, folder, TIMESTAMP, "acct_cur")[3]).transform(_out)


POINT_IN_TIME = dt.datetime(2026, 3, 17, 12, 0, 0)


def snapshot_point_in_time(spark: SparkSession, folder: str, moment: dt.datetime = POINT_IN_TIME) -> DataFrame:
    """Each account's tier, country and balance as they were at ``moment``."""
    history = _history_job(spark, folder, TIMESTAMP, "acct_pit")[3]
    return as_of(history, moment).select(KEY, "tier", "country_code", "balance", SCD_ID)


def account_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Versions per account, open versions, first start and last close, from hard-delete history."""
    history = _history_job(spark, folder, TIMESTAMP_HARD_DELETES, "acct_cnt")[3]
    return history.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(F.col(SCD_VALID_TO).isNull()).alias("n_open"),
        F.min(SCD_VALID_FROM).alias("first_valid_from"),
        F.max(SCD_VALID_TO).alias("last_closed"),
    )


def _prepared(rows: DataFrame, t: dt.datetime) -> tuple[DataFrame, DataFrame]:
    valid, quarantined = split_valid_keys(account_dump(rows, t), KEY)
    held = quarantined.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    return valid, held


def snapshot_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """The change rows the last dump would apply to hard-delete history built from the dumps before it."""
    ws, rows, dumps, history = _history_job(spark, folder, TIMESTAMP_HARD_DELETES, "acct_chg", upto=-1)
    t = dumps[-1]
    valid, held = _prepared(rows, t)
    evolved, _, _ = evolve_history(history, valid)
    staged = stage(ws, "account_changes", change_set(evolved, valid, KEY, TIMESTAMP_HARD_DELETES, t, held_keys=held))
    return staged.select(CHANGE_TYPE, KEY, SCD_ID, SCD_VALID_FROM, SCD_VALID_TO)


def snapshot_merge_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a staged change set to history: close matched open versions, add new ids."""
    ws, rows, dumps, history = _history_job(spark, folder, TIMESTAMP_HARD_DELETES, "acct_mrg", upto=-1)
    t = dumps[-1]
    valid, held = _prepared(rows, t)
    evolved, _, _ = evolve_history(history, valid)
    staged = stage(ws, "account_changes", change_set(evolved, valid, KEY, TIMESTAMP_HARD_DELETES, t, held_keys=held))
    try:
        merged = apply_changes(evolved, staged, KEY)
        out = publish_table(ws, "account_history", merged.select(*HISTORY_COLUMNS))
    finally:
        ws.drop("account_changes")
    return out.select(*HISTORY_COLUMNS)


def snapshot_rerun_noop(spark: SparkSession, folder: str) -> DataFrame:
    """Run the last dump once more with the same run time; history must not change."""
    ws, rows, dumps, _ = _history_job(spark, folder, TIMESTAMP_HARD_DELETES, "acct_rerun")
    t = dumps[-1]
    snapshot_run(ws, "account_history", account_dump(rows, t), KEY, TIMESTAMP_HARD_DELETES, t)
    return _out(ws.table("account_history"))


RESTART_DUMP = dt.datetime(2026, 3, 20, 2, 0)


def snapshot_restart_after_failure(spark: SparkSession, folder: str, stop_at: dt.datetime = RESTART_DUMP) -> DataFrame:
    """Stop the run for one dump while it publishes, then start the job again."""
    ws = job_workspace(spark, "acct_restart")
    rows = extracts(spark, folder)
    try:
        replay_history(ws, "account_history", rows, TIMESTAMP, stop_at=stop_at)
    except RunInterrupted:
        pass
    return _out(replay_history(ws, "account_history", rows, TIMESTAMP))


def snapshot_add_columns(spark: SparkSession, folder: str) -> DataFrame:
    """History from three dumps without ``referral_code``; the fourth adds it."""
    history = _history_job(spark, folder, TIMESTAMP, "acct_add", upto=4)[3]
    cols = [c for c in ACCOUNT_COLUMNS if c != "referral_code"] + list(SCD_COLUMNS) + ["referral_code"]
    return history.select(*cols)


# ---------------------------------------------------------------------------
# validation, landing and upserts
# ---------------------------------------------------------------------------

def validate_dumps(rows: DataFrame) -> DataFrame:
    """Rows of each dump that cannot feed history, with a reason.

    ``null_key`` for a NULL ``account_id``; ``conflicting_key`` for every
    distinct row of a key that has two or more distinct rows in one dump.
    Identical repeats count once and are not reported.
    """
    _, quarantined = split_valid_keys(rows, KEY, scope=["extracted_at"])
    return quarantined


def account_extract_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Report NULL-key and conflicting rows of every dump, and keep them in a quarantine table."""
    ws = job_workspace(spark, "acct_val")
    bad = validate_dumps(extracts(spark, folder)).select(*EXTRACT_COLUMNS, "reason")
    return publish_table(ws, "account_quarantine", bad)


STAGING_LAYOUT = Layout(partitioned_by=(PartitionColumn("extracted_at", "timestamp_ntz"),))


def land_dumps(ws: Workspace, rows: DataFrame, name: str = "account_staging") -> DataFrame:
    """Land dumps into a staging table partitioned by dump; reloading a dump replaces it.

    Valid rows (one per key and dump) go to ``name``; quarantined rows go to
    ``<name>__quarantine`` with their reason.  Both writes replace only the
    dumps present in ``rows`` (dynamic partition overwrite); a table that gets
    none of a dump's rows this time loses the old ones.
    """
    written = {}
    valid, quarantined = split_valid_keys(rows, KEY, scope=["extracted_at"])
    data_cols = [c for c in EXTRACT_COLUMNS if c != "extracted_at"] + ["extracted_at"]
    for target, part in ((name, valid.select(*data_cols)),
                         (name + "__quarantine", quarantined.select(*data_cols[:-1], "reason", "extracted_at"))):
        restore_leftover(ws, target)
        if not ws.exists(target):
            create_table(ws, target, part.schema, STAGING_LAYOUT)
        seen = Observation(f"dumps_{unique_suffix()}")
        insert_into(ws, target, part, overwrite=True, dynamic=True, layout=STAGING_LAYOUT, observe=seen,
                    checks={"dumps": F.collect_set("extracted_at")})
        written[target] = set(seen.get["dumps"])
    for target, dumps in written.items():
        drop_partitions(ws, target, [{"extracted_at": t} for t in sorted(set().union(*written.values()) - dumps)])
    return ws.table(name)


def account_extract_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every dump with the declared schema, then reload the last dump to show it replaces."""
    ws = job_workspace(spark, "acct_ing")
    rows = extracts(spark, folder)
    land_dumps(ws, rows)
    last = dump_times(rows)[-1]
    land_dumps(ws, rows.where(F.col("extracted_at") == constant(last)))
    return ws.table("account_staging").select(*EXTRACT_COLUMNS)


def upsert_dumps(ws: Workspace, name: str, rows: DataFrame, layout: Layout | None = None,
                 partition_exprs=None) -> DataFrame:
    """Upsert each dump's valid rows on ``account_id``, in dump order.

    Keys missing from a dump keep their row; NULL and conflicting keys are
    set aside per dump into ``<name>__quarantine`` with their reason.  With a partitioned layout, a row whose partition
    value changes leaves its old partition, and emptied partitions are dropped.
    """
    for t in dump_times(rows):
        valid, quarantined = split_valid_keys(rows.where(F.col("extracted_at") == constant(t)), KEY)
        set_aside(ws, name + "__quarantine", quarantined.select(*EXTRACT_COLUMNS, "reason"), "extracted_at", t)
        batch = valid.select(*EXTRACT_COLUMNS)
        if partition_exprs:
            batch = batch.withColumns(dict(partition_exprs))
        merge_into(ws, name, batch, KEY, layout=layout)
    return ws.table(name)


def account_merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current-accounts table: each account's row from the latest dump where it passed validation."""
    ws = job_workspace(spark, "acct_ups")
    return upsert_dumps(ws, "accounts_current", extracts(spark, folder)).select(*EXTRACT_COLUMNS)


def partition_move_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Current accounts partitioned by sign-up year; moved rows leave, empty partitions go."""
    ws = job_workspace(spark, "acct_move")
    layout = Layout(partitioned_by=(PartitionColumn("signup_year", "int"),))
    table = upsert_dumps(ws, "accounts_current", extracts(spark, folder), layout=layout,
                         partition_exprs={"signup_year": F.year("signup_at").cast("int")})
    return table.groupBy("signup_year").agg(F.count(F.lit(1)).alias("n_accounts"))


# ---------------------------------------------------------------------------
# The same results stated as plain SQL over the landed tables
# ---------------------------------------------------------------------------

# Valid rows of each dump: exact repeats once, no NULL key, no key with two
# distinct rows in the dump.
VALID_DUMP_ROWS_SQL = """
SELECT * EXCLUDE (n) FROM (
  SELECT *, count(*) OVER (PARTITION BY extracted_at, account_id) AS n
  FROM (SELECT DISTINCT * FROM account_extracts WHERE account_id IS NOT NULL))
WHERE n = 1
"""

# Timestamp history without deletes: a key opens a version at its first valid
# dump, and again whenever updated_at beats every earlier valid updated_at of
# that key (a first version with a NULL time is never superseded).
ACCOUNT_HISTORY_TIMESTAMP_SQL = f"""
WITH s AS ({VALID_DUMP_ROWS_SQL}),
r AS (
  SELECT *,
         max(updated_at) OVER (PARTITION BY account_id ORDER BY extracted_at
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
         first_value(updated_at) OVER (PARTITION BY account_id ORDER BY extracted_at) AS first_u,
         row_number() OVER (PARTITION BY account_id ORDER BY extracted_at) AS rn
  FROM s),
v AS (SELECT * FROM r WHERE rn = 1 OR (first_u IS NOT NULL AND updated_at > prev_max))
SELECT account_id, full_name, email, tier, country_code, balance, signup_at, updated_at, referral_code, notes,
       updated_at AS scd_updated_at, updated_at AS scd_valid_from,
       lead(updated_at) OVER (PARTITION BY account_id ORDER BY extracted_at) AS scd_valid_to,
       md5(CAST(account_id AS VARCHAR) || '|' || coalesce(CAST(updated_at AS VARCHAR), '')) AS scd_id
FROM v
"""

SNAPSHOT_CURRENT_VERSIONS_SQL = f"SELECT * FROM ({ACCOUNT_HISTORY_TIMESTAMP_SQL}) WHERE scd_valid_to IS NULL"

SNAPSHOT_POINT_IN_TIME_SQL = f"""
SELECT account_id, tier, country_code, balance, scd_id FROM ({ACCOUNT_HISTORY_TIMESTAMP_SQL})
WHERE scd_valid_from <= TIMESTAMP '2026-03-17 12:00:00'
  AND (scd_valid_to IS NULL OR TIMESTAMP '2026-03-17 12:00:00' < scd_valid_to)
"""

SNAPSHOT_INITIAL_SQL = f"""
SELECT account_id, full_name, email, tier, country_code, balance, signup_at, updated_at, referral_code, notes,
       updated_at AS scd_updated_at, updated_at AS scd_valid_from, CAST(NULL AS TIMESTAMP) AS scd_valid_to,
       md5(CAST(account_id AS VARCHAR) || '|' || coalesce(CAST(updated_at AS VARCHAR), '')) AS scd_id
FROM ({VALID_DUMP_ROWS_SQL}) WHERE extracted_at = (SELECT min(extracted_at) FROM account_extracts)
"""

# Check strategy on tier and email: a version opens at the first valid dump
# and whenever (tier, email) differ from the previous valid dump's values.
ACCOUNT_HISTORY_CHECK_COLS_SQL = f"""
WITH s AS ({VALID_DUMP_ROWS_SQL}),
r AS (
  SELECT *,
         lag(tier) OVER w AS p_tier, lag(email) OVER w AS p_email,
         row_number() OVER w AS rn
  FROM s WINDOW w AS (PARTITION BY account_id ORDER BY extracted_at)),
v AS (SELECT * FROM r WHERE rn = 1 OR p_tier IS DISTINCT FROM tier OR p_email IS DISTINCT FROM email)
SELECT account_id, full_name, email, tier, country_code, balance, signup_at, updated_at, referral_code, notes,
       extracted_at AS scd_updated_at, extracted_at AS scd_valid_from,
       lead(extracted_at) OVER (PARTITION BY account_id ORDER BY extracted_at) AS scd_valid_to,
       md5(CAST(account_id AS VARCHAR) || '|' || CAST(extracted_at AS VARCHAR)) AS scd_id
FROM v
"""

ACCOUNT_HISTORY_CHECK_ALL_SQL = ACCOUNT_HISTORY_CHECK_COLS_SQL.replace(
    "lag(tier) OVER w AS p_tier, lag(email) OVER w AS p_email,",
    "lag(struct_pack(full_name, email, tier, country_code, balance, signup_at, updated_at, notes, referral_code))"
    " OVER w AS p_row,",
).replace(
    "p_tier IS DISTINCT FROM tier OR p_email IS DISTINCT FROM email",
    "p_row IS DISTINCT FROM struct_pack(full_name, email, tier, country_code, balance, signup_at, updated_at, notes,"
    " referral_code)",
)

ACCOUNT_CHANGE_LOG_SQL = f"""
WITH v AS (SELECT *, row_number() OVER w AS version, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in ACCOUNT_COLUMNS[1:])}
           FROM ({ACCOUNT_HISTORY_CHECK_ALL_SQL}) WINDOW w AS (PARTITION BY account_id ORDER BY scd_valid_from)),
c AS (SELECT account_id, scd_valid_from AS changed_at, unnest([{", ".join(
    f"{{'n': '{c}', 'o': CAST(old_{c} AS VARCHAR), 'v': CAST({c} AS VARCHAR)}}" for c in ACCOUNT_COLUMNS[1:])}]) AS x FROM v WHERE version > 1)
SELECT account_id, changed_at, x.n AS column_name, x.o AS old_value, x.v AS new_value FROM c WHERE x.o IS DISTINCT FROM x.v
"""

ACCOUNT_EXTRACT_VALIDATE_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN account_id IS NULL THEN 'null_key'
                 WHEN count(*) OVER (PARTITION BY extracted_at, account_id) > 1 THEN 'conflicting_key' END AS reason
  FROM (SELECT DISTINCT * FROM account_extracts))
WHERE reason IS NOT NULL
"""

ACCOUNT_EXTRACT_INGEST_SQL = f"SELECT {', '.join(EXTRACT_COLUMNS)} FROM ({VALID_DUMP_ROWS_SQL})"

ACCOUNT_MERGE_UPSERT_SQL = f"""
SELECT {', '.join(EXTRACT_COLUMNS)} FROM ({VALID_DUMP_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY extracted_at DESC) = 1
"""

PARTITION_MOVE_CLEANUP_SQL = f"""
SELECT CAST(year(signup_at) AS INTEGER) AS signup_year, count(*) AS n_accounts
FROM ({ACCOUNT_MERGE_UPSERT_SQL}) GROUP BY 1
"""

ACCOUNT_SNAPSHOT_PARTITIONED_SQL = (
    f"SELECT *, CAST(year(signup_at) AS INTEGER) AS signup_year FROM ({ACCOUNT_HISTORY_TIMESTAMP_SQL})")

SNAPSHOT_ADD_COLUMNS_SQL = f"""
SELECT account_id, full_name, email, tier, country_code, balance, signup_at, updated_at, notes,
       scd_updated_at, scd_valid_from, scd_valid_to, scd_id, referral_code
FROM ({ACCOUNT_HISTORY_TIMESTAMP_SQL.replace(
    "FROM account_extracts WHERE account_id IS NOT NULL",
    "FROM account_extracts WHERE account_id IS NOT NULL"
    " AND extracted_at <= TIMESTAMP '2026-03-20 02:00:00'")})
"""
