"""Type-2 history (snapshots).

A snapshot keeps every version of every source row.  A version is open while
``scd_valid_to`` is NULL; intervals read as ``[scd_valid_from, scd_valid_to)``.

One run is three lazy plans and a publish:

1. ``change_set``: one full outer join of the source with the open versions
   on the key gives zero to two change rows per key (``insert``, ``update``,
   ``delete``).
2. The validated source and the change set are staged as tables, so the
   source is read exactly once; rows set aside (NULL or conflicting keys) are
   appended to ``<name>__quarantine`` when there are any.
3. ``apply_changes``: one full outer join of history with the change set on
   (key, version id) closes matched open versions and adds inserts whose id
   is nowhere in history.  No row is ever removed.
4. The result is published in place (or, for a partitioned history, only the
   partitions holding a closure or an insert are rewritten).

The time of the last run is written together with its rows, so a history that
is rebuilt otherwise takes its sources in anew.  New partitions are complete
in a table of their own before the first old one is replaced; a run that stops
in between is finished by the next one.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.scalar import constant, version_id
from tablekit.operators.relations import (
    NO_LAYOUT,
    PROGRESS,
    Layout,
    PartitionColumn,
    RunInterrupted,
    Workspace,
    _q,
    create_table,
    describe_table,
    drop_partitions,
    insert_into,
    partition_match,
    publish_table,
    restore_leftover,
    stage,
    table_layout,
)
from tablekit.operators.rows import split_valid_keys
from tablekit.session import unique_suffix

SCD_UPDATED_AT = "scd_updated_at"
SCD_VALID_FROM = "scd_valid_from"
SCD_VALID_TO = "scd_valid_to"
SCD_ID = "scd_id"
SCD_COLUMNS = (SCD_UPDATED_AT, SCD_VALID_FROM, SCD_VALID_TO, SCD_ID)
CHANGE_TYPE = "scd_change_type"
LAST_RUN = PROGRESS + "last_run"
#: Marks new partitions as complete: they replace the old ones, whatever happens to the run that made them.
COMPLETE = PROGRESS + "complete"
REWRITE_SUFFIX = "__rewrite"
NTZ = T.TimestampNTZType()


class SchemaChangeRefused(ValueError):
    """A source column changed type in a way history cannot follow losslessly."""


@dataclasses.dataclass(frozen=True)
class Strategy:
    """How a snapshot decides that a source row has changed.

    ``timestamp``: changed when ``updated_at`` is strictly later than the open
    version's start; an equal, older or NULL time is never a change.
    ``check``: changed when one of ``check_cols`` (all source columns when
    None) differs, NULL equal to NULL; the version time is the run time.
    ``hard_deletes`` closes open versions whose key left the source.
    """

    kind: str
    updated_at: str | None = None
    check_cols: tuple[str, ...] | None = None
    hard_deletes: bool = False


def timestamp_strategy(updated_at: str, hard_deletes: bool = False) -> Strategy:
    return Strategy("timestamp", updated_at=updated_at, hard_deletes=hard_deletes)


def check_strategy(check_cols: Sequence[str] | None = None, hard_deletes: bool = False) -> Strategy:
    return Strategy("check", check_cols=tuple(check_cols) if check_cols else None, hard_deletes=hard_deletes)


def _run_lit(run_ts: dt.datetime) -> Column:
    return constant(run_ts)


def _version_time(strategy: Strategy, run_ts: dt.datetime, prefix: str = "") -> Column:
    if strategy.kind == "timestamp":
        return F.col(prefix + strategy.updated_at).cast(NTZ)
    return _run_lit(run_ts)


def initial_versions(source: DataFrame, key: str, strategy: Strategy, run_ts: dt.datetime) -> DataFrame:
    """First run: every source row becomes an open version."""
    u = _version_time(strategy, run_ts)
    return source.withColumns({
        SCD_UPDATED_AT: u,
        SCD_VALID_FROM: u,
        SCD_VALID_TO: F.lit(None).cast(NTZ),
        SCD_ID: version_id(F.col(key), u),
    })


def current_versions(history: DataFrame) -> DataFrame:
    """The open versions: the current state of every tracked key."""
    return history.where(F.col(SCD_VALID_TO).isNull())


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Versions valid at ``moment``; half-open intervals, NULL starts never match."""
    m = constant(moment)
    return history.where((F.col(SCD_VALID_FROM) <= m) & (F.col(SCD_VALID_TO).isNull() | (m < F.col(SCD_VALID_TO))))


def change_set(history: DataFrame, source: DataFrame, key: str, strategy: Strategy, run_ts: dt.datetime,
               held_keys: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Change rows for one run.

    ``insert`` rows hold the new version (source columns and history columns);
    ``update`` and ``delete`` rows hold the key, the old version's id and the
    closing time in ``scd_valid_to``.  ``held_keys`` are keys present in the
    source but set aside (for example conflicting rows); they count as
    unchanged and are never deleted.  ``carry`` columns (partition values) come
    from the old version on ``update``/``delete`` rows and from the source on
    ``insert`` rows.  Inserts whose id already exists are still listed; the
    merge drops them.
    """
    src_cols = source.columns
    hist_cols = set(history.columns)
    s = source.select(*[F.col(c).alias("s__" + c) for c in src_cols], F.lit(False).alias("s__held"))
    if held_keys is not None:
        s = s.unionByName(held_keys.select(F.col(key).alias("s__" + key), F.lit(True).alias("s__held")),
                          allowMissingColumns=True)
    if strategy.kind == "check":
        checked = list(strategy.check_cols) if strategy.check_cols else [
            c for c in src_cols if c != key and c not in carry]
    else:
        checked = []
    o_cols = [key, SCD_ID, SCD_VALID_FROM] + [c for c in checked if c in hist_cols and c not in (key,)]
    o_cols += [c for c in carry if c in hist_cols and c not in o_cols]
    o = current_versions(history).select(*[F.col(c).alias("o__" + c) for c in o_cols])
    j = s.join(o, F.col("s__" + key) == F.col("o__" + key), "full_outer")

    u = _version_time(strategy, run_ts, "s__")
    run = _run_lit(run_ts)
    in_s = F.col("s__" + key).isNotNull() & ~F.coalesce(F.col("s__held"), F.lit(False))
    in_o = F.col("o__" + key).isNotNull()
    if strategy.kind == "timestamp":
        changed = F.coalesce(F.col("o__" + SCD_VALID_FROM) < u, F.lit(False))
    else:
        diffs = [~F.col("s__" + c).eqNullSafe(F.col("o__" + c) if c in hist_cols else F.lit(None)) for c in checked]
        any_diff = F.lit(False)
        for d in diffs:
            any_diff = any_diff | d
        # a version opened at this run time is never superseded by the same run
        changed = any_diff & F.coalesce(F.col("o__" + SCD_VALID_FROM) < run, F.lit(False))
    is_insert = in_s & (~in_o | changed)
    is_update = in_s & in_o & changed
    is_delete = F.lit(strategy.hard_deletes) & in_o & F.col("s__" + key).isNull()
    types = F.filter(F.array(F.when(is_insert, F.lit("insert")), F.when(is_update, F.lit("update")),
                             F.when(is_delete, F.lit("delete"))), lambda x: x.isNotNull())
    e = j.withColumn(CHANGE_TYPE, F.explode(types))
    ins = F.col(CHANGE_TYPE) == "insert"
    upd = F.col(CHANGE_TYPE) == "update"
    out = [F.col(CHANGE_TYPE)]
    for c in src_cols:
        if c == key:
            out.append(F.coalesce(F.col("s__" + key), F.col("o__" + key)).alias(key))
        elif c in carry:
            out.append(F.when(ins, F.col("s__" + c)).otherwise(F.col("o__" + c)).alias(c))
        else:
            out.append(F.when(ins, F.col("s__" + c)).alias(c))
    for c in carry:
        if c not in src_cols:
            out.append(F.col("o__" + c).alias(c))
    closing = F.when(upd, u).otherwise(run)
    out += [
        F.when(ins | upd, u).otherwise(run).alias(SCD_UPDATED_AT),
        F.when(ins | upd, u).otherwise(run).alias(SCD_VALID_FROM),
        F.when(ins, F.lit(None).cast(NTZ)).otherwise(closing).alias(SCD_VALID_TO),
        F.when(ins, version_id(F.coalesce(F.col("s__" + key), F.col("o__" + key)), u))
        .otherwise(F.col("o__" + SCD_ID)).alias(SCD_ID),
    ]
    return e.select(*out)


def apply_changes(history: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge a change set into history.

    ``update``/``delete`` rows set ``scd_valid_to`` on the history row with the
    same key and id, only while it is open; ``insert`` rows are added only if
    their id is nowhere in history, closed rows included.  Joining on the key
    as well as the id keeps a hash collision across keys from closing the
    wrong row.  The output has history's columns.
    """
    cols = history.columns
    c_cols = [c for c in changes.columns]
    c = changes.select(*[F.col(x).alias("c__" + x) for x in c_cols])
    h = history.select(*[F.col(x).alias("h__" + x) for x in cols])
    j = h.join(c, (F.col("h__" + key) == F.col("c__" + key)) & (F.col("h__" + SCD_ID) == F.col("c__" + SCD_ID)),
               "full_outer")
    in_h = F.col("h__" + SCD_ID).isNotNull()
    ctype = F.col("c__" + CHANGE_TYPE)
    closing = in_h & ctype.isin("update", "delete") & F.col("h__" + SCD_VALID_TO).isNull()
    keep = in_h | (ctype == "insert")
    out = []
    for x in cols:
        cx = F.col("c__" + x) if x in c_cols else F.lit(None)
        if x == SCD_VALID_TO:
            out.append(F.when(closing, F.col("c__" + SCD_VALID_TO)).when(in_h, F.col("h__" + x))
                       .otherwise(cx).cast(NTZ).alias(x))
        else:
            out.append(F.when(in_h, F.col("h__" + x)).otherwise(cx.cast(history.schema[x].dataType)).alias(x))
    return j.where(keep).select(*out)


# ---------------------------------------------------------------------------
# schema evolution
# ---------------------------------------------------------------------------

_INTEGRAL = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def widened_type(history_type: T.DataType, source_type: T.DataType) -> T.DataType | None:
    """The type a history column must take to follow its source losslessly; None where they are equal.

    Allowed: a wider integer, a decimal with more integer digits and no fewer
    fraction digits, float to double, and longer text.  A narrower type, more
    fraction digits alone or another kind of type raises ``SchemaChangeRefused``.
    """
    if history_type == source_type:
        return None
    old, new = history_type, source_type
    text = (T.StringType, T.VarcharType, T.CharType)
    wider = False
    if type(old) in _INTEGRAL and type(new) in _INTEGRAL:
        wider = _INTEGRAL[type(new)] > _INTEGRAL[type(old)]
    elif isinstance(old, T.DecimalType) and isinstance(new, T.DecimalType):
        wider = new.precision - new.scale > old.precision - old.scale and new.scale >= old.scale
    elif isinstance(old, text) and isinstance(new, text):
        wider = isinstance(new, T.StringType) or not isinstance(old, T.StringType) and new.length >= old.length
    else:
        wider = isinstance(old, T.FloatType) and isinstance(new, T.DoubleType)
    if not wider:
        raise SchemaChangeRefused(f"cannot change a history column from {old.simpleString()} to {new.simpleString()}")
    return new


def evolve_history(history: DataFrame, source: DataFrame, exclude: Sequence[str] = ()) -> tuple[DataFrame, list[str], dict]:
    """Add new source columns (NULL in older versions) and widen grown types.

    History columns are never dropped; a column missing from the source is
    NULL in new versions.  Returns the evolved history, the added columns and
    the widened ones.
    """
    hist = {f.name: f.dataType for f in history.schema.fields}
    added, widened = [], {}
    out = history
    for f in source.schema.fields:
        if f.name in exclude or f.name in SCD_COLUMNS:
            continue
        if f.name not in hist:
            added.append(f.name)
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
        else:
            w = widened_type(hist[f.name], f.dataType)
            if w is not None:
                widened[f.name] = w
                out = out.withColumn(f.name, F.col(f.name).cast(w))
    return out, added, widened


# ---------------------------------------------------------------------------
# a whole run
# ---------------------------------------------------------------------------

@dataclasses.dataclass
class RunResult:
    history: DataFrame
    first_run: bool
    added_columns: list[str]
    widened_columns: dict
    rewritten_partitions: list[dict] | None = None


def last_run(ws: Workspace, name: str) -> dt.datetime | None:
    """The latest run applied to history ``name``; finishes or undoes a stopped one first."""
    settle_stopped_run(ws, name)
    value = ws.properties(name).get(LAST_RUN) if ws.exists(name) else None
    return dt.datetime.fromisoformat(value) if value else None


def record_run(ws: Workspace, name: str, run_ts: dt.datetime) -> None:
    """Note that the run for ``run_ts`` has been applied to history ``name`` (metadata only)."""
    ws.set_property(name, LAST_RUN, run_ts.isoformat())


def settle_stopped_run(ws: Workspace, name: str) -> None:
    """Bring history back to the state between two runs.

    A backup is restored, complete new partitions are put in place and
    incomplete ones are dropped.
    """
    restore_leftover(ws, name)
    rewrite = name + REWRITE_SUFFIX
    if ws.exists(rewrite):
        run = ws.properties(rewrite).get(COMPLETE)
        if run:
            insert_into(ws, name, ws.table(rewrite), overwrite=True, dynamic=True, layout=table_layout(ws, name))
            record_run(ws, name, dt.datetime.fromisoformat(run))
        ws.drop(rewrite)


def set_aside(ws: Workspace, name: str, rows: DataFrame, run: str, run_ts: dt.datetime) -> None:
    """Keep the rows that a run sets aside, in place of those from an earlier try of the same run.

    ``run`` is the column that holds the run's time; the table is partitioned by it.
    """
    if not ws.exists(name):
        data = [f for f in rows.schema.fields if f.name != run]
        create_table(ws, name, T.StructType([*data, rows.schema[run]]), Layout(partitioned_by=(PartitionColumn(run, "timestamp_ntz"),)))
    have = set(ws.table_columns(name))
    for f in rows.schema.fields:
        if f.name not in have:
            ws.spark.sql(f"ALTER TABLE {ws.qualify(name)} ADD COLUMNS ({_q(f.name)} {f.dataType.simpleString()})")
    drop_partitions(ws, name, [{run: run_ts}])
    insert_into(ws, name, rows, fill_missing=True)


def _history_order(source_cols: Sequence[str], partition_cols: Sequence[str]) -> list[str]:
    data = [c for c in source_cols if c not in partition_cols and c not in SCD_COLUMNS]
    return data + list(SCD_COLUMNS) + list(partition_cols)


def snapshot_run(ws: Workspace, name: str, source: DataFrame, key: str, strategy: Strategy,
                 run_ts: dt.datetime, layout: Layout | None = None,
                 partition_exprs: Mapping[str, Column] | None = None,
                 stop_after: str | None = None) -> RunResult:
    """Apply one source state to the history table ``name``.

    Rows with a NULL key and keys carrying conflicting rows are written to
    ``<name>__quarantine`` with a reason and held back; exact repeats count
    once.  ``partition_exprs`` derive partition columns from source rows; a
    version stays in the partition it was written to.  ``stop_after`` stops
    the run on purpose: while it publishes (see ``publish_table``) or once it
    has replaced one of several partitions (``"partition"``).
    """
    latest = max(filter(None, (last_run(ws, name), run_ts)))
    layout = layout or NO_LAYOUT
    parts = layout.partition_names
    layout = layout.with_(properties={**layout.properties, LAST_RUN: latest.isoformat()})
    src = source.withColumns(dict(partition_exprs)) if partition_exprs else source
    base_cols = [c for c in src.columns if c not in parts]
    src = src.select(*base_cols, *parts)
    if ws.exists(name):
        evolve_history(ws.table(name), src, exclude=parts)  # refuses a change of types before anything is written

    valid, quarantined = split_valid_keys(src, key)
    tagged = valid.withColumn("reason", F.lit(None).cast("string")).unionByName(quarantined)
    obs = Observation(f"source_{unique_suffix()}")
    frozen = stage(ws, name + "__source", tagged, observe=obs,
                   checks={"quarantined": F.count_if(F.col("reason").isNotNull())})
    try:
        if obs.get["quarantined"] or ws.exists(name + "__quarantine"):
            held = frozen.where(F.col("reason").isNotNull()).withColumn("run_ts", _run_lit(run_ts))
            set_aside(ws, name + "__quarantine", held, "run_ts", run_ts)
        valid = frozen.where(F.col("reason").isNull()).drop("reason")
        held = frozen.where(F.col("reason").isNotNull() & F.col(key).isNotNull()).select(key).distinct()

        if not ws.exists(name):
            rows = initial_versions(valid, key, strategy, run_ts)
            rows = rows.select(*_history_order(rows.columns, parts))
            published = publish_table(ws, name, rows, layout, stop_after=stop_after)
            return RunResult(published, True, [], {})

        history = ws.table(name)
        evolved, added, widened = evolve_history(history, valid, exclude=parts)
        changes = change_set(evolved, valid, key, strategy, run_ts, held_keys=held, carry=parts)
        staged = stage(ws, name + "__changes", changes)
        try:
            if parts and not widened:
                rewritten = _rewrite_partitions(ws, name, staged, key, parts, added, valid.schema, latest, stop_after)
                describe_table(ws, name, layout.comment, layout.column_comments)
                return RunResult(ws.table(name), False, added, widened, rewritten)
            merged = apply_changes(evolved, staged, key)
            ordered = _history_order([c for c in merged.columns if c not in SCD_COLUMNS], parts)
            published = publish_table(ws, name, merged.select(*ordered), layout, stop_after=stop_after)
            return RunResult(published, False, added, widened)
        finally:
            ws.drop(name + "__changes")
    finally:
        ws.drop(name + "__source")


def _rewrite_partitions(ws: Workspace, name: str, changes: DataFrame, key: str, parts: Sequence[str], added: Sequence[str],
                        source_schema: T.StructType, run_ts: dt.datetime, stop_after: str | None) -> list[dict]:
    """Rewrite only the history partitions that receive a closure or an insert.

    Candidate partitions come from the staged change set (old partitions of
    closures, new partitions of inserts).  The insert check reads every
    version id of history, not only the candidates, so an id in any partition
    blocks a repeat.  Untouched partitions keep their files.
    """
    for c in added:
        ws.spark.sql(f"ALTER TABLE {ws.qualify(name)} ADD COLUMNS ({_q(c)} {source_schema[c].dataType.simpleString()})")
    history = ws.table(name)
    closures = changes.where(F.col(CHANGE_TYPE).isin("update", "delete"))
    inserts = (changes.where(F.col(CHANGE_TYPE) == "insert")
               .join(history.select(key, SCD_ID), [key, SCD_ID], "left_anti"))
    touched = closures.select(*parts).unionByName(inserts.select(*parts)).distinct().collect()
    specs = [r.asDict() for r in touched]
    if specs:
        in_scope = history.where(partition_match(specs, parts))
        closed = apply_changes(in_scope, closures, key)
        new_rows = inserts.select(*[F.col(c) if c in inserts.columns else F.lit(None).cast(history.schema[c].dataType).alias(c)
                                    for c in history.columns])
        rewritten = stage(ws, name + REWRITE_SUFFIX, closed.unionByName(new_rows))
        ws.set_property(name + REWRITE_SUFFIX, COMPLETE, run_ts.isoformat())
        if stop_after == "partition":
            insert_into(ws, name, rewritten.where(partition_match(specs[:1], parts)), overwrite=True, dynamic=True)
            raise RunInterrupted(f"stopped after replacing one of {len(specs)} partitions of {name}")
        settle_stopped_run(ws, name)
    else:
        record_run(ws, name, run_ts)
    return specs
