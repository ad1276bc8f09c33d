"""Incremental loads: append new rows, replace partitions, merge on a key.

A first run (or a full refresh) builds the whole table.  Later runs stage the
batch first, so a lazy source is read once and cannot change mid-write, then
change only what the batch needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablekit.functions.scalar import constant
from tablekit.operators.places import note_places
from tablekit.operators.relations import (
    NO_LAYOUT,
    Layout,
    Workspace,
    _cast_partitions,
    create_table,
    drop_partitions,
    insert_into,
    partition_match,
    publish_table,
    restore_leftover,
    stage,
    table_layout,
)
from tablekit.session import unique_suffix


class NullKeyRejected(ValueError):
    """A merge batch carries rows with a NULL key."""


class RepeatedKeyRejected(ValueError):
    """A merge batch carries several rows with the same key."""


def _refuse_repeats(name: str, batch: DataFrame, key: str) -> None:
    repeated = batch.groupBy(key).count().where("count > 1").select(key).first()
    if repeated:
        raise RepeatedKeyRejected(f"several rows with {key} = {repeated[0]} in the batch for {name}")


def _distinct_partitions(df: DataFrame, cols: Sequence[str]) -> list[dict]:
    """Distinct partition values of ``df``; their number is bounded by the table's partitions."""
    return [r.asDict() for r in df.select(*cols).distinct().collect()]


def full_refresh(ws: Workspace, name: str, rows: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Discard the table's rows and rebuild it from ``rows``, published in place."""
    return publish_table(ws, name, rows, layout)


def append_new(ws: Workspace, name: str, batch: DataFrame, order_col: str,
               layout: Layout | None = None) -> DataFrame:
    """Append the batch rows later than the newest ``order_col`` already in the target.

    Nothing is deduplicated; offering the same rows twice adds nothing.  The
    newest value comes from the target's rows (one narrow column), so a stopped
    run or another writer can't make it wrong.
    """
    restore_leftover(ws, name)
    if not ws.exists(name):
        return publish_table(ws, name, batch, layout)
    newest = ws.table(name).agg(F.max(order_col)).first()[0]
    fresh = batch if newest is None else batch.where(F.col(order_col) > constant(newest))
    staged = stage(ws, name + "__batch", fresh)
    try:
        insert_into(ws, name, staged, layout=layout)
    finally:
        ws.drop(name + "__batch")
    return ws.table(name)


def replace_partitions(ws: Workspace, name: str, batch: DataFrame, layout: Layout | None = None,
                       frozen: bool = False) -> DataFrame:
    """Replace the partitions present in the batch and keep the rest.

    An unpartitioned table is replaced whole.  Uses dynamic partition
    overwrite, so untouched partitions keep their files; new ones are laid out
    as the table is, not one file per task.  The batch is staged
    first unless the caller says it is already ``frozen`` (built from staged
    rows and the target itself).
    """
    layout = layout or NO_LAYOUT
    restore_leftover(ws, name)
    if not ws.exists(name):
        return publish_table(ws, name, batch, layout)
    if not ws.partition_columns(name):
        return publish_table(ws, name, batch, layout)
    if frozen:
        insert_into(ws, name, _cast_partitions(batch, layout), overwrite=True, dynamic=True, layout=table_layout(ws, name))
        return ws.table(name)
    staged = stage(ws, name + "__batch", _cast_partitions(batch, layout))
    try:
        insert_into(ws, name, staged, overwrite=True, dynamic=True, layout=table_layout(ws, name))
    finally:
        ws.drop(name + "__batch")
    return ws.table(name)


def _stage_batch(ws: Workspace, name: str, batch: DataFrame, key: str,
                 parts: Sequence[str] = (), buckets: int | None = None) -> tuple[DataFrame, list[dict]]:
    """Stage a merge batch, in as many buckets of the key as the target has; refuse NULL keys.

    The NULL-key count and the batch's partition values are observed while
    the batch is written, so neither costs another pass.
    """
    obs = Observation(f"batch_{unique_suffix()}")
    tmp = name + "__batch"
    ws.drop(tmp)
    arranged = Layout(clustered_by=(key,), buckets=buckets) if buckets else NO_LAYOUT
    create_table(ws, tmp, batch.schema, arranged)
    checks = {"null_keys": F.count_if(F.col(key).isNull())}
    if parts:
        checks["parts"] = F.collect_set(F.struct(*parts))
    insert_into(ws, tmp, batch, layout=arranged, observe=obs, checks=checks)
    got = obs.get
    if got["null_keys"]:
        ws.drop(tmp)
        raise NullKeyRejected(f"{got['null_keys']} rows with a NULL {key} in the batch for {name}")
    return ws.table(tmp), [r.asDict() for r in got.get("parts", [])]


def _choose(target: DataFrame, batch: DataFrame, key: str, newer_than: str | None) -> DataFrame:
    """Full outer join on the key; a batch row wins unless ``newer_than`` says it is not newer."""
    cols = target.columns
    t = target.select(*[F.col(c).alias("t__" + c) for c in cols])
    b = batch.select(*[F.col(c).alias("b__" + c) for c in cols if c in batch.columns])
    j = t.join(b, F.col("t__" + key) == F.col("b__" + key), "full_outer")
    in_b = F.col("b__" + key).isNotNull()
    in_t = F.col("t__" + key).isNotNull()
    take_b = in_b & ~in_t
    if newer_than:
        take_b = take_b | (in_b & (F.col("b__" + newer_than) > F.col("t__" + newer_than)))
    else:
        take_b = in_b
    return j.select(*[F.when(take_b, F.col("b__" + c) if c in batch.columns else F.lit(None))
                      .otherwise(F.col("t__" + c)).cast(target.schema[c].dataType).alias(c) for c in cols])


def merge_into(ws: Workspace, name: str, batch: DataFrame, key: str, layout: Layout | None = None,
               newer_than: str | None = None, stop_after: str | None = None, keys_per_block: int | None = None) -> DataFrame:
    """Upsert ``batch`` into ``name`` on ``key``: matched rows are replaced, others inserted.

    The batch must hold one row per key (collapse it first); NULL and repeated
    keys are refused.  ``newer_than`` replaces a matched row only when the batch row's
    value in that column is greater, which makes replays harmless.

    Unpartitioned targets are rebuilt and published in place.  Partitioned
    targets rewrite only the affected partitions: the old partitions of
    matched keys plus the batch's partitions.  A partition left with no rows
    is dropped, because a dynamic overwrite leaves it alone.

    Where the target is clustered by ``key``, old and new rows of a key meet in
    their bucket: only the batch is shuffled, never the target.

    With ``keys_per_block``, an index says in which partitions the batch's
    keys may stand, so only those are searched for old rows (see ``places``).
    """
    layout = layout or NO_LAYOUT
    restore_leftover(ws, name)
    if not ws.exists(name):
        if batch.where(F.col(key).isNull()).limit(1).count():
            raise NullKeyRejected(f"rows with a NULL {key} in the first batch for {name}")
        _refuse_repeats(name, batch, key)
        return publish_table(ws, name, batch, layout, stop_after=stop_after)
    target = ws.table(name)
    parts = ws.partition_columns(name)
    stored = table_layout(ws, name)
    buckets = stored.buckets if stored.clustered_by == (key,) and not stored.sorted_by else None
    staged, batch_parts = _stage_batch(ws, name, _cast_partitions(batch, layout) if parts else batch, key, parts, buckets)
    try:
        _refuse_repeats(name, staged, key)
        if not parts:
            merged = _choose(target, staged, key, newer_than)
            kept = not layout.arranged or (layout.clustered_by, layout.buckets, layout.partitioned_by) == ((key,), buckets, ())
            return publish_table(ws, name, merged, layout, stop_after=stop_after, in_place=buckets is not None and kept)
        searched = target
        if keys_per_block:
            searched = target.where(partition_match(note_places(ws, name, staged, key, parts, keys_per_block), parts))
        # A hash table of the batch's keys spares sorting those of the target.
        old = searched.select(key, *parts).join(staged.select(key).hint("shuffle_hash"), key, "left_semi")
        affected = _distinct_partitions(old.select(*parts), parts)
        affected += [p for p in batch_parts if p not in affected]
        if not affected:
            return target
        merged = _choose(target.where(partition_match(affected, parts)), staged, key, newer_than)
        # A dynamic overwrite may read the partitions it replaces: tasks read
        # the old files before the job commits and swaps partition folders.
        obs = Observation(f"kept_{unique_suffix()}")
        insert_into(ws, name, merged, overwrite=True, dynamic=True, observe=obs, layout=None if buckets else stored,
                    checks={"parts": F.collect_set(F.struct(*parts))})
        kept = [r.asDict() for r in obs.get["parts"]]
        drop_partitions(ws, name, [p for p in affected if p not in kept])
        return ws.table(name)
    finally:
        ws.drop(name + "__batch")
