"""Where the keys of a partitioned table stand, so that a merge finds old rows without reading every partition.

The index of table ``t`` is the table ``t__places``: one row per key and
partition, stored by blocks of neighbouring keys.  Keys that land together are
mostly close to each other, so a batch reads few blocks.  New places are noted
before the table changes: after a stop the index may name a place that a key
never reached or has left, but it never misses one.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.relations import PROGRESS, Layout, PartitionColumn, Workspace, insert_into, partition_match, publish_table

SUFFIX = "__places"
#: Set on the indexed table; a table that is rebuilt loses it, and its index is built again.
INDEXED = PROGRESS + "keys_per_block"
BLOCK = "key_block"


def _places(rows: DataFrame, key: str, parts: Sequence[str], keys_per_block: int) -> DataFrame:
    block = F.floor(F.col(key) / F.lit(keys_per_block)).cast("bigint")
    return rows.select(F.col(key).alias("key"), *[F.col(p).alias(f"at_{p}") for p in parts], block.alias(BLOCK))


def _same(parts: Sequence[str]) -> Column:
    pairs = [F.col("n.key") == F.col("o.key"), *[F.col(f"n.at_{p}").eqNullSafe(F.col(f"o.at_{p}")) for p in parts]]
    return functools.reduce(operator.and_, pairs)


def note_places(ws: Workspace, name: str, batch: DataFrame, key: str, parts: Sequence[str], keys_per_block: int) -> list[dict]:
    """Partitions in which keys of ``batch`` may stand; the batch's own places join the index.

    ``key`` is a whole number.  Only merges that use the index may write to
    the table, or rebuilds that replace it.
    """
    index = name + SUFFIX
    if ws.properties(name).get(INDEXED) != str(keys_per_block):
        publish_table(ws, index, _places(ws.table(name), key, parts, keys_per_block),
                      Layout(partitioned_by=(PartitionColumn(BLOCK, "bigint"),)))
        ws.set_property(name, INDEXED, str(keys_per_block))
    new = _places(batch, key, parts, keys_per_block)
    blocks = [r.asDict() for r in new.select(BLOCK).distinct().collect()]
    stored = ws.table(index).where(partition_match(blocks, [BLOCK]))
    found = stored.join(new.select("key"), "key", "left_semi").select(*[F.col(f"at_{p}").alias(p) for p in parts]).distinct().collect()
    insert_into(ws, index, new.alias("n").join(stored.alias("o"), _same(parts), "left_anti"))
    return [r.asDict() for r in found]
