"""Row-level building blocks shared by jobs: latest rows, quarantine, skew-safe joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.session import unique_suffix


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: str | Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by`` value.

    One shuffle on the key and a sort inside each partition.  Rows that tie on
    key and order are copies by the table's promise, so any one survives.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order_by] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in orders])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


NULL_KEY_SPREAD = 1024


def split_valid_keys(df: DataFrame, key: str, scope: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid ones and quarantined ones, per the key rules.

    Exact repeats count once.  A NULL key is quarantined with reason
    ``null_key``; every distinct row of a key carrying two or more distinct
    rows (within the same ``scope`` values, such as one dump) is quarantined
    with reason ``conflicting_key``.  Valid rows hold one row per key and
    scope.

    The distinct is an aggregate with map-side combining, so a key repeated
    a million times costs one row per input partition before the shuffle.
    Rows with a NULL key are spread by a hash of the row for the per-key
    count, so they never meet in one task.
    """
    group = [*scope, key]
    distinct = df.dropDuplicates()
    spread = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(NULL_KEY_SPREAD))).otherwise(F.lit(0))
    counted = (distinct.withColumn("__spread", spread)
               .withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*group, "__spread")))
               .drop("__spread"))
    reason = (F.when(F.col(key).isNull(), F.lit("null_key"))
              .when(F.col("__n") > 1, F.lit("conflicting_key")))
    tagged = counted.withColumn("reason", reason).drop("__n")
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def hot_keys(df: DataFrame, key: str, rows_per_task: int | None = None, max_keys: int = 10_000,
             min_hot_rows: int = 1_000) -> DataFrame | None:
    """Keys holding more rows than one task should take, with the salt count each needs.

    The per-key count is map-side combined, so even a key with a third of all
    rows costs one partial row per input partition.  Without ``rows_per_task``
    a task's share is the total over twice the default parallelism, which no
    more keys than that can exceed.  The list is computed once and holds the
    hottest ``max_keys`` keys at most, so it is safe to broadcast.
    """
    total = Observation(f"keys_{unique_suffix()}")
    counts = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
              .observe(total, F.sum("__rows").alias("rows")))
    top = counts.orderBy(F.desc("__rows")).limit(max_keys).collect()
    if rows_per_task is None:
        rows_per_task = max(min_hot_rows, (total.get["rows"] or 0) // (2 * df.sparkSession.sparkContext.defaultParallelism))
    hot = [(r[0], math.ceil(r[1] / rows_per_task)) for r in top if r[1] > rows_per_task]
    if not hot:
        return None
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("__salts", T.IntegerType())])
    return df.sparkSession.createDataFrame(hot, schema)


def skew_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                   condition: Column | None = None, salt_by: Sequence[str] | None = None,
                   rows_per_task: int | None = None, max_hot_keys: int = 10_000,
                   counted: DataFrame | None = None) -> DataFrame:
    """Equi-join on ``key`` (plus an optional residual ``condition``) that splits hot keys and spreads NULL ones.

    Rows of a hot left key are spread over several salts by a deterministic
    hash of ``salt_by`` (so a retried task makes the same split) and the right
    rows of that key are repeated once per salt; cold keys keep salt 0.
    Keys are counted in ``counted`` where that is given: the table that ``left``
    got them from, which saves computing ``left`` twice.
    ``condition`` may refer to ``left`` and ``right`` columns as ``l.<col>``
    and ``r.<col>``.  The output has the left columns, then the right columns
    except the key.
    """
    hot = hot_keys(left if counted is None else counted, key, rows_per_task, max_hot_keys)
    l = left.alias("l")
    r = right.alias("r")
    salt_cols = list(salt_by) if salt_by else left.columns
    # A row without a key matches nothing; a hash of the row stands in for the key, so such rows don't meet in one task.
    spread = F.pmod(F.xxhash64(*[F.col(f"l.{c}") for c in salt_cols]), F.lit(2**31 - 1)).cast(left.schema[key].dataType)
    same_key = F.col(f"l.{key}").isNotNull() & (F.coalesce(F.col(f"l.{key}"), spread) == F.col(f"r.{key}"))
    if hot is not None:
        hot_b = F.broadcast(hot)
        l = (left.join(hot_b, key, "left")
             .withColumn("__salt", F.when(F.col("__salts").isNull(), F.lit(0))
                         .otherwise(F.pmod(F.xxhash64(*salt_cols), F.col("__salts"))))
             .drop("__salts").alias("l"))
        r = (right.join(hot_b, key, "left")
             .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__salts"), F.lit(1)) - 1)))
             .drop("__salts").alias("r"))
        cond = same_key & (F.col("l.__salt") == F.col("r.__salt"))
    else:
        cond = same_key
    if condition is not None:
        cond = cond & condition
    joined = l.join(r, cond, how)
    right_cols = [c for c in right.columns if c != key]
    return joined.select(*[F.col(f"l.{c}") for c in left.columns], *[F.col(f"r.{c}") for c in right_cols])
