"""Customer order history: order aggregates snapshotted at cutoffs as type-2 history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.scalar import constant
from tablekit.operators.snapshot import SCD_ID, SCD_VALID_FROM, SCD_VALID_TO, snapshot_run, timestamp_strategy
from tablekit.plans.common import job_workspace
from tablekit.sources.tables import read_landed

CUTOFFS = (dt.datetime(1997, 1, 1), dt.datetime(1999, 1, 1), dt.datetime(2002, 1, 1))

# The same history stated as one query: distinct per-customer states over the
# cutoffs, each version ending where the customer's next one begins.
CUSTOMER_ORDER_HISTORY_SQL = """
WITH cutoffs(cutoff) AS (
  VALUES (TIMESTAMP '1997-01-01'), (TIMESTAMP '1999-01-01'), (TIMESTAMP '2002-01-01')),
states AS (
  SELECT DISTINCT o_custkey, count(*) AS n_orders, max(o_orderdate) AS scd_valid_from
  FROM orders JOIN cutoffs ON o_orderdate < cutoff
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
  GROUP BY o_custkey, cutoff)
SELECT o_custkey, n_orders, scd_valid_from,
       lead(scd_valid_from) OVER (PARTITION BY o_custkey ORDER BY scd_valid_from) AS scd_valid_to,
       md5(CAST(o_custkey AS VARCHAR) || '|' || strftime(scd_valid_from, '%Y-%m-%d %H:%M:%S')) AS scd_id
FROM states
"""


def order_state(orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """One row per customer with orders before ``cutoff``: order count and latest order time."""
    return (orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()
                         & (F.col("o_orderdate") < constant(cutoff)))
            .groupBy("o_custkey")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.max("o_orderdate").cast("timestamp_ntz").alias("last_order")))


def customer_order_history(spark: SparkSession, orders: DataFrame, cutoffs: Sequence[dt.datetime] = CUTOFFS,
                           ws=None) -> DataFrame:
    """Run a timestamp snapshot keyed on ``o_custkey`` with ``last_order`` as the update time,
    once per cutoff in order, publishing history after each."""
    ws = ws or job_workspace(spark, "orders_hist")
    strategy = timestamp_strategy("last_order")
    for cutoff in cutoffs:
        snapshot_run(ws, "customer_order_history", order_state(orders, cutoff), "o_custkey", strategy, cutoff)
    return ws.table("customer_order_history").select("o_custkey", "n_orders", SCD_VALID_FROM, SCD_VALID_TO, SCD_ID)


def customer_order_history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return customer_order_history(spark, read_landed(spark, folder, "orders"))
