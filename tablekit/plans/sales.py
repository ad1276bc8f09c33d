"""Sales reporting: one wide table of order lines, and totals over it at every level."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.relations import Layout, publish_table, stage
from tablekit.operators.rows import skew_safe_join
from tablekit.plans.common import job_workspace
from tablekit.sources.tables import read_landed

LEVELS = ["ship_month", "customer_region", "c_mktsegment"]


def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with its order, customer, part and supplier; a key without a match leaves its columns NULL.

    Customers are looked up per order, not per line.  All big lookups split
    hot keys and spread lines without one.
    """
    region, nation, customer, supplier, part, orders, lines = (
        read_landed(spark, folder, t) for t in ("region", "nation", "customer", "supplier", "part", "orders", "lineitem"))
    nations = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left").select("n_nationkey", "n_name", "r_name")
    customers = customer.join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left").select(
        F.col("c_custkey").alias("o_custkey"), "c_mktsegment", F.col("n_name").alias("customer_nation"), F.col("r_name").alias("customer_region"))
    suppliers = supplier.join(nations, F.col("s_nationkey") == F.col("n_nationkey"), "left").select(
        F.col("s_suppkey").alias("l_suppkey"), "s_name", F.col("n_name").alias("supplier_nation"))
    parts = part.select(F.col("p_partkey").alias("l_partkey"), "p_brand", "p_type")
    placed = skew_safe_join(orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate", "o_orderstatus", "o_custkey"), customers, "o_custkey")
    sold = lines.select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity",
                        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
                        F.date_format("l_shipdate", "yyyy-MM").alias("ship_month"))
    for lookup, key in ((placed, "l_orderkey"), (parts, "l_partkey"), (suppliers, "l_suppkey")):
        sold = skew_safe_join(sold, lookup, key, counted=lines)
    return sold.select("l_orderkey", "l_linenumber", "o_orderdate", "o_orderstatus", "o_custkey", "c_mktsegment", "customer_nation", "customer_region",
                       "l_partkey", "p_brand", "p_type", "l_suppkey", "s_name", "supplier_nation", "l_quantity", "revenue", "ship_month")


def sales_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table, stored by ship month; a rebuild replaces it."""
    return publish_table(job_workspace(spark, "sales"), "sales", sales_lines(spark, folder), Layout.partitioned("ship_month"))


def distinct_per_level(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Count the distinct values of ``key`` in every group of every level.

    All groups of a value are brought to one task before they are repeated for
    each level, so the repeated rows are reduced where they arise and never move.
    """
    chosen = [c for n in range(len(LEVELS) + 1) for c in itertools.combinations(LEVELS, n)]
    groups = F.array(*[F.struct(F.lit(",".join(kept)).alias("level"), *[(F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in LEVELS])
                       for kept in chosen])
    placed = rows.where(F.col(key).isNotNull()).select(key, *LEVELS).distinct().repartition(key)
    return (placed.select(key, F.explode(groups).alias("group")).select(key, "group.*").distinct()
            .groupBy("level", *LEVELS).agg(F.count(F.lit(1)).alias(name)))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders, customers and revenue by ship month, customer region and market segment, with every subtotal.

    Lines are summed per order first and stored, so the joins run once.
    """
    ws = job_workspace(spark, "sales_cube")
    orders = stage(ws, "orders", sales_lines(spark, folder).groupBy("l_orderkey", "o_custkey", *LEVELS)
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")))
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS])
    lines = (orders.groupBy(*LEVELS).agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
             .cube(*LEVELS).agg(level.alias("level"), F.sum("lines").alias("n_lines"), F.sum("revenue").alias("revenue")))
    parts = [lines, distinct_per_level(orders, "l_orderkey", "n_orders"), distinct_per_level(orders, "o_custkey", "n_customers")]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_lines", "n_orders", "n_customers")]
    return both.groupBy("level", *LEVELS).agg(*counts, F.sum("revenue").alias("revenue"))


SALES_WIDE_TABLE_SQL = """
SELECT l_orderkey, l_linenumber, o_orderdate, o_orderstatus, o_custkey, c_mktsegment, cn.n_name AS customer_nation, r_name AS customer_region,
       l_partkey, p_brand, p_type, l_suppkey, s_name, sn.n_name AS supplier_nation, l_quantity,
       l_extendedprice * (1 - l_discount) AS revenue, strftime(l_shipdate, '%Y-%m') AS ship_month
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN part ON l_partkey = p_partkey LEFT JOIN supplier ON l_suppkey = s_suppkey
LEFT JOIN nation cn ON c_nationkey = cn.n_nationkey LEFT JOIN nation sn ON s_nationkey = sn.n_nationkey
LEFT JOIN region ON cn.n_regionkey = r_regionkey
"""

SALES_CUBE_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(ship_month) = 0 THEN 'ship_month' END, CASE WHEN grouping(customer_region) = 0 THEN 'customer_region' END,
                 CASE WHEN grouping(c_mktsegment) = 0 THEN 'c_mktsegment' END) AS level,
       ship_month, customer_region, c_mktsegment, count(*) AS n_lines, count(DISTINCT l_orderkey) AS n_orders,
       count(DISTINCT o_custkey) AS n_customers, sum(revenue) AS revenue
FROM ({SALES_WIDE_TABLE_SQL}) GROUP BY CUBE (ship_month, customer_region, c_mktsegment)
"""
