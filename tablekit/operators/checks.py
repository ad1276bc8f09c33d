"""Data tests, table diffs, profiles and the catalog report.

Every test returns a lazy DataFrame.  Row-level rules on one table become
``count_if`` aggregates in a single scan; key rules are grouped counts; a
relationship rule is an anti-join on pre-aggregated child keys.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.operators.relations import Workspace


def not_null_rule(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def accepted_values_rule(column: str, values: Sequence[str]) -> Column:
    """Rows whose value is not exactly one of ``values``; NULL passes."""
    return F.count_if(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def row_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate row-level rules of one table in one scan; one output row per rule."""
    agg = df.agg(*[r.alias(f"r{i}") for i, r in enumerate(rules.values())])
    pairs = ", ".join(f"'{name}', r{i}" for i, name in enumerate(rules))
    return agg.selectExpr(f"stack({len(rules)}, {pairs}) AS (test_name, failures)")


def duplicate_keys(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Key values occurring more than once, with their row counts."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def unique_rule(name: str, df: DataFrame, key: str) -> DataFrame:
    """Failures: key values occurring more than once, counted once each."""
    return duplicate_keys(df, key).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("test_name"), "failures")


def orphan_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Non-NULL child keys missing from the parent, with their child row counts.

    The child is aggregated per key first (map-side combined, so a hot key
    costs nothing extra), then anti-joined with the parent's distinct keys.
    """
    pk = parent_key or key
    counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    parents = parent.select(F.col(pk).alias(key)).where(F.col(key).isNotNull()).distinct()
    return counts.join(parents, key, "left_anti")


def relationships_rule(name: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    return orphan_keys(child, key, parent, parent_key).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("test_name"), "failures")


def with_status(results: DataFrame) -> DataFrame:
    return results.select("test_name", F.col("failures").cast("bigint").alias("failures"),
                          F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


def union_results(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_status(out)


def unexpected_values(df: DataFrame, accepted: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per column and offending non-NULL value: the rows carrying it, exactly as written.

    The columns are stacked into (column_name, value) pairs and counted with
    one aggregate, so the table is scanned once whatever the column count.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                                         (F.col(c).isNotNull() & ~F.col(c).isin(list(v))).alias("bad"))
                                for c, v in accepted.items()]))
    stacked = df.select(pairs.alias("p")).select("p.*").where("bad")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULLs per required column of one table, in one scan, with pass/fail status."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    out = agg.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, n_null)")
    return out.select(F.lit(table).alias("table_name"), "column_name", F.col("n_null").cast("bigint").alias("n_null"),
                      F.when(F.col("n_null") == 0, "pass").otherwise("fail").alias("status"))


def singular_tests(tests: Mapping[str, DataFrame]) -> DataFrame:
    """One row per test, passing ones included: ``test_name``, the number of offending rows, and ``pass`` or ``fail``.

    A test is a query for offending rows; all are counted in one job.
    """
    counts = [offending.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures") for name, offending in tests.items()]
    return functools.reduce(DataFrame.unionByName, counts).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def relations_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiset difference of two relations with the same columns.

    Each distinct row gets a = its left count and b = its right count in one
    grouped aggregate (NULLs group together); rows with a != b are reported as
    ``left_only`` / ``right_only`` with n = |a - b|.  Equal relations give no rows.
    """
    cols = left.columns
    tagged = (left.select(*cols, F.lit(1).alias("__side"))
              .unionByName(right.select(*cols, F.lit(-1).alias("__side"))))
    net = tagged.groupBy(*cols).agg(F.sum("__side").alias("__net")).where(F.col("__net") != 0)
    return net.select(F.when(F.col("__net") > 0, "left_only").otherwise("right_only").alias("side"),
                      F.abs("__net").cast("bigint").alias("n"), *cols)


def relations_equal(left: DataFrame, right: DataFrame) -> bool:
    return relations_diff(left, right).limit(1).count() == 0


def _cells(df: DataFrame) -> DataFrame:
    """Every cell as (column_name, value text); the text form keeps distinct values distinct."""
    return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                                         for c in df.columns])).alias("p")).select("p.*")


def _exact_text(df: DataFrame, column: str) -> Column:
    """A value as text that is equal for equal values only."""
    kind = df.schema[column].dataType
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(column).cast("string")
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return (F.col(column) + F.lit(0.0).cast(kind)).cast("string")
    if isinstance(kind, (T.ArrayType, T.StructType)):
        return F.when(F.col(column).isNotNull(), F.to_json(F.struct(column)))
    return F.col(column).cast("string")


def _exact_profile(df: DataFrame, table: str) -> DataFrame:
    """Count each column's values one by one: a task holds single values, not a row of all columns for each of them."""
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), _exact_text(df, c).alias("v")) for i, c in enumerate(df.columns)])))
    found = (cells.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n")).groupBy("i")
             .agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("n_null"), F.count("v").alias("n_distinct")))
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "i int, column_name string")
    return names.join(found, "i", "left").select(F.lit(table).alias("table_name"), "column_name",
                                                 *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_null", "n_distinct")])


def profile(df: DataFrame, table: str, exact: bool = True, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Row count, NULL count and distinct count of every column.

    ``exact`` counts distinct values exactly in one pass over the table.
    Otherwise the cells are stacked into (column, value) pairs and one
    HyperLogLog++ estimator per column runs in a single grouped aggregate
    (relative error ``rsd``); columns estimated below ``exact_below`` values
    are counted again exactly over just their cells.
    """
    cols = df.columns
    counts = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    if exact:
        return _exact_profile(df, table)
    row = df.agg(*counts).first()
    cells = _cells(df)
    estimates = {r["column_name"]: r["d"] for r in
                 cells.groupBy("column_name").agg(F.approx_count_distinct("v", rsd).alias("d")).collect()}
    small = [c for c in cols if estimates.get(c, 0) < exact_below]
    if small:
        exact_counts = cells.where(F.col("column_name").isin(small)).groupBy("column_name").agg(
            F.count_distinct("v").alias("d")).collect()
        estimates.update({r["column_name"]: r["d"] for r in exact_counts})
        for c in small:
            estimates.setdefault(c, 0)
    rows = [(table, c, row["__rows"], row[f"n{i}"], int(estimates.get(c, 0))) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, n_rows bigint, n_null bigint, n_distinct bigint")


def _owner(ws: Workspace, name: str) -> str | None:
    described = ws.spark.sql(f"DESCRIBE TABLE EXTENDED {ws.qualify(name)}").where("col_name = 'Owner'").first()
    return described[1] if described else None


def catalog_report(ws: Workspace, marks: bool = False) -> DataFrame:
    """One row per column of every table and view in the workspace's database.

    ``marks`` adds whether a column partitions its table and whether the table
    is bucketed by it, as stored.  Only catalog metadata is read; the report
    has as many rows as there are columns, so it is built on the driver.
    """
    rows = []
    for t in ws.spark.catalog.listTables(ws.database):
        if t.isTemporary:
            continue
        kind, owner = "VIEW" if t.tableType == "VIEW" else "TABLE", _owner(ws, t.name)
        for i, c in enumerate(ws.columns(t.name)):
            rows.append(("spark_catalog", ws.database, t.name, kind, t.description, owner,
                         c.name, i, c.dataType, c.description, bool(c.isPartition), bool(c.isBucket)))
    schema = ("table_database string, table_schema string, table_name string, table_type string, "
              "table_comment string, table_owner string, column_name string, column_index int, "
              "column_type string, column_comment string, is_partition boolean, is_bucket boolean")
    report = ws.spark.createDataFrame(rows, schema)
    return report if marks else report.drop("is_partition", "is_bucket")
