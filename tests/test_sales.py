"""Sales totals: distinct counts at every level, and lookups that count their keys in the table they come from."""

from pyspark.sql import functions as F

from tablekit.operators import rows as R
from tablekit.plans import sales


def test_distinct_counts_equal_a_cube_of_distinct_counts(spark):
    rows = [(i % 17 if i % 19 else None, None if i % 7 == 0 else f"m{i % 3}", None if i % 11 == 0 else f"r{i % 2}", f"s{i % 5}") for i in range(300)]
    df = spark.createDataFrame(rows, "k long, ship_month string, customer_region string, c_mktsegment string")
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in sales.LEVELS])
    want = df.cube(*sales.LEVELS).agg(level.alias("level"), F.count_distinct("k").alias("n")).select("level", *sales.LEVELS, "n")
    found = sales.distinct_per_level(df, "k", "n")
    assert sorted(map(str, found.collect())) == sorted(map(str, want.where("n > 0").collect()))
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()  # rows aren't repeated for each level and shuffled


def test_lookups_count_keys_without_computing_earlier_lookups(spark, small, monkeypatch):
    counted = []
    monkeypatch.setattr(R, "hot_keys", lambda df, *args: counted.append(df))
    sales.sales_lines(spark, small)
    assert len(counted) == 4
    assert not any("Join" in df._jdf.queryExecution().optimizedPlan().toString() for df in counted)
