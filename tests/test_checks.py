import random
from collections import Counter

from pyspark.sql import functions as F

from tablekit.operators.checks import (
    accepted_values_rule,
    not_null_rule,
    orphan_keys,
    profile,
    relations_diff,
    relationships_rule,
    row_rules,
    union_results,
    unique_rule,
    unexpected_values,
)
from tablekit.operators.rows import skew_safe_join


def test_injected_faults_are_counted_exactly(spark):
    # made-up rows with one fault of each kind
    child = spark.createDataFrame([(1, 10, "a"), (2, 10, "a"), (2, 11, "b"), (3, None, "zz"), (4, 99, None)],
                                  "id bigint, parent bigint, code string")
    parent = spark.createDataFrame([(10,), (11,)], "parent bigint")
    res = {r.test_name: (r.failures, r.status) for r in union_results([
        row_rules(child, {"nn": not_null_rule("parent"), "av": accepted_values_rule("code", ["a", "b"])}),
        unique_rule("uq", child, "id"),
        relationships_rule("rel", child, "parent", parent),
    ]).collect()}
    assert res == {"nn": (1, "fail"), "av": (1, "fail"), "uq": (1, "fail"), "rel": (1, "fail")}
    assert [(r.parent, r.n_rows) for r in orphan_keys(child, "parent", parent).collect()] == [(99, 1)]
    bad = {(r.column_name, r.value): r.n_rows for r in unexpected_values(child, {"code": ["a", "b"]}).collect()}
    assert bad == {("code", "zz"): 1}


def test_diff_matches_multiset_brute_force(spark):
    left = [(1, "a"), (1, "a"), (2, None), (3, "c")]
    right = [(1, "a"), (2, None), (2, None), (4, "d")]
    schema = "k bigint, v string"
    got = {(r.side, r.n, r.k, r.v) for r in relations_diff(spark.createDataFrame(left, schema),
                                                            spark.createDataFrame(right, schema)).collect()}
    lc, rc = Counter(left), Counter(right)
    want = {("left_only", n, *row) for row, n in (lc - rc).items()} | {("right_only", n, *row) for row, n in (rc - lc).items()}
    assert got == want


def test_profile_exact_and_estimated(spark):
    df = spark.range(5000).select((F.col("id") % 37).alias("small"), F.col("id").alias("big"),
                                  F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id")).alias("half"))
    exact = {r.column_name: (r.n_rows, r.n_null, r.n_distinct) for r in profile(df, "t").collect()}
    assert exact == {"small": (5000, 0, 37), "big": (5000, 0, 5000), "half": (5000, 2500, 2500)}
    approx = {r.column_name: r.n_distinct for r in profile(df, "t", exact=False).collect()}
    assert approx["small"] == 37
    assert abs(approx["big"] - 5000) <= 250


def test_exact_profile_holds_single_values(spark):
    rows = [(0.0, [1, None], None), (-0.0, [1], "a"), (None, None, "A"), (1.5, [], "a")]
    df = spark.createDataFrame(rows, "x double, l array<int>, s string")
    found = profile(df, "t")
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.column_name: (r.n_rows, r.n_null, r.n_distinct) for r in found.collect()} == {"x": (4, 1, 2), "l": (4, 1, 3), "s": (4, 1, 2)}
    assert [(r.n_rows, r.n_null, r.n_distinct) for r in profile(df.where("false"), "t").collect()] == [(0, 0, 0)] * 3


def test_salted_join_equals_plain_join(spark):
    # one made-up hot key holding most rows
    left = spark.range(3000).select(F.col("id").alias("eid"),
                                    F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 50).alias("k"))
    right = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 100).alias("val"))
    salted = skew_safe_join(left, right, "k", how="left", salt_by=["eid"], rows_per_task=100)
    plain = left.join(right, "k", "left").select("eid", "k", "val")
    assert sorted(map(tuple, salted.select("eid", "k", "val").collect())) == sorted(map(tuple, plain.collect()))
    assert salted.count() == 3000


def test_overlaps_are_found_without_comparing_all_pairs(spark):
    from tablekit.plans.quality import overlapping_versions

    # made-up versions: start and end day, None while open
    rng = random.Random(1)
    versions = [(rng.randrange(6), rng.choice([None, *range(1, 20)]), rng.choice([None, *range(1, 25)])) for _ in range(60)]
    df = spark.createDataFrame(versions, "k int, f int, t int").select(
        "k", *[F.timestamp_add("DAY", F.col(c), F.lit("2026-01-01").cast("timestamp_ntz")).alias(n) for c, n in (("f", "scd_valid_from"), ("t", "scd_valid_to"))])
    want = [v for v in versions if v[1] is not None and any(
        o[0] == v[0] and o[1] is not None and o[1] < v[1] and (o[2] is None or o[2] > v[1]) for o in versions)]
    assert overlapping_versions(df, "k").count() == len(want) > 5
