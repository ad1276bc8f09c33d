import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.operators.relations import (
    ContractViolation,
    Layout,
    PartitionColumn,
    RunInterrupted,
    bulk_overwrite,
    create_table,
    create_table_like,
    enforce_contract,
    insert_into,
    materialize_table,
    publish_table,
    publish_view,
    restore_leftover,
    staging_table,
)
from tablekit.session import scoped_settings

BY_P = Layout(partitioned_by=(PartitionColumn("p"),))


def rows(spark, n, p="a"):
    return spark.range(n).select(F.col("id"), F.lit(p).alias("p"))


def test_publish_swaps_and_reads_back(spark, ws):
    publish_table(ws, "t", rows(spark, 3))
    publish_table(ws, "t", rows(spark, 5))
    assert ws.table("t").count() == 5
    assert not ws.exists("t__backup") and not ws.exists("t__stage")


def test_partitioned_publish_twice_does_not_double(spark, ws):
    df = rows(spark, 4, "a").unionByName(rows(spark, 2, "b"))
    publish_table(ws, "t", df, BY_P)
    publish_table(ws, "t", df, BY_P)
    assert ws.table("t").count() == 6
    assert ws.partition_columns("t") == ["p"]


def test_stop_after_backup_is_restored_next_run(spark, ws):
    publish_table(ws, "t", rows(spark, 3))
    with pytest.raises(RunInterrupted):
        publish_table(ws, "t", rows(spark, 7), stop_after="backed_up")
    assert not ws.exists("t") and ws.exists("t__backup")
    assert restore_leftover(ws, "t") == "restored backup"
    assert ws.table("t").count() == 3


def test_failed_check_leaves_old_table(spark, ws):
    publish_table(ws, "t", rows(spark, 3))
    bad = rows(spark, 5).withColumn("id", F.when(F.col("id") == 2, F.lit(None)).otherwise(F.col("id")))
    with pytest.raises(ContractViolation):
        publish_table(ws, "t", bad, checks={"nulls": F.count_if(F.col("id").isNull())})
    assert ws.table("t").count() == 3 and not ws.exists("t__stage")


def test_table_view_table(spark, ws):
    publish_table(ws, "src", rows(spark, 4))
    sql = f"SELECT id * 2 AS id FROM {ws.qualify('src')}"
    publish_table(ws, "m", spark.sql(sql))
    publish_view(ws, "m", sql)
    assert ws.kind("m") == "VIEW"
    publish_table(ws, "m", spark.sql(sql))
    assert ws.kind("m") == "TABLE" and ws.table("m").count() == 4


def test_materialize_table_leaves_existing(spark, ws):
    materialize_table(ws, "m", rows(spark, 2))
    _, created = materialize_table(ws, "m", rows(spark, 9))
    assert not created and ws.table("m").count() == 2


def test_staging_table_is_dropped_even_on_failure(spark, ws):
    with pytest.raises(RuntimeError):
        with staging_table(ws, "scratch", rows(spark, 3)) as frozen:
            assert frozen.count() == 3
            assert ws.properties("scratch")["lifecycle"] == "1"
            raise RuntimeError("boom")
    assert not ws.exists("scratch")


def test_insert_matches_columns_by_name_and_refuses_views(spark, ws):
    create_table(ws, "t", T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())]))
    insert_into(ws, "t", spark.createDataFrame([("x", 1)], "b string, a bigint"))
    assert ws.table("t").first().asDict() == {"a": 1, "b": "x"}
    spark.sql(f"CREATE VIEW {ws.qualify('v')} AS SELECT 1 AS a")
    with pytest.raises(ValueError):
        insert_into(ws, "v", spark.createDataFrame([(1,)], "a bigint"))


def test_bulk_overwrite_needs_the_table(spark, ws):
    with pytest.raises(ValueError):
        bulk_overwrite(ws, "missing", rows(spark, 1))


def test_static_overwrite_replaces_all_partitions(spark, ws):
    publish_table(ws, "t", rows(spark, 3, "a").unionByName(rows(spark, 3, "b")), BY_P)
    insert_into(ws, "t", rows(spark, 2, "b"), overwrite=True)
    assert [r[0] for r in ws.table("t").select("p").distinct().collect()] == ["b"]


def test_dynamic_overwrite_keeps_other_partitions(spark, ws):
    publish_table(ws, "t", rows(spark, 3, "a").unionByName(rows(spark, 3, "b")), BY_P)
    insert_into(ws, "t", rows(spark, 1, "b"), overwrite=True, dynamic=True)
    got = {r[0]: r[1] for r in ws.table("t").groupBy("p").count().collect()}
    assert got == {"a": 3, "b": 1}


def test_create_table_like_moves_partition_last_and_keeps_comments(spark, ws):
    spark.sql(f"CREATE TABLE {ws.qualify('src')} (p string, a bigint COMMENT 'the a') USING parquet")
    create_table_like(ws, "copy", "src", BY_P)
    cols = ws.columns("copy")
    assert [c.name for c in cols] == ["a", "p"] and cols[0].description == "the a" and cols[1].isPartition
    assert ws.table("copy").count() == 0
    spark.sql(f"CREATE VIEW {ws.qualify('v')} AS SELECT 1 AS a")
    with pytest.raises(ValueError):
        create_table_like(ws, "copy2", "v")


def test_contract_checks_names_types_and_order(spark):
    declared = T.StructType([T.StructField("b", T.StringType(), False), T.StructField("a", T.LongType())])
    df = spark.createDataFrame([(1, "x", 3.0)], "a bigint, b string, c double")
    out, checks = enforce_contract(df, declared, ["b"])
    assert out.columns == ["b", "a"] and list(checks) == ["nulls_in_b"]
    with pytest.raises(ContractViolation):
        enforce_contract(df.withColumn("a", F.col("a").cast("int")), declared)
    with pytest.raises(ContractViolation):
        enforce_contract(df.drop("b"), declared)


def test_scoped_settings_restore_on_failure(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with pytest.raises(ZeroDivisionError):
        with scoped_settings(spark, {key: "3", "spark.tablekit.unset.example": "x"}):
            assert spark.conf.get(key) == "3"
            1 / 0
    assert spark.conf.get(key) == before
    assert spark.conf.get("spark.tablekit.unset.example", None) is None


def test_view_reflects_its_source_and_stores_no_data(spark, ws):
    from tablekit.operators.relations import materialize_view

    publish_table(ws, "src", rows(spark, 3))
    view = materialize_view(ws, "v", f"SELECT count(*) AS n FROM {ws.qualify('src')}")
    assert view.first().n == 3
    insert_into(ws, "src", rows(spark, 2))
    assert ws.table("v").first().n == 5
    assert ws.kind("v") == "VIEW"
    materialize_view(ws, "v", f"SELECT count(*) + 1 AS n FROM {ws.qualify('src')}")
    assert ws.table("v").first().n == 6


def test_catalog_report_lists_columns_of_tables_and_views(spark, ws):
    from tablekit.operators.checks import catalog_report

    publish_table(ws, "t", rows(spark, 2), Layout(comment="numbers", column_comments={"id": "the id"}))
    spark.sql(f"CREATE VIEW {ws.qualify('v')} AS SELECT p, id FROM {ws.qualify('t')}")
    got = {(r.table_name, r.column_index): r for r in catalog_report(ws).collect()}
    assert set(got) == {("t", 0), ("t", 1), ("v", 0), ("v", 1)}
    assert got[("t", 0)].column_name == "id" and got[("t", 0)].column_comment == "the id"
    assert got[("t", 0)].table_comment == "numbers" and got[("t", 1)].column_comment is None
    assert got[("v", 0)].table_type == "VIEW" and got[("v", 0)].column_name == "p"
    assert got[("t", 0)].column_type == "bigint" and got[("t", 0)].table_schema == ws.database


def test_staged_rows_stay_fixed_when_the_source_changes(spark, ws):
    publish_table(ws, "src", rows(spark, 3))
    with staging_table(ws, "frozen", ws.table("src")) as frozen:
        insert_into(ws, "src", rows(spark, 4))
        assert frozen.count() == 3 and ws.table("src").count() == 7


def test_singular_test_status(spark):
    from tablekit.plans.models import singular_test

    assert singular_test(rows(spark, 0)) == ("pass", 0)
    assert singular_test(rows(spark, 2)) == ("fail", 2)
