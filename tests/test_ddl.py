"""Table DDL clauses built from a layout (no Spark job needed)."""

from pyspark.sql import types as T

from tablekit.operators.relations import DEFAULT_BUCKETS, Layout, PartitionColumn, Workspace, table_ddl

SCHEMA = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                       T.StructField("p", T.StringType())])
WS = Workspace(None, "db")


def test_partition_spec_defaults_to_string():
    layout = Layout.partitioned({"col_name": "p"}, {"col_name": "q", "data_type": "int", "comment": "the q"})
    assert layout.partitioned_by == (PartitionColumn("p", "string"), PartitionColumn("q", "int", "the q"))
    assert "PARTITIONED BY (`p`, `q`)" in table_ddl(WS, "t", SCHEMA, layout)


def test_hash_clustering_wins_and_counts_buckets():
    ddl = table_ddl(WS, "t", SCHEMA, Layout(clustered_by=("a",), sorted_by=("a", "b"), buckets=8,
                                            range_clustered_by=("b",)))
    assert "CLUSTERED BY (`a`) SORTED BY (`a`, `b`) INTO 8 BUCKETS" in ddl
    assert f"INTO {DEFAULT_BUCKETS} BUCKETS" in table_ddl(WS, "t", SCHEMA, Layout(clustered_by=("a",)))


def test_sorted_by_alone_and_range_clustering_add_no_clause():
    for layout in (Layout(sorted_by=("a",)), Layout(range_clustered_by=("a",))):
        ddl = table_ddl(WS, "t", SCHEMA, layout)
        assert "CLUSTERED" not in ddl and "SORTED" not in ddl


def test_comments_properties_and_lifecycle():
    ddl = table_ddl(WS, "t", SCHEMA, Layout(comment="It's a table", column_comments={"a": "key"},
                                            properties={"owner_team": "payments"}, lifecycle=7))
    assert "`a` bigint COMMENT 'key'" in ddl
    assert "COMMENT 'It\\'s a table'" in ddl
    assert "TBLPROPERTIES ('owner_team'='payments', 'lifecycle'='7')" in ddl
    assert ddl.startswith("CREATE TABLE `db`.`t` (") and "USING parquet" in ddl
