"""The warehouse build keeps its old mart when a new one fails its test; reloads and descriptions."""

import pytest
from pyspark.sql import functions as F

from tablekit.operators.relations import ContractViolation
from tablekit.plans import ledger, quality, warehouse
from tablekit.plans.common import extracts
from tablekit.plans.seeds import seed_lines
from tablekit.sources.tables import read_landed


def test_a_mart_that_counts_entries_twice_is_not_published(spark, ws, small, monkeypatch):
    first_dump = extracts(spark, small).where("extracted_at < '2026-03-06'")
    entries = ledger.ledger(spark, small).where("load_date < '2026-03-08'")
    sources = seed_lines(spark, small), entries, first_dump, read_landed(spark, small, "fx_rates")
    mart = sorted(map(str, warehouse.build_warehouse(ws, *sources).collect()))
    assert mart

    def doubled(*args, **kw):
        rows = attach(*args, **kw)
        return rows.unionByName(rows)

    attach = warehouse.attach_versions
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "attach_versions", doubled)
        with pytest.raises(ContractViolation):
            warehouse.build_warehouse(ws, *sources)
    assert sorted(map(str, ws.table("revenue_by_region").collect())) == mart
    assert sorted(map(str, warehouse.build_warehouse(ws, *sources).collect())) == mart


def test_a_corrected_reload_removes_the_day_from_quarantine(spark, ws, small):
    day = ledger.ledger(spark, small).where("load_date = '2026-03-05'").limit(3)
    ledger.ingest_landing(ws, day.withColumn("amount", F.lit(None).cast("decimal(18,2)")))
    assert ws.table("ledger__quarantine").count() == 3 and ws.table("ledger").count() == 0
    ledger.ingest_landing(ws, day.withColumns({"amount": F.lit(1).cast("decimal(18,2)"), "currency": F.lit("usd")}))
    assert ws.table("ledger__quarantine").count() == 0 and ws.table("ledger").count() == 3


def test_partition_and_bucket_marks(spark, small):
    rows = quality.catalog_report_partitions(spark, small).collect()
    assert {(r.table_name, r.column_name) for r in rows if r.is_partition} == {("ledger_by_day", "load_date"), ("ledger_by_day_account", "load_date")}
    assert {(r.table_name, r.column_name) for r in rows if r.is_bucket} == {("accounts_by_id", "account_id"), ("ledger_by_day_account", "account_id")}
    assert {r.table_name: r.table_type for r in rows}["ledger_view"] == "VIEW" and len({r.table_name for r in rows}) == 5
    last = max((r for r in rows if r.table_name == "ledger_by_day"), key=lambda r: r.column_index)
    assert (last.column_name, last.column_index) == ("load_date", 10)


def test_descriptions_outlast_reloads_and_runs(spark, small):
    rows = quality.seed_and_history_descriptions(spark, small).collect()
    assert {(r.table_name, r.table_comment) for r in rows} == {("promo_codes", "Promotion codes"), ("account_history", "Account versions")}
    assert {r.column_name: r.column_comment for r in rows if r.column_comment} == {"code": "Code as printed", **quality.HISTORY_DOCS.column_comments}
    assert len([r for r in rows if r.table_name == "account_history"]) == 14
