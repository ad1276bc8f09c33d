"""Shared pieces of the jobs: workspaces and the current-row model of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.relations import Workspace
from tablekit.operators.rows import latest_per_key
from tablekit.sources.tables import read_landed, table_path

LEDGER_COLUMNS = ["entry_id", "account_id", "entry_ts", "loaded_at", "load_date", "kind", "amount",
                  "currency", "status", "memo", "attrs"]
LEDGER_PARTITIONED_COLUMNS = [c for c in LEDGER_COLUMNS if c != "load_date"] + ["load_date"]
ACCOUNT_COLUMNS = ["account_id", "full_name", "email", "tier", "country_code", "balance", "signup_at",
                   "updated_at", "referral_code", "notes"]
EXTRACT_COLUMNS = ["account_id", "extracted_at"] + ACCOUNT_COLUMNS[1:]


def job_workspace(spark: SparkSession, prefix: str) -> Workspace:
    """A fresh database for one job under the shared scratch root."""
    return Workspace.fresh(spark, prefix)


def register_landed(ws: Workspace, folder: str, *names: str) -> None:
    """Register landed Parquet files as external tables so models read them by name."""
    for n in names:
        ws.register_external(n, table_path(folder, n))


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "ledger_entries")


def extracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "account_extracts")


def current_entries(ledger_rows: DataFrame) -> DataFrame:
    """Each entry's current row: the one with the greatest ``loaded_at`` for its ``entry_id``."""
    return latest_per_key(ledger_rows, "entry_id", "loaded_at")


def norm_kind(c="kind"):
    return F.lower(F.trim(F.col(c)))


def norm_currency(c="currency"):
    return F.upper(F.trim(F.col(c)))
