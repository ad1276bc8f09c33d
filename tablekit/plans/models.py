"""Models over the ledger and rates: SQL models, materializations and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.operators.relations import (
    Layout,
    Workspace,
    enforce_contract,
    materialize_table,
    materialize_view,
    publish_table,
    publish_view,
    staging_table,
)
from tablekit.operators.rows import latest_per_key, skew_safe_join
from tablekit.operators.snapshot import SCD_ID, SCD_VALID_FROM, SCD_VALID_TO
from tablekit.plans.common import (
    LEDGER_COLUMNS,
    current_entries,
    job_workspace,
    ledger,
    norm_currency,
    norm_kind,
    register_landed,
)
from tablekit.session import scoped_settings
from tablekit.sources.tables import read_landed

# Settled current ledger rows per event day and currency, valued in US dollars
# at the last known rate: the latest-published rate of the latest day on or
# before the event day that has one.  The as-of lookup runs on the daily
# aggregate (days x currencies), never on single entries.
DAILY_REVENUE_MODEL_SQL = """
WITH current_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) AS rn FROM {ledger})
  WHERE rn = 1),
daily AS (
  SELECT to_date(entry_ts) AS entry_date, upper(trim(currency)) AS currency,
         count(*) AS n_entries, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
  FROM current_rows
  WHERE status = 'settled' AND amount IS NOT NULL AND currency IS NOT NULL
  GROUP BY 1, 2),
rates AS (
  SELECT currency, rate_date, usd_per_unit FROM (
    SELECT *, row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC) AS rn FROM {fx})
  WHERE rn = 1 AND usd_per_unit IS NOT NULL),
timeline AS (
  SELECT currency, entry_date AS day, 1 AS side, n_entries, amount, CAST(NULL AS DECIMAL(18,8)) AS rate FROM daily
  UNION ALL
  SELECT currency, rate_date AS day, 0 AS side, NULL, NULL, usd_per_unit FROM rates),
filled AS (
  SELECT *, last_value(rate, true) OVER (PARTITION BY currency ORDER BY day, side
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS day_rate
  FROM timeline)
SELECT day AS entry_date, currency, n_entries, amount,
       CAST(amount AS DOUBLE) * CAST(day_rate AS DOUBLE) AS usd_amount
FROM filled WHERE side = 1
"""

# The same model in plain SQL, with the rate looked up per entry.
DAILY_REVENUE_PER_ENTRY_RATE_SQL = """
WITH cur AS (SELECT * FROM ledger_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1),
e AS (SELECT CAST(entry_ts AS DATE) AS entry_date, upper(trim(currency)) AS currency, amount FROM cur
      WHERE status = 'settled' AND amount IS NOT NULL AND currency IS NOT NULL),
r AS (SELECT currency, rate_date, usd_per_unit FROM fx_rates
      QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC) = 1),
er AS (SELECT e.*, (SELECT usd_per_unit FROM r WHERE r.currency = e.currency AND r.rate_date <= e.entry_date
                      AND r.usd_per_unit IS NOT NULL ORDER BY r.rate_date DESC LIMIT 1) AS rate FROM e)
SELECT entry_date, currency, count(*) AS n_entries, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       CASE WHEN count(rate) = count(*) THEN CAST(sum(amount * rate) AS DOUBLE) END AS usd_amount
FROM er GROUP BY 1, 2
"""

MODEL_SETTINGS = {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


def sql_model(spark: SparkSession, sql: str, **relations: DataFrame) -> DataFrame:
    """A SQL model in Spark's dialect; ``{name}`` placeholders take the given DataFrames."""
    return spark.sql(sql, **relations)


def run_sql_model(ws: Workspace, name: str, sql: str, settings=None, layout: Layout | None = None,
                  **relations: DataFrame) -> DataFrame:
    """Run a SQL model under session settings and store it; settings are restored afterwards.

    The write happens inside the scope, so the settings govern the actual
    execution, and they are restored also when the run fails.
    """
    with scoped_settings(ws.spark, settings):
        return publish_table(ws, name, sql_model(ws.spark, sql, **relations), layout)


def daily_revenue(spark: SparkSession, ledger_rows: DataFrame, fx_rows: DataFrame) -> DataFrame:
    return sql_model(spark, DAILY_REVENUE_MODEL_SQL, ledger=ledger_rows, fx=fx_rows)


def daily_revenue_model(spark: SparkSession, folder: str) -> DataFrame:
    """Settled current ledger amounts per event day and currency, with a US-dollar value."""
    return daily_revenue(spark, ledger(spark, folder), read_landed(spark, folder, "fx_rates"))


def sql_model_scoped_settings(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue model run with its own session settings, restored after the run."""
    ws = job_workspace(spark, "sql_model")
    return run_sql_model(ws, "daily_revenue", DAILY_REVENUE_MODEL_SQL, MODEL_SETTINGS,
                         ledger=ledger(spark, folder), fx=read_landed(spark, folder, "fx_rates"))


def materialize_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the revenue model as a table; a second run finds it and leaves it as it is."""
    ws = job_workspace(spark, "mat_table")
    for _ in range(2):
        materialize_table(ws, "daily_revenue", daily_revenue_model(spark, folder))
    return ws.table("daily_revenue")


ACCOUNT_ACTIVITY_VIEW_SQL = """
SELECT account_id, count(DISTINCT entry_id) AS n_entries, max(entry_ts) AS last_entry_ts
FROM {ledger} WHERE account_id IS NOT NULL GROUP BY account_id
"""


def materialize_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish per-account activity as a stored view over the landed ledger table."""
    ws = job_workspace(spark, "mat_view")
    register_landed(ws, folder, "ledger_entries")
    sql = ACCOUNT_ACTIVITY_VIEW_SQL.format(ledger=ws.qualify("ledger_entries"))
    materialize_view(ws, "account_activity", sql)
    return materialize_view(ws, "account_activity", sql)


def current_ledger_model(ledger_rows: DataFrame) -> DataFrame:
    """Ephemeral model: each entry's current row with ``kind`` normalised; never stored."""
    return current_entries(ledger_rows).withColumn("kind", norm_kind())


def ephemeral_model(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and reversed entries per event day and kind, over the unstored current-row model."""
    cur = current_ledger_model(ledger(spark, folder))
    return cur.groupBy(F.to_date("entry_ts").alias("entry_date"), "kind").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_if(F.col("status") == "reversed").alias("n_reversed"))


def sign_contradictions(model: DataFrame) -> DataFrame:
    """Singular test: settled entries whose amount sign contradicts their kind."""
    bad = ((F.col("kind").isin("charge", "fee") & (F.col("amount") < 0))
           | (F.col("kind").isin("refund", "payout") & (F.col("amount") > 0)))
    return model.where((F.col("status") == "settled") & F.col("amount").isNotNull() & bad).select(
        "entry_id", "kind", "amount")


def singular_test(offending: DataFrame) -> tuple[str, int]:
    """Pass when the offending-rows query is empty; returns (status, row count)."""
    n = offending.count()
    return ("pass" if n == 0 else "fail"), n


def singular_test_ephemeral(spark: SparkSession, folder: str) -> DataFrame:
    return sign_contradictions(current_ledger_model(ledger(spark, folder)))


def staging_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Freeze the current rows in a scratch table, copy them on, and drop the scratch table."""
    ws = job_workspace(spark, "staging")
    with staging_table(ws, "ledger_current__tmp", current_entries(ledger(spark, folder))) as frozen:
        out = publish_table(ws, "ledger_current", frozen)
    return out.select(*LEDGER_COLUMNS)


ACCOUNT_DAY_TOTALS_SQL = """
SELECT account_id, load_date, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS net_amount
FROM {ledger} GROUP BY account_id, load_date
"""


def replace_relation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build per-account daily totals as a table, rebuild as a view, then as a table again."""
    ws = job_workspace(spark, "replace")
    register_landed(ws, folder, "ledger_entries")
    sql = ACCOUNT_DAY_TOTALS_SQL.format(ledger=ws.qualify("ledger_entries"))
    publish_table(ws, "account_day_totals", spark.sql(sql))
    publish_view(ws, "account_day_totals", sql)
    return publish_table(ws, "account_day_totals", spark.sql(sql))


def fx_rates_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest published rate per currency and day; corrections replace earlier fixings."""
    return latest_per_key(read_landed(spark, folder, "fx_rates"), ["currency", "rate_date"], "published_at")


LEDGER_CONTRACT = T.StructType([
    T.StructField("entry_id", T.LongType(), False),
    T.StructField("entry_ts", T.TimestampNTZType(), False),
    T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType(), False),
])


def write_with_contract(ws: Workspace, name: str, model: DataFrame, declared: T.StructType) -> DataFrame:
    """Write a model only if it matches the declared columns and not-null rules."""
    not_null = [f.name for f in declared.fields if not f.nullable]
    rows, checks = enforce_contract(model, declared, not_null)
    return publish_table(ws, name, rows, checks=checks)


def enforce_contract_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current ledger rows written under a declared contract, in declared column order."""
    ws = job_workspace(spark, "contract")
    return write_with_contract(ws, "ledger_contracted", current_entries(ledger(spark, folder)), LEDGER_CONTRACT)


# ---------------------------------------------------------------------------
# entries joined to the account version valid at the entry's time
# ---------------------------------------------------------------------------

def attach_versions(entries: DataFrame, history: DataFrame, key: str = "account_id", ts: str = "entry_ts",
                    columns=("tier", "country_code")) -> DataFrame:
    """Left as-of join of entries to the version of their account valid at ``ts``.

    A range condition on an equi-join by account; hot accounts are salted, so
    one account with a large share of entries is spread over many tasks.
    """
    versions = history.select(key, SCD_ID, SCD_VALID_FROM, SCD_VALID_TO, *columns)
    cond = ((F.col(f"r.{SCD_VALID_FROM}") <= F.col(f"l.{ts}"))
            & (F.col(f"r.{SCD_VALID_TO}").isNull() | (F.col(f"l.{ts}") < F.col(f"r.{SCD_VALID_TO}"))))
    return skew_safe_join(entries, versions, key, how="left", condition=cond, salt_by=["entry_id"])


def _timestamp_history(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    from tablekit.plans.accounts import TIMESTAMP, replay_history

    ws = job_workspace(spark, prefix)
    return replay_history(ws, "account_history", read_landed(spark, folder, "account_extracts"), TIMESTAMP)


def ledger_with_account_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each current entry with the id, tier and country of its account's version at entry time."""
    history = _timestamp_history(spark, folder, "ledger_ver")
    entries = current_entries(ledger(spark, folder)).select("entry_id", "account_id", "entry_ts")
    return attach_versions(entries, history).select("entry_id", "account_id", "entry_ts", SCD_ID, "tier", "country_code")


def revenue_by_tier_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Settled totals per event day, account tier at entry time, and currency."""
    history = _timestamp_history(spark, folder, "rev_tier")
    entries = (current_entries(ledger(spark, folder))
               .where((F.col("status") == "settled") & F.col("amount").isNotNull())
               .select("entry_id", "account_id", "entry_ts", "currency", "amount"))
    joined = attach_versions(entries, history, columns=("tier",))
    return (joined.groupBy(F.to_date("entry_ts").alias("entry_date"), F.lower(F.trim("tier")).alias("tier"),
                           norm_currency().alias("currency"))
            .agg(F.count(F.lit(1)).alias("n_entries"), F.sum("amount").cast("decimal(28,2)").alias("amount")))


# ---------------------------------------------------------------------------
# SQL statements of the same results
# ---------------------------------------------------------------------------

EPHEMERAL_MODEL_SQL = """
WITH cur AS (SELECT * REPLACE (lower(trim(kind)) AS kind) FROM ledger_entries
             QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1)
SELECT CAST(entry_ts AS DATE) AS entry_date, kind, count(*) AS n_entries,
       count(*) FILTER (WHERE status = 'reversed') AS n_reversed
FROM cur GROUP BY 1, 2
"""

SINGULAR_TEST_SQL = """
WITH cur AS (SELECT * REPLACE (lower(trim(kind)) AS kind) FROM ledger_entries
             QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1)
SELECT entry_id, kind, amount FROM cur
WHERE status = 'settled' AND amount IS NOT NULL
  AND ((kind IN ('charge', 'fee') AND amount < 0) OR (kind IN ('refund', 'payout') AND amount > 0))
"""

ACCOUNT_ACTIVITY_SQL = ACCOUNT_ACTIVITY_VIEW_SQL.format(ledger="ledger_entries")
ACCOUNT_DAY_TOTALS_FROM_LEDGER_SQL = ACCOUNT_DAY_TOTALS_SQL.format(ledger="ledger_entries")

FX_RATES_LATEST_SQL = """
SELECT * FROM fx_rates QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC) = 1
"""

ENFORCE_CONTRACT_SQL = """
SELECT entry_id, entry_ts, account_id, amount, currency, status FROM ledger_entries
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1
"""


def _history_join_sql(select: str, where: str = "", group: str = "") -> str:
    from tablekit.plans.accounts import ACCOUNT_HISTORY_TIMESTAMP_SQL

    return f"""
WITH h AS ({ACCOUNT_HISTORY_TIMESTAMP_SQL}),
c AS (SELECT * FROM ledger_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1)
SELECT {select}
FROM c LEFT JOIN h ON c.account_id = h.account_id AND h.scd_valid_from <= c.entry_ts
                  AND (h.scd_valid_to IS NULL OR c.entry_ts < h.scd_valid_to)
{where} {group}
"""


LEDGER_WITH_ACCOUNT_VERSION_SQL = _history_join_sql(
    "c.entry_id, c.account_id, c.entry_ts, h.scd_id, h.tier, h.country_code")

REVENUE_BY_TIER_ASOF_SQL = _history_join_sql(
    "CAST(c.entry_ts AS DATE) AS entry_date, lower(trim(h.tier)) AS tier, upper(trim(c.currency)) AS currency,"
    " count(*) AS n_entries, CAST(sum(c.amount) AS DECIMAL(28,2)) AS amount",
    "WHERE c.status = 'settled' AND c.amount IS NOT NULL", "GROUP BY 1, 2, 3")
