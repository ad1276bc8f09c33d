"""Data-quality jobs, diffs, profiles and the catalog report over the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.scalar import constant, version_id
from tablekit.operators.checks import (
    accepted_values_rule,
    catalog_report,
    duplicate_keys,
    not_null_rule,
    null_counts,
    orphan_keys,
    profile,
    relations_diff,
    relationships_rule,
    row_rules,
    singular_tests,
    union_results,
    unique_rule,
    unexpected_values,
)
from tablekit.operators.relations import Layout, bulk_overwrite, create_table, insert_into, publish_table, publish_view
from tablekit.plans.accounts import TIMESTAMP, account_snapshot_hard_deletes, replay_history
from tablekit.plans.common import ACCOUNT_COLUMNS, EXTRACT_COLUMNS, extracts, job_workspace, ledger, register_landed
from tablekit.plans.models import current_ledger_model, sign_contradictions
from tablekit.plans.seeds import PROMO_CODES, seed_lines
from tablekit.sources.schemas import ACCOUNT_EXTRACTS, LEDGER_CURRENCIES, LEDGER_KINDS, LEDGER_STATUSES
from tablekit.sources.seeds import load_seed
from tablekit.sources.tables import read_landed

LANDED = ("account_extracts", "ledger_entries", "fx_rates", "seed_lines")


def data_tests_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Generic tests over the ledger and the dumps, one row per test, passing ones included.

    The two row-level ledger rules share one scan of the ledger.
    """
    led = ledger(spark, folder)
    ext = extracts(spark, folder)
    return union_results([
        row_rules(led, {"not_null_ledger_account_id": not_null_rule("account_id"),
                        "accepted_values_ledger_kind": accepted_values_rule("kind", LEDGER_KINDS)}),
        unique_rule("unique_ledger_entry_id", led, "entry_id"),
        relationships_rule("relationships_ledger_account", led, "account_id", ext),
        row_rules(ext, {"not_null_extract_account_id": not_null_rule("account_id")}),
    ])


def unique_key_test(spark: SparkSession, folder: str) -> DataFrame:
    """Account ids occurring in more than one row of a dump (identical repeats included)."""
    ext = extracts(spark, folder).where(F.col("account_id").isNotNull())
    return duplicate_keys(ext, ["extracted_at", "account_id"])


def relationships_test(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger accounts unknown to every dump, with their ledger row counts."""
    return orphan_keys(ledger(spark, folder), "account_id", extracts(spark, folder))


def accepted_values_test(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger codes outside their accepted sets, exactly as written, with row counts."""
    return unexpected_values(ledger(spark, folder), {
        "kind": LEDGER_KINDS, "currency": LEDGER_CURRENCIES, "status": LEDGER_STATUSES})


def not_null_test(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the required columns, one scan per table."""
    return null_counts(ledger(spark, folder), "ledger_entries", ["account_id", "amount", "currency"]).unionByName(
        null_counts(extracts(spark, folder), "account_extracts", ["account_id", "email"]))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and exact distinct values per column of the four landed tables."""
    parts = [profile(read_landed(spark, folder, t), t) for t in LANDED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row and NULL counts with estimated distinct counts for every ledger column."""
    p = profile(ledger(spark, folder), "ledger_entries", exact=False)
    return p.select("column_name", "n_rows", "n_null", F.col("n_distinct").cast("double").alias("approx_distinct"))


def approx_distinct_accounts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts per event day (HyperLogLog++, 1% relative error)."""
    return ledger(spark, folder).groupBy(F.to_date("entry_ts").alias("entry_date")).agg(
        F.approx_count_distinct("account_id", 0.01).cast("double").alias("approx_accounts"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 99th percentile of settled current amounts per currency (rank error 1/10000)."""
    from tablekit.plans.common import current_entries, norm_currency

    cur = current_entries(ledger(spark, folder).select("entry_id", "loaded_at", "status", "amount", "currency"))
    settled = cur.where((F.col("status") == "settled") & F.col("amount").isNotNull() & F.col("currency").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.99], 10000)
    return (settled.groupBy(norm_currency().alias("currency"))
            .agg(F.count(F.lit(1)).alias("n_entries"), q.alias("q"))
            .select("currency", "n_entries", F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(18,2)").alias("p99")))


def overlapping_versions(history: DataFrame, key: str) -> DataFrame:
    """Versions that begin while another version of the same key, begun earlier, is still valid.

    The latest end of all earlier versions is a running maximum, so no version
    is compared with every other one.  Versions without a start never overlap.
    """
    never = constant(dt.datetime(9999, 12, 31))
    starts = history.where(F.col("scd_valid_from").isNotNull()).groupBy(key, "scd_valid_from").agg(
        F.count(F.lit(1)).alias("versions"), F.max(F.coalesce("scd_valid_to", never)).alias("end"))
    earlier = Window.partitionBy(key).orderBy("scd_valid_from").rowsBetween(Window.unboundedPreceding, -1)
    late = starts.withColumn("ended", F.max("end").over(earlier)).where("ended > scd_valid_from")
    return late.select(key, "scd_valid_from", F.explode(F.sequence(F.lit(1), F.col("versions"))).alias("version"))


def singular_tests_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the singular tests over landed tables, an unstored model and account history; one row each."""
    entries = ledger(spark, folder)
    return singular_tests({
        "settled_amount_sign": sign_contradictions(current_ledger_model(entries)),
        "landed_before_event": entries.where("loaded_at < entry_ts"),
        "updated_before_signup": extracts(spark, folder).where("updated_at < signup_at"),
        "rate_not_positive": read_landed(spark, folder, "fx_rates").where("usd_per_unit <= 0"),
        "history_overlap": overlapping_versions(account_snapshot_hard_deletes(spark, folder), "account_id"),
    })


def scd_id_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The version id of every dump row, from its key and update time."""
    ext = extracts(spark, folder)
    return ext.select("account_id", "updated_at", version_id("account_id", "updated_at").alias("scd_id"))


DIFF_LEFT = dt.datetime(2026, 3, 25, 2, 0)
DIFF_RIGHT = dt.datetime(2026, 3, 30, 2, 0)


def relations_equal_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows found in one of two dumps more often than in the other, with the surplus count."""
    ext = extracts(spark, folder)

    def dump(t):
        return ext.where(F.col("extracted_at") == constant(t)).select(*ACCOUNT_COLUMNS)

    return relations_diff(dump(DIFF_LEFT), dump(DIFF_RIGHT))


FIRST_DUMP = dt.datetime(2026, 3, 5, 2, 0)
LAST_DUMP = dt.datetime(2026, 3, 30, 2, 0)


def bulk_overwrite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a table with the first dump, then overwrite it with the last dump's rows, columns reversed."""
    ws = job_workspace(spark, "bulk")
    ext = extracts(spark, folder)
    create_table(ws, "accounts_dump", ACCOUNT_EXTRACTS)
    insert_into(ws, "accounts_dump", ext.where(F.col("extracted_at") == constant(FIRST_DUMP)))
    last = ext.where(F.col("extracted_at") == constant(LAST_DUMP))
    bulk_overwrite(ws, "accounts_dump", last.select(*reversed(last.columns)))
    return ws.table("accounts_dump").select(*EXTRACT_COLUMNS)


FX_LATEST_VIEW_SQL = """
SELECT currency, rate_date, usd_per_unit, provider, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC) AS rn FROM {fx})
WHERE rn = 1
"""


def catalog_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog of a database holding the four landed tables and a latest-rates view."""
    ws = job_workspace(spark, "catalog")
    register_landed(ws, folder, *LANDED)
    publish_view(ws, "fx_latest", FX_LATEST_VIEW_SQL.format(fx=ws.qualify("fx_rates")))
    return catalog_report(ws)


def catalog_report_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns partition or bucket each table of a database with partitioned, clustered and plain tables and a view."""
    ws = job_workspace(spark, "catalog_marks")
    entries = read_landed(spark, folder, "ledger_entries")
    by_day = Layout.partitioned("load_date")
    publish_table(ws, "ledger_by_day", entries, by_day)
    publish_table(ws, "ledger_by_day_account", entries, by_day.with_(clustered_by=("account_id",), buckets=16))
    publish_table(ws, "accounts_by_id", read_landed(spark, folder, "account_extracts"),
                  Layout(clustered_by=("account_id",), sorted_by=("extracted_at",), buckets=16))
    publish_table(ws, "fx_rates", read_landed(spark, folder, "fx_rates"))
    publish_view(ws, "ledger_view", f"SELECT * FROM {ws.qualify('ledger_by_day')}")
    return catalog_report(ws, marks=True).select(
        "table_name", "table_type", "column_name", "column_index", "column_type", "is_partition", "is_bucket")


HISTORY_DOCS = Layout(comment="Account versions", column_comments={
    "tier": "Price tier", "referral_code": "Who referred the account", "scd_valid_to": "End of validity, empty while open"})


def seed_and_history_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions of a seed that is loaded twice and of account history after all of its runs.

    Each load and run applies the descriptions it is given; a column that the
    source gains later gets its own with the run that adds it.
    """
    ws = job_workspace(spark, "described")
    for code in ("Code", "Code as printed"):
        load_seed(ws, "promo_codes", seed_lines(spark, folder), PROMO_CODES, comment="Promotion codes", column_comments={"code": code})
    replay_history(ws, "account_history", extracts(spark, folder), TIMESTAMP, layout=HISTORY_DOCS)
    report = catalog_report(ws).where(F.col("table_name").isin("promo_codes", "account_history"))
    return report.select("table_name", "column_name", "table_comment", "column_comment")


FX_DOCS = Layout(comment="Daily reference rates",
                 column_comments={"currency": "ISO code", "usd_per_unit": "US dollars per unit"})


def persist_docs_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Write fx_rates with table and column descriptions, rebuild it, and report them."""
    ws = job_workspace(spark, "docs")
    fx = read_landed(spark, folder, "fx_rates")
    for _ in range(2):
        publish_table(ws, "fx_rates", fx, FX_DOCS)
    report = catalog_report(ws).where(F.col("table_name") == "fx_rates")
    return report.select("column_index", "column_name", "column_type", "column_comment", "table_comment")


# ---------------------------------------------------------------------------
# SQL statements of the same results
# ---------------------------------------------------------------------------

DATA_TESTS_SUITE_SQL = """
WITH t AS (
  SELECT 'not_null_ledger_account_id' AS test_name, count(*) FILTER (WHERE account_id IS NULL) AS failures FROM ledger_entries
  UNION ALL SELECT 'unique_ledger_entry_id', count(*) FROM (SELECT entry_id FROM ledger_entries GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'accepted_values_ledger_kind', count(*) FILTER (WHERE kind NOT IN ('charge', 'refund', 'fee', 'payout', 'adjustment')) FROM ledger_entries
  UNION ALL SELECT 'relationships_ledger_account', count(*) FROM ledger_entries l
            WHERE l.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM account_extracts a WHERE a.account_id = l.account_id)
  UNION ALL SELECT 'not_null_extract_account_id', count(*) FILTER (WHERE account_id IS NULL) FROM account_extracts)
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
"""

UNIQUE_KEY_TEST_SQL = """
SELECT extracted_at, account_id, count(*) AS n_rows FROM account_extracts
WHERE account_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

RELATIONSHIPS_TEST_SQL = """
SELECT account_id, count(*) AS n_rows FROM ledger_entries l
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account_extracts WHERE account_id IS NOT NULL)
GROUP BY 1
"""

ACCEPTED_VALUES_TEST_SQL = """
SELECT column_name, value, count(*) AS n_rows FROM (
  SELECT 'kind' AS column_name, kind AS value FROM ledger_entries WHERE kind NOT IN ('charge', 'refund', 'fee', 'payout', 'adjustment')
  UNION ALL SELECT 'currency', currency FROM ledger_entries WHERE currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'BRL', 'INR', 'MXN', 'NGN')
  UNION ALL SELECT 'status', status FROM ledger_entries WHERE status NOT IN ('pending', 'settled', 'reversed'))
GROUP BY 1, 2
"""

NOT_NULL_TEST_SQL = """
WITH t AS (
  SELECT 'ledger_entries' AS table_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS n_null FROM ledger_entries
  UNION ALL SELECT 'ledger_entries', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM ledger_entries
  UNION ALL SELECT 'ledger_entries', 'currency', count(*) FILTER (WHERE currency IS NULL) FROM ledger_entries
  UNION ALL SELECT 'account_extracts', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM account_extracts
  UNION ALL SELECT 'account_extracts', 'email', count(*) FILTER (WHERE email IS NULL) FROM account_extracts)
SELECT *, CASE WHEN n_null = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
"""

SCD_ID_HASH_SQL = """
SELECT account_id, updated_at,
       md5(coalesce(CAST(account_id AS VARCHAR), '') || '|' || coalesce(CAST(updated_at AS VARCHAR), '')) AS scd_id
FROM account_extracts
"""

RELATIONS_EQUAL_DIFF_SQL = """
WITH l AS (SELECT * EXCLUDE (extracted_at) FROM account_extracts WHERE extracted_at = TIMESTAMP '2026-03-25 02:00:00'),
r AS (SELECT * EXCLUDE (extracted_at) FROM account_extracts WHERE extracted_at = TIMESTAMP '2026-03-30 02:00:00'),
lo AS (SELECT * FROM l EXCEPT ALL SELECT * FROM r),
ro AS (SELECT * FROM r EXCEPT ALL SELECT * FROM l)
SELECT 'left_only' AS side, count(*) AS n, * FROM lo GROUP BY ALL
UNION ALL
SELECT 'right_only' AS side, count(*) AS n, * FROM ro GROUP BY ALL
"""

BULK_OVERWRITE_SQL = "SELECT * FROM account_extracts WHERE extracted_at = TIMESTAMP '2026-03-30 02:00:00'"

APPROX_DISTINCT_EXACT_SQL = """
SELECT CAST(entry_ts AS DATE) AS entry_date, count(DISTINCT account_id) AS approx_accounts FROM ledger_entries GROUP BY 1
"""


ORDER_STATUSES = ("F", "O", "P")


def order_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Generic tests over orders and line items, passing ones included.

    Line numbers repeat within an order, so the (order, line) uniqueness test
    is expected to fail; row-level rules on each table share one scan.
    """
    orders_df = read_landed(spark, folder, "orders")
    items = read_landed(spark, folder, "lineitem")
    return union_results([
        row_rules(orders_df, {"not_null_orders_custkey": not_null_rule("o_custkey"),
                              "accepted_values_orders_status": accepted_values_rule("o_orderstatus", ORDER_STATUSES)}),
        unique_rule("unique_orders_orderkey", orders_df, "o_orderkey"),
        unique_rule("unique_lineitem_order_line", items.select(
            F.concat_ws("|", "l_orderkey", "l_linenumber").alias("order_line")), "order_line"),
        relationships_rule("relationships_lineitem_order", items, "l_orderkey", orders_df, "o_orderkey"),
        relationships_rule("relationships_orders_customer", orders_df, "o_custkey",
                           read_landed(spark, folder, "customer"), "c_custkey"),
    ])


ORDER_DATA_TESTS_SQL = """
WITH t AS (
  SELECT 'not_null_orders_custkey' AS test_name, count(*) FILTER (WHERE o_custkey IS NULL) AS failures FROM orders
  UNION ALL SELECT 'accepted_values_orders_status', count(*) FILTER (WHERE o_orderstatus NOT IN ('F', 'O', 'P')) FROM orders
  UNION ALL SELECT 'unique_orders_orderkey', count(*) FROM (SELECT o_orderkey FROM orders GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'unique_lineitem_order_line', count(*) FROM (
      SELECT l_orderkey, l_linenumber FROM lineitem GROUP BY 1, 2 HAVING count(*) > 1)
  UNION ALL SELECT 'relationships_lineitem_order', count(*) FROM lineitem
      WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM orders WHERE o_orderkey IS NOT NULL)
  UNION ALL SELECT 'relationships_orders_customer', count(*) FROM orders
      WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customer WHERE c_custkey IS NOT NULL))
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
"""


def _profile_sql() -> str:
    """One SELECT per landed table and column, from the declared schemas."""
    from tablekit.sources.schemas import DECLARED

    parts = []
    for table in LANDED:
        for f in DECLARED[table].fields:
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
                         f"count(*) - count({f.name}) AS n_null, count(DISTINCT {f.name}) AS n_distinct FROM {table}")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()

PERSIST_DOCS_COMMENTS_SQL = """
SELECT CAST(column_index AS INTEGER) AS column_index, column_name, column_type, column_comment,
       'Daily reference rates' AS table_comment
FROM (VALUES (0, 'currency', 'string', 'ISO code'), (1, 'rate_date', 'date', NULL),
             (2, 'usd_per_unit', 'decimal(18,8)', 'US dollars per unit'), (3, 'provider', 'string', NULL),
             (4, 'published_at', 'timestamp_ntz', NULL)) t(column_index, column_name, column_type, column_comment)
"""
