"""Build a small warehouse from its raw tables up to a tested mart of revenue per day and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.incremental import merge_into
from tablekit.operators.relations import Workspace, publish_table
from tablekit.operators.rows import latest_per_key
from tablekit.plans.accounts import TIMESTAMP, replay_history
from tablekit.plans.common import current_entries, extracts, job_workspace, ledger, norm_currency
from tablekit.plans.ledger import BY_LOAD_DATE, last_loaded_day, record_loaded_day
from tablekit.plans.models import _history_join_sql, attach_versions
from tablekit.plans.seeds import seed_lines
from tablekit.sources.seeds import load_seed
from tablekit.sources.tables import read_landed

COUNTRIES = "country_names.csv"


def _code(column: str):
    return F.upper(F.trim(F.col(column)))


def refresh_current_entries(ws: Workspace, name: str, rows: DataFrame) -> DataFrame:
    """Merge everything landed since the last refresh, the last day once more in case it has grown."""
    last = last_loaded_day(ws, name)
    pending = rows if last is None else rows.where(F.col("load_date") >= last)
    newest = pending.agg(F.max("load_date")).first()[0]
    if newest is not None:
        merge_into(ws, name, current_entries(pending), "entry_id", BY_LOAD_DATE, newer_than="loaded_at")
        record_loaded_day(ws, name, newest)
    return ws.table(name)


def with_usd_rates(daily: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate``: the latest published one of the last day, up to ``entry_date``, that has any."""
    known = latest_per_key(rates, ["currency", "rate_date"], "published_at").where("usd_per_unit IS NOT NULL")
    wanted = daily.select("currency", "entry_date").distinct()
    timeline = wanted.withColumn("usd", F.lit(None).cast("double")).withColumn("wanted", F.lit(True)).unionByName(
        known.select("currency", F.col("rate_date").alias("entry_date"), F.col("usd_per_unit").cast("double").alias("usd"), F.lit(False).alias("wanted")))
    so_far = Window.partitionBy("currency").orderBy("entry_date", "wanted").rowsBetween(Window.unboundedPreceding, 0)
    filled = timeline.withColumn("rate", F.last("usd", ignorenulls=True).over(so_far)).where("wanted")
    return daily.join(filled.select("currency", "entry_date", "rate"), ["currency", "entry_date"], "left")


def revenue_by_region(entries: DataFrame, history: DataFrame, countries: DataFrame, rates: DataFrame) -> DataFrame:
    """Entries and US dollars per event day and region; entries are summed per country and currency before any lookup but the account's."""
    placed = attach_versions(entries, history, columns=("country_code",))
    daily = (placed.groupBy(F.to_date("entry_ts").alias("entry_date"), _code("country_code").alias("country"), norm_currency().alias("currency"))
             .agg(F.count(F.lit(1)).alias("n_entries"), F.sum("amount").cast("double").alias("amount")))
    regions = latest_per_key(countries.where("country_code IS NOT NULL").withColumn("country", _code("country_code")), "country", "line_no")
    valued = with_usd_rates(daily.join(regions.select("country", "region_code"), "country", "left"), rates)
    return (valued.groupBy("entry_date", "region_code")
            .agg(F.sum("n_entries").alias("n_entries"),
                 F.when(F.count("rate") == F.count(F.lit(1)), F.sum(F.col("amount") * F.col("rate"))).alias("usd_amount")))


def build_warehouse(ws: Workspace, lines: DataFrame, entries: DataFrame, dumps: DataFrame, rates: DataFrame) -> DataFrame:
    """Bring seed, current ledger and account history up to date, then publish the mart ``revenue_by_region``.

    The mart replaces the old one only if it counts every settled entry once;
    otherwise ``ContractViolation`` is raised and the old one stays.
    """
    load_seed(ws, "country_names", lines, COUNTRIES, {"country_code": "string", "region_code": "string"}, keep=("line_no",))
    current = refresh_current_entries(ws, "ledger_current", entries)
    history = replay_history(ws, "account_history", dumps, TIMESTAMP)
    used = (current.where("status = 'settled' AND amount IS NOT NULL AND currency IS NOT NULL")
            .select("entry_id", "account_id", "entry_ts", "currency", "amount"))
    mart = revenue_by_region(used, history, ws.table("country_names"), rates)
    surplus = F.coalesce(F.sum("n_entries"), F.lit(0)) - F.lit(used.count())
    return publish_table(ws, "revenue_by_region", mart, checks={"entries_counted_too_often_or_missing": surplus})


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue in US dollars per event day and region, from raw tables to the tested mart."""
    ws = job_workspace(spark, "warehouse")
    return build_warehouse(ws, seed_lines(spark, folder), ledger(spark, folder), extracts(spark, folder), read_landed(spark, folder, "fx_rates"))


_PLACED = _history_join_sql("CAST(c.entry_ts AS DATE) AS entry_date, upper(trim(h.country_code)) AS country, upper(trim(c.currency)) AS currency, c.amount",
                            "WHERE c.status = 'settled' AND c.amount IS NOT NULL AND c.currency IS NOT NULL")

WAREHOUSE_BUILD_SQL = rf"""
WITH placed AS ({_PLACED}),
regions AS (SELECT upper(trim(regexp_extract(line, '^([^,]*),', 1))) AS country,
                   nullif(regexp_extract(line, '^[^,]*,"(?:[^"]|"")*",([^,]*),', 1), '') AS region_code
            FROM seed_lines WHERE file_name = 'country_names.csv' AND line_no > 1
            QUALIFY row_number() OVER (PARTITION BY country ORDER BY line_no DESC) = 1),
r AS (SELECT * FROM fx_rates QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC) = 1),
valued AS (SELECT entry_date, region_code, amount, (SELECT usd_per_unit FROM r WHERE r.currency = placed.currency AND rate_date <= entry_date
                                                    AND usd_per_unit IS NOT NULL ORDER BY rate_date DESC LIMIT 1) AS rate
           FROM placed LEFT JOIN regions USING (country))
SELECT entry_date, region_code, count(*) AS n_entries,
       CASE WHEN count(rate) = count(*) THEN sum(CAST(amount AS DOUBLE) * CAST(rate AS DOUBLE)) END AS usd_amount
FROM valued GROUP BY 1, 2
"""
