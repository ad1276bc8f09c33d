"""Ledger landings together with corrections of event times, which arrive as a feed of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.incremental import merge_into
from tablekit.operators.relations import Workspace
from tablekit.operators.rows import latest_per_key
from tablekit.plans.common import LEDGER_COLUMNS, job_workspace, ledger, norm_currency
from tablekit.plans.ledger import ENTRIES_BY_ENTRY_DATE, by_entry, day_batch, landing_table
from tablekit.sources.tables import landing_days, read_landed


def entries_and_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of both feeds; ``corrects`` is 1 for a correction, which wins over a ledger row landed at the same time."""
    corrections = read_landed(spark, folder, "ledger_corrections")
    return ledger(spark, folder).withColumn("corrects", F.lit(0)).unionByName(corrections.withColumn("corrects", F.lit(1)))


def merge_event_days(ws: Workspace, name: str, landed: DataFrame, day: str) -> DataFrame:
    """Merge one landing day into a table partitioned by event day; an entry whose time changed leaves its old day."""
    latest = latest_per_key(by_entry(day_batch(landed, day)), "entry_id", ["loaded_at", "corrects"])
    batch = latest.drop("corrects").withColumn("entry_date", F.to_date("entry_ts"))
    return merge_into(ws, name, batch, "entry_id", ENTRIES_BY_ENTRY_DATE, newer_than="loaded_at")


def ledger_merge_partition_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry under its latest known event day, merged one landing day at a time."""
    ws = job_workspace(spark, "ledger_moves")
    landed = landing_table(ws, entries_and_corrections(spark, folder))
    for day in landing_days(landed):
        merge_event_days(ws, "ledger_by_day", landed, day)
    return ws.table("ledger_by_day").select(*LEDGER_COLUMNS, "entry_date")


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each landing day changed what was known of each event day's settled revenue.

    An entry's last row of a landing day takes the place of its row known
    before.  The changes are summed per landing day first, so the running
    totals are computed over days, not entries.
    """
    known = latest_per_key(entries_and_corrections(spark, folder), ["entry_id", "load_date"], ["loaded_at", "corrects"])
    counts = (F.col("status") == "settled") & F.col("amount").isNotNull() & F.col("currency").isNotNull()
    row = F.struct(counts.alias("counts"), F.to_date("entry_ts").alias("entry_date"), norm_currency().alias("currency"), "amount")
    before = F.lag("row").over(Window.partitionBy("entry_id").orderBy("load_date"))
    sides = F.array(F.struct("row", F.lit(1).alias("sign")), F.struct(F.col("before").alias("row"), F.lit(-1).alias("sign")))
    moved = (known.select("entry_id", "load_date", row.alias("row")).withColumn("before", before)
             .select("load_date", F.explode(sides).alias("side")).select("load_date", "side.row.*", "side.sign").where("counts"))
    changes = (moved.groupBy("load_date", "entry_date", "currency")
               .agg(F.sum("sign").alias("entries_change"), F.sum(F.col("amount") * F.col("sign")).cast("decimal(28,2)").alias("amount_change"))
               .where("entries_change <> 0 OR amount_change <> 0"))
    so_far = Window.partitionBy("entry_date", "currency").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("load_date", "entry_date", "currency", F.sum("entries_change").over(so_far).alias("n_entries"),
                          F.sum("amount_change").over(so_far).cast("decimal(28,2)").alias("amount"), "amount_change")


BOTH_FEEDS_SQL = "SELECT *, 0 AS corrects FROM ledger_entries UNION ALL BY NAME SELECT *, 1 AS corrects FROM ledger_corrections"

LEDGER_PARTITION_MOVES_SQL = f"""
SELECT * EXCLUDE (corrects), CAST(entry_ts AS DATE) AS entry_date FROM ({BOTH_FEEDS_SQL})
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC, corrects DESC) = 1
"""

# The whole ledger as known after every landing day, compared with the day before.
REVENUE_RESTATEMENTS_SQL = f"""
WITH feeds AS ({BOTH_FEEDS_SQL}),
days AS (SELECT DISTINCT load_date AS known_on FROM feeds),
known AS (SELECT known_on, feeds.* FROM days JOIN feeds ON load_date <= known_on
          QUALIFY row_number() OVER (PARTITION BY known_on, entry_id ORDER BY loaded_at DESC, corrects DESC) = 1),
totals AS (SELECT known_on, CAST(entry_ts AS DATE) AS entry_date, upper(trim(currency)) AS currency, count(*) AS n, sum(amount) AS amount
           FROM known WHERE status = 'settled' AND amount IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2, 3),
filled AS (SELECT known_on, entry_date, currency, coalesce(n, 0) AS n, coalesce(amount, 0) AS amount
           FROM days CROSS JOIN (SELECT DISTINCT entry_date, currency FROM totals) LEFT JOIN totals USING (known_on, entry_date, currency)),
steps AS (SELECT *, lag(n, 1, 0) OVER w AS old_n, lag(amount, 1, 0) OVER w AS old_amount FROM filled
          WINDOW w AS (PARTITION BY entry_date, currency ORDER BY known_on))
SELECT known_on AS load_date, entry_date, currency, n AS n_entries, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(amount - old_amount AS DECIMAL(28,2)) AS amount_change
FROM steps WHERE n <> old_n OR amount <> old_amount
"""
