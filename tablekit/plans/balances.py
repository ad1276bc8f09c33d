"""Running account balances, corrected as late and restated ledger entries land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.scalar import constant
from tablekit.operators.relations import PROGRESS, Workspace, create_table, drop_partitions, insert_into, list_partitions, RunInterrupted, stage
from tablekit.plans.common import job_workspace, ledger, norm_currency
from tablekit.plans.ledger import BY_ENTRY_DATE, day_batch, landing_table
from tablekit.session import unique_suffix
from tablekit.sources.tables import landing_days

ACCOUNT = ["account_id", "currency"]
BALANCES = "account_id bigint, currency string, day_amount decimal(28,2), n_entries bigint, running_amount decimal(28,2), entry_date date"
#: The last landing day whose rows a table's balances hold, and the first event day that a prepared change replaces.
LANDED, CHANGED_FROM = PROGRESS + "landed", PROGRESS + "changed_from"


def landed_changes(landed: DataFrame, day: str) -> DataFrame:
    """What one landing day adds to or takes from each account, currency and event day.

    An entry that lands again is taken from where its last row put it and
    added where the new one does.  Earlier rows are looked up by the batch's
    range of ids, so file statistics skip files of older entries.
    """
    batch = day_batch(landed, day)
    low, high = batch.agg(F.min("entry_id"), F.max("entry_id")).first()
    known = (landed.where((F.col("load_date") <= day) & F.col("entry_id").between(low, high))
             .join(batch.select("entry_id"), "entry_id", "left_semi"))
    counts = (F.col("status") == "settled") & F.col("account_id").isNotNull() & F.col("amount").isNotNull() & F.col("currency").isNotNull()
    row = F.struct(counts.alias("counts"), "account_id", norm_currency().alias("currency"), F.to_date("entry_ts").alias("entry_date"), "amount")
    earlier = F.col("load_date") < day
    entries = known.groupBy("entry_id").agg(F.max_by(row, "loaded_at").alias("new"),
                                            F.max_by(F.when(earlier, row), F.when(earlier, F.col("loaded_at"))).alias("old"))
    sides = F.array(F.struct(F.col("new").alias("row"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("row"), F.lit(-1).alias("sign")))
    moved = entries.select(F.explode(sides).alias("side")).select("side.row.*", "side.sign").where("counts")
    return (moved.groupBy(*ACCOUNT, "entry_date")
            .agg(F.sum(F.col("amount") * F.col("sign")).cast("decimal(28,2)").alias("day_amount"), F.sum("sign").alias("n_entries"))
            .where("day_amount <> 0 OR n_entries <> 0"))


def finish_landing(ws: Workspace, name: str) -> None:
    """Put prepared balances in place, also those of a run that stopped; half-prepared ones are dropped.

    Prepared tables hold final values, so doing this twice is harmless.
    """
    ready, totals = name + "__next", name + "__totals"
    if not ws.exists(ready):
        return
    marks = ws.properties(ready)
    if LANDED in marks:
        kept = Observation(f"days_{unique_suffix()}")
        insert_into(ws, name, ws.table(ready), overwrite=True, dynamic=True, layout=BY_ENTRY_DATE, observe=kept,
                    checks={"days": F.collect_set(F.col("entry_date").cast("string"))})
        emptied = [p for p in list_partitions(ws, name) if p["entry_date"] >= marks[CHANGED_FROM] and p["entry_date"] not in kept.get["days"]]
        drop_partitions(ws, name, [{"entry_date": dt.date.fromisoformat(p["entry_date"])} for p in emptied])
        if ws.exists(totals + "__next"):
            ws.drop(totals)
            ws.rename(totals + "__next", totals)
        ws.set_property(name, LANDED, marks[LANDED])
    ws.drop(ready)


def land_balances(ws: Workspace, name: str, landed: DataFrame, day: str, stop_after: str | None = None) -> DataFrame:
    """Bring the balances in table ``name`` up to one landing day; a day that they hold already changes nothing.

    ``<name>__totals`` keeps what each account holds after its last day.  A
    balance is that total less the amounts of later days, so only days from
    the first changed one on are read and written, and of these only affected
    accounts get new values.  ``stop_after="prepared"`` stops the run on
    purpose before anything is replaced; the next run finishes it.
    """
    finish_landing(ws, name)
    totals = name + "__totals"
    if not ws.exists(name):
        create_table(ws, name, ws.spark.createDataFrame([], BALANCES).schema, BY_ENTRY_DATE)
    if not ws.exists(totals):
        create_table(ws, totals, ws.spark.createDataFrame([], "account_id bigint, currency string, total decimal(28,2)").schema)
    if ws.properties(name).get(LANDED, "") >= day:
        return ws.table(name)
    first = Observation(f"first_{unique_suffix()}")
    changes = stage(ws, name + "__changes", landed_changes(landed, day), observe=first, checks={"day": F.min("entry_date")})
    start = first.get["day"]
    if start is None:
        ws.set_property(name, LANDED, day)
    else:
        gained = changes.groupBy(*ACCOUNT).agg(F.sum("day_amount").alias("total"), F.lit(True).alias("affected"))
        held = ws.table(totals).withColumn("affected", F.lit(False)).unionByName(gained.select(*ACCOUNT, "total", "affected"))
        summed = held.groupBy(*ACCOUNT).agg(F.sum("total").cast("decimal(28,2)").alias("total"), F.max("affected").alias("affected"))
        stage(ws, totals + "__next", summed.select(*ACCOUNT, "total"))

        stored = ws.table(name).where(F.col("entry_date") >= constant(start))
        days = (stored.unionByName(changes, allowMissingColumns=True).groupBy(*ACCOUNT, "entry_date")
                .agg(F.sum("day_amount").cast("decimal(28,2)").alias("day_amount"), F.sum("n_entries").alias("n_entries"),
                     F.max("running_amount").alias("running_amount")).where("n_entries > 0"))
        new_totals = ws.table(totals + "__next").join(changes.select(*ACCOUNT), ACCOUNT, "left_semi")
        following = Window.partitionBy(*ACCOUNT).orderBy("entry_date").rowsBetween(1, Window.unboundedFollowing)
        later = F.coalesce(F.sum("day_amount").over(following), F.lit(0))
        balance = F.coalesce(F.col("total") - later, F.col("running_amount")).cast("decimal(28,2)")
        ready = days.join(new_totals, ACCOUNT, "left").withColumn("running_amount", balance)
        stage(ws, name + "__next", ready.select(*ws.table_columns(name)))
        ws.set_property(name + "__next", CHANGED_FROM, start.isoformat())
        ws.set_property(name + "__next", LANDED, day)
        if stop_after == "prepared":
            raise RunInterrupted(f"stopped before replacing balances of {name}")
        finish_landing(ws, name)
    ws.drop(name + "__changes")
    return ws.table(name)


def account_running_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Balances per account, currency and day after every landing day, taken in one at a time."""
    ws = job_workspace(spark, "balances")
    landed = landing_table(ws, ledger(spark, folder))
    for day in landing_days(landed):
        land_balances(ws, "account_balances", landed, day)
    return ws.table("account_balances").select(*ACCOUNT, "entry_date", "day_amount", "running_amount")


ACCOUNT_RUNNING_BALANCES_SQL = """
WITH cur AS (SELECT * FROM ledger_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1),
d AS (SELECT account_id, upper(trim(currency)) AS currency, CAST(entry_ts AS DATE) AS entry_date, sum(amount) AS day_amount
      FROM cur WHERE status = 'settled' AND account_id IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2, 3)
SELECT account_id, currency, entry_date, CAST(day_amount AS DECIMAL(28,2)) AS day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY account_id, currency ORDER BY entry_date) AS DECIMAL(28,2)) AS running_amount
FROM d
"""
