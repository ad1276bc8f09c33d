"""Which credits pay for which debits: each account's money is used up oldest first.

Credits and debits of an account lie on one line of money: an entry covers the
cents from its running total before it to the one after it.  A credit and a
debit share money where they cover the same cents.  An account may hold a
third of all entries, so its entries never meet in one task: whole hours are
matched first, which takes one small row per hour, and entries are then matched
within each stretch of money that one hour's credits share with one hour's debits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.relations import stage
from tablekit.plans.common import current_entries, job_workspace, ledger, norm_currency

ACCOUNT = ["account_id", "currency"]
MONEY = "decimal(28,2)"


def shared_stretches(covers: DataFrame, group: Sequence[str], name: str) -> DataFrame:
    """Cut the money line of each group wherever a credit or a debit ends.

    ``covers`` has one row per credit or debit: ``credit`` (boolean),
    ``name`` and ``upto``, the end of its money.  Each side covers its line without
    gaps, so the credit of a stretch is the first one that ends at or after
    the stretch does; NULL where that side has no money left.  ``since`` is
    NULL for the first stretch of a group.
    """
    down = Window.partitionBy(*group).orderBy(F.desc("upto"))
    so_far = down.rowsBetween(Window.unboundedPreceding, 0)
    cut = covers.select(*group, "upto", F.lead("upto").over(down).alias("since"),
                        *[F.last(F.when(side, F.col(name)), ignorenulls=True).over(so_far).alias(f"{label}_{name}")
                          for label, side in (("credit", F.col("credit")), ("debit", ~F.col("credit")))])
    return cut.where("since IS NULL OR since < upto")


def settle_oldest_first(entries: DataFrame) -> DataFrame:
    """Pairs of a credit and a debit with the money they share, and what is left open of either.

    ``entries`` has ``entry_id``, ``account_id``, ``currency``, ``entry_ts``
    and an ``amount`` other than 0 (credits positive); it is read twice, so it should be stored.
    """
    rows = entries.select(*ACCOUNT, "entry_id", "entry_ts", F.date_trunc("hour", "entry_ts").alias("hour"),
                          (F.col("amount") > 0).alias("credit"), F.abs("amount").alias("money"))
    side = [*ACCOUNT, "credit"]
    by_hour = rows.groupBy(*side, "hour").agg(F.sum("money").alias("money"))
    hours = by_hour.withColumn("upto", F.sum("money").over(Window.partitionBy(*side).orderBy("hour")).cast(MONEY))
    hours = hours.withColumn("part", F.struct("hour", (F.col("upto") - F.col("money")).cast(MONEY).alias("before")))
    stretches = shared_stretches(hours, ACCOUNT, "part").withColumn("since", F.coalesce("since", F.lit(0).cast(MONEY)))
    sides = F.array(*[F.struct(F.lit(credit).alias("credit"), F.col(part).alias("part"))
                      for credit, part in ((True, "credit_part"), (False, "debit_part"))])
    parts = (stretches.select(*ACCOUNT, "since", "upto", F.explode(sides).alias("s")).where("s.part IS NOT NULL")
             .select(*ACCOUNT, "s.credit", "s.part.hour", "s.part.before", F.col("since").alias("stretch"), F.col("upto").alias("stretch_end")))

    in_hour = F.sum("money").over(Window.partitionBy(*side, "hour").orderBy("entry_ts", "entry_id"))
    placed = rows.withColumn("in_hour", in_hour).join(parts, [*side, "hour"])
    end = (F.col("before") + F.col("in_hour")).cast(MONEY)
    covers = (placed.withColumn("end", end).where((F.col("end") > F.col("stretch")) & (F.col("end") - F.col("money") < F.col("stretch_end")))
              .select(*ACCOUNT, "stretch", "credit", "entry_id", F.least("end", "stretch_end").alias("upto")))
    shared = shared_stretches(covers, [*ACCOUNT, "stretch"], "entry_id")
    amount = (F.col("upto") - F.coalesce("since", "stretch")).cast(MONEY).alias("amount")
    return shared.select(*ACCOUNT, "credit_entry_id", "debit_entry_id", amount)


def ledger_open_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each settled debit with the credits that paid for it, and the money still open on either side."""
    ws = job_workspace(spark, "open_items")
    rows = current_entries(ledger(spark, folder)).where("status = 'settled' AND account_id IS NOT NULL AND currency IS NOT NULL AND amount <> 0")
    settled = stage(ws, "settled_entries", rows.select("entry_id", "account_id", norm_currency().alias("currency"), "entry_ts", "amount"))
    return settle_oldest_first(settled)


LEDGER_OPEN_ITEMS_SQL = """
WITH cur AS (SELECT * FROM ledger_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC) = 1),
e AS (SELECT account_id, upper(trim(currency)) AS currency, entry_id, entry_ts, amount > 0 AS credit, abs(amount) AS money
      FROM cur WHERE status = 'settled' AND account_id IS NOT NULL AND currency IS NOT NULL AND amount <> 0),
p AS (SELECT *, sum(money) OVER (PARTITION BY account_id, currency, credit ORDER BY entry_ts, entry_id) AS upto FROM e),
totals AS (SELECT account_id, currency, credit, sum(money) AS total FROM e GROUP BY ALL),
open AS (SELECT p.*, upto - greatest(upto - money, coalesce(total, 0)) AS amount
         FROM p LEFT JOIN totals t ON p.account_id = t.account_id AND p.currency = t.currency AND p.credit <> t.credit
         WHERE upto > coalesce(total, 0))
SELECT c.account_id, c.currency, c.entry_id AS credit_entry_id, d.entry_id AS debit_entry_id,
       CAST(least(c.upto, d.upto) - greatest(c.upto - c.money, d.upto - d.money) AS DECIMAL(28,2)) AS amount
FROM p c JOIN p d ON c.account_id = d.account_id AND c.currency = d.currency AND c.credit AND NOT d.credit
     AND c.upto - c.money < d.upto AND d.upto - d.money < c.upto
UNION ALL
SELECT account_id, currency, CASE WHEN credit THEN entry_id END, CASE WHEN NOT credit THEN entry_id END, CAST(amount AS DECIMAL(28,2)) FROM open
"""
