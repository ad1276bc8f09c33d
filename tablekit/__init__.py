"""tablekit: turn queries into tables and keep them up to date, on Spark.

Every job is an ordinary DataFrame plan over Parquet tables in the Spark
catalog: typed CSV seeds, table / view / ephemeral models, incremental loads,
type-2 history (snapshots), table layout and retention, data tests, table
diffs and catalog reports.
"""

__version__ = "0.1.0"
