"""Reading landed tables by path or by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.scalar import constant
from tablekit.sources.schemas import ACCOUNT_COLUMNS_ADDED, DECLARED


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder`` with its declared schema when it has one."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def source_scan(df: DataFrame, partition_filter: Column | None = None) -> DataFrame:
    """A source relation, optionally restricted on its partition columns.

    The filter is a plain ``where`` so Catalyst prunes partitions and pushes
    the predicate into the Parquet scan.
    """
    return df if partition_filter is None else df.where(partition_filter)


def partition_range(column: str, low: str | None, high: str | None) -> Column:
    """Inclusive range on a partition column, compared as text."""
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col(column) >= F.lit(low))
    if high is not None:
        cond = cond & (F.col(column) <= F.lit(high))
    return cond


def account_dump(extracts: DataFrame, extracted_at) -> DataFrame:
    """One dump of the source accounts table, without ``extracted_at``.

    Columns the source did not have yet at that dump are left out, so schema
    evolution is seen by history jobs the way the source went through it.
    """
    dump = extracts.where(F.col("extracted_at") == constant(extracted_at))
    missing = [c for c, since in ACCOUNT_COLUMNS_ADDED.items() if extracted_at < since]
    return dump.drop("extracted_at", *missing)


def dump_times(extracts: DataFrame) -> list:
    """Dump times in order. One value per dump, so only metadata reaches the driver."""
    return [r[0] for r in extracts.select("extracted_at").distinct().orderBy("extracted_at").collect()]


def landing_days(ledger: DataFrame) -> list[str]:
    """Landing partitions in date order (one value per day)."""
    return [r[0] for r in ledger.select("load_date").distinct().orderBy("load_date").collect()]
